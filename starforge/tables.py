"""Table specifications and catalog steps.

A ``TableSpec`` holds what a stored table promises: its columns and types, primary key,
required columns, foreign keys, partition and sort columns.  The same spec drives DDL,
typed read-back and the data-quality checks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from .session import run_folder


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    primary_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()   # (column, parent table, parent column)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    description: str = ""

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, _parse_datatype_string(t), c not in self.required
                                       and c not in self.primary_key) for c, t in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the spec's columns in order with their declared types."""
        return df.select(*[df[c].cast(t).alias(c) for c, t in self.columns])

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a stored table back with the declared schema, columns in declared order."""
        return spark.read.schema(self.schema).parquet(path).select(*self.column_names)


def spec(name: str, columns: str, **kw) -> TableSpec:
    """Build a spec from 'col type, col type, ...' text."""
    cols = []
    for part in columns.split(","):
        c, t = part.strip().split(" ", 1)
        cols.append((c, t.strip()))
    return TableSpec(name=name, columns=tuple(cols), **kw)


def reset_database(spark: SparkSession, database: str) -> None:
    """Drop a database with every table in it, and create it again, empty.

    Dropping deletes files, so only a database that this application created is dropped; one
    that it finds in a shared catalogue is left as it is, and the call fails.
    """
    application = spark.sparkContext.applicationId
    if spark.catalog.databaseExists(database):
        about = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED `{database}`").collect()}
        if f"(creator,{application})" not in about.get("Properties", "").replace(" ", ""):
            raise ValueError(f"database {database} was not created by this application")
        spark.sql(f"DROP DATABASE `{database}` CASCADE")
    folder = run_folder(spark, database)
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{folder}' WITH DBPROPERTIES ('creator' = '{application}')")


def create_tables(spark: SparkSession, database: str, specs: Sequence[TableSpec]) -> None:
    """Create empty typed Parquet tables, in list order."""
    for s in specs:
        partitioned = f" PARTITIONED BY ({', '.join(s.partition_by)})" if s.partition_by else ""
        spark.sql(f"CREATE TABLE `{database}`.`{s.name}` ({s.ddl}) USING parquet OPTIONS (compression 'zstd'){partitioned}")


def list_tables_columns(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, position, column_name, data_type) as the catalogue has them; positions count from 1."""
    rows = [(t.name, i, c.name, c.dataType) for t in spark.catalog.listTables(database) if not t.isTemporary
            for i, c in enumerate(spark.catalog.listColumns(f"`{database}`.`{t.name}`"), 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
