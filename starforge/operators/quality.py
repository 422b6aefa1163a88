"""Profiling and data-quality checks.

Each check returns a report DataFrame computed by Spark aggregates; a separate gate
raises when a report shows a failure.  Only the small reports ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import TableSpec
from .fsutil import list_children


class DataQualityError(RuntimeError):
    """A failed check; `report` holds the full report, passed rows included, where there is one."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


# Not empty -----------------------------------------------------------------

def row_count_report(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per listed table: position (1-based), table_name and rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(i).cast("int").alias("position"), F.lit(name).alias("table_name"), "rows")
             for i, (name, df) in enumerate(tables, start=1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_not_empty(report: DataFrame) -> DataFrame:
    """Raise naming the first empty table in list order; otherwise return the report."""
    first = report.where(F.col("rows") == 0).orderBy("position").select("table_name").first()
    if first is not None:
        raise DataQualityError(f"table {first['table_name']} has no rows", report)
    return report


def check_not_empty(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Count each table's rows, fail at the first empty one, return the counts."""
    return assert_not_empty(row_count_report(tables))


# Expected SQL results --------------------------------------------------------

def sql_expectation_report(spark: SparkSession, checks: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Run each (name, query, expected); compare the single result value as text, NULL-safely."""
    parts = []
    for name, query, expected in checks:
        res = spark.sql(query)
        value = F.col(res.columns[0]).cast("string")
        exp = F.lit(None if expected is None else str(expected)).cast("string")
        parts.append(res.select(F.lit(name).alias("check_name"), value.alias("actual"), exp.alias("expected"))
                     .withColumn("passed", F.col("actual").eqNullSafe(F.col("expected"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_passed(report: DataFrame, flag: str = "passed", name: str = "check_name") -> DataFrame:
    """Raise listing the failed rows of a report; otherwise return it."""
    failed = [r[name] for r in report.where(~F.col(flag)).select(name).collect()]
    if failed:
        raise DataQualityError(f"{len(failed)} failed checks: {', '.join(map(str, failed))}", report)
    return report


# Keys ----------------------------------------------------------------------

def unique_key_report(entries: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows against distinct key tuples per (table, key columns); a tuple with NULLs counts."""
    parts = []
    for name, df, keys in entries:
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
                     .select(F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                             "rows", "distinct_keys",
                             (F.col("rows") == F.col("distinct_keys")).alias("is_unique")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child keys with no parent row, with their child row counts.

    Child rows are counted per key first, so the anti-join sees one row per key.
    """
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("plays"))
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    return counts.join(parents, key, "left_anti")


def assert_no_orphans(orphans: DataFrame, what: str = "rows") -> DataFrame:
    if orphans.limit(1).count() > 0:
        raise DataQualityError(f"{what} reference missing parent keys", orphans)
    return orphans


def declared_keys_report(specs: Sequence[TableSpec]) -> DataFrame:
    """Each table's declared primary-key columns, with a warning where none is declared."""
    from pyspark.sql import SparkSession as _S
    spark = _S.getActiveSession()
    rows = [(s.name, ",".join(s.primary_key) or None, len(s.primary_key),
             None if s.primary_key else f"table {s.name} declares no primary key") for s in specs]
    return spark.createDataFrame(rows, "table_name string, key_columns string, key_column_count int, warning string")


# NULLs -----------------------------------------------------------------------

def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL rows, all rows and their share, from one aggregate pass."""
    columns = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
        for i, c in enumerate(columns)])).alias("s"))
    return stacked.select("s.column_name", "s.null_rows", F.col("_rows").alias("rows"),
                          (F.col("s.null_rows") / F.col("_rows")).alias("null_share"))


def required_null_report(candidates: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Per (table, required column): candidate rows whose value is NULL."""
    parts = []
    for table, df, cols in candidates:
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_rows")) for c in cols])).alias("s")).select("s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_required(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows with a ``failed_columns`` list naming the NULL columns)."""
    failed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                      lambda x: x.isNotNull())
    tagged = df.withColumn("failed_columns", failed)
    passing = tagged.where(F.size("failed_columns") == 0).drop("failed_columns")
    quarantine = tagged.where(F.size("failed_columns") > 0)
    return passing, quarantine


# Frequencies -------------------------------------------------------------------

def top_frequencies(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of a column, NULL a value of its own, ranked from 1.

    Ties go to the smaller value, NULL first.  Counting is a partial-then-final aggregate;
    only the top ``k`` groups are sorted together.
    """
    from pyspark.sql import Window
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc_nulls_first("value")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("rows"), F.asc_nulls_first("value")))
                      .cast("int").alias("rank"), "value", "rows")


# Schema and partitions -------------------------------------------------------------

def schema_report(spark: SparkSession, specs_and_frames: Sequence[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Declared against stored column types; missing and undeclared columns fail."""
    rows = []
    for s, df in specs_and_frames:
        stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        declared = dict(s.columns)
        for c, t in s.columns:
            st = stored.get(c)
            rows.append((s.name, c, t, st, st == t))
        for c, st in stored.items():
            if c not in declared:
                rows.append((s.name, c, None, st, False))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, stored_type string, passed boolean")


def partition_report(spark: SparkSession, entries: Sequence[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Per (table, path, column, rows): distinct non-NULL keys against written partition folders.

    ``rows`` are those given to the writer, not the stored ones, so that a key lost on the way shows.
    """
    parts = []
    for table, path, column, rows in entries:
        folders = [d for d in list_children(spark, path) if d.startswith(f"{column}=")
                   and d != f"{column}=__HIVE_DEFAULT_PARTITION__"]
        parts.append(rows.agg(F.count_distinct(column).alias("source_keys"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("partition_column"),
                             "source_keys", F.lit(len(folders)).cast("bigint").alias("written_partitions"))
                     .withColumn("matched", F.col("source_keys") == F.col("written_partitions")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
