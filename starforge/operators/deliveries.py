"""Tables that are kept current by deliveries, each of which replaces whole periods.

The rows of a delivery go to partitions of their own, named by period and delivery, and a
list of deliveries says which one holds for each period.  It is written last, so readers see
either all tables of a delivery or none, and a load that failed half-way can run again.
Rows of other periods are neither read nor written.  Replaced partitions stay on disk until
someone removes them; readers prune them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..tables import TableSpec
from .fsutil import exists
from .sinks import write_partitioned, writer_tasks

DELIVERIES = "number int, delivery string, period string"


class DeliveredTables:
    """Stored tables below one folder; one writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str, specs: Sequence[TableSpec]):
        self.spark, self.root = spark, root.rstrip("/")
        self.specs = {s.name: s for s in specs}

    def deliveries(self) -> DataFrame:
        """(number, delivery, period): every period that each complete delivery replaced."""
        path = f"{self.root}/deliveries"
        return self.spark.read.schema(DELIVERIES).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], DELIVERIES)

    def replace(self, periods: Sequence[str], tables: dict[str, DataFrame]) -> None:
        """Store the rows of the listed periods in place of earlier ones.

        Each table has its columns and ``period``.  A listed period without rows becomes empty.
        """
        number = (self.deliveries().agg(F.max("number")).first()[0] or 0) + 1
        delivery = f"{number}-{uuid.uuid4().hex[:8]}"
        for name, rows in tables.items():
            s = self.specs[name]
            partitions = ["period", "delivery", *s.partition_by]
            rows = rows.select("period", F.lit(delivery).alias("delivery"), *s.column_names)
            write_partitioned(rows, f"{self.root}/{name}", partitions, "append", tasks=writer_tasks(self.spark))
        listed = self.spark.createDataFrame([(number, delivery, p) for p in periods], DELIVERIES)
        listed.coalesce(1).write.mode("append").parquet(f"{self.root}/deliveries")

    def read(self, name: str) -> DataFrame:
        """The table's current rows."""
        s = self.specs[name]
        latest = self.deliveries().groupBy("period").agg(F.max_by("delivery", "number").alias("delivery"))
        current = [f"{r.period}/{r.delivery}" for r in latest.collect()]     # one entry per period
        schema = StructType(s.schema.fields).add("period", StringType()).add("delivery", StringType())
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        return rows.where(F.concat_ws("/", "period", "delivery").isin(current)).select(*s.column_names)
