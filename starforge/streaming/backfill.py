"""Backfill of past log months by logical month, replacing only those months' partitions.

A month's input is every log row filed under ``log_data/<year>/<month>/`` (month not
zero-padded): membership goes by file, so late rows count in their file's month.  The
output is partitioned by ``load_month`` and written with dynamic partition overwrite, so
loading a month again, or months in another order, gives the same table and leaves
other months as they were.  A listed month without any rows left becomes empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import functions as sf
from ..operators.fsutil import exists
from ..plans.music import plays

FILE_MONTH = r"^log_data/([0-9]+)/([0-9]+)/"

BACKFILL_COLUMNS = ["load_month", "start_time", "user_id", "level", "session_id", "item_in_session", "song",
                    "artist", "length", "location", "user_agent"]


def file_month(source_file) -> "F.Column":
    """First day of the month whose folder holds the file."""
    path = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.make_date(F.regexp_extract(path, FILE_MONTH, 1).try_cast("int"),
                       F.regexp_extract(path, FILE_MONTH, 2).try_cast("int"), F.lit(1))


def month_prefix(month: dt.date) -> str:
    return f"log_data/{month.year}/{month.month}/"


def month_rows(log: DataFrame, months: Iterable[dt.date]) -> DataFrame:
    """Play rows of the listed months' folders, shaped for the backfill table."""
    prefixes = [month_prefix(m) for m in months]
    cond = None
    for p in prefixes:
        c = F.col("source_file").startswith(p)
        cond = c if cond is None else cond | c
    rows = plays(log).where(cond)
    return rows.select(
        file_month("source_file").alias("load_month"), sf.epoch_millis("ts").alias("start_time"),
        sf.whole_number_user("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "song", "artist", "length", "location",
        F.col("userAgent").alias("user_agent"))


def backfill_months(spark: SparkSession, log: DataFrame, months: Iterable[dt.date], target: str) -> str:
    """Load the listed months into ``target``, overwriting only their partitions."""
    months = sorted(set(months))
    if not months:
        return target
    rows = month_rows(log, months)
    (rows.hint("rebalance", "load_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_month").parquet(target))
    # A dynamic overwrite leaves partitions alone that get no rows; those of listed months are overwritten one by one.
    filled = {r[0] for r in rows.select("load_month").distinct().collect()}
    for month in months:
        partition = f"{target.rstrip('/')}/load_month={month.isoformat()}"
        if month not in filled and exists(spark, partition):
            rows.where(F.lit(False)).drop("load_month").write.mode("overwrite").parquet(partition)
    return target


def months_in_log(log: DataFrame) -> list[dt.date]:
    """The distinct file months of a log (one small list, bounded by the number of months)."""
    return sorted(r[0] for r in log.select(file_month("source_file").alias("m")).where(F.col("m").isNotNull())
                  .distinct().collect())


def read_backfill(spark: SparkSession, target: str) -> DataFrame:
    schema = ("start_time timestamp, user_id int, level string, session_id bigint, item_in_session bigint, "
              "song string, artist string, length double, location string, user_agent string, load_month date")
    return spark.read.schema(schema).parquet(target).select(*BACKFILL_COLUMNS)
