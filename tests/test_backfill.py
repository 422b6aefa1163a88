"""Backfills by logical month: reruns and reordered runs give the same table, and a run
replaces only its own months."""

import os

from pyspark.sql import functions as F

from starforge.streaming import backfill as bf


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reordered_and_repeated_backfills_agree(spark, data_root, scratch):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "activity_log.parquet"))
    months = bf.months_in_log(log)
    assert len(months) >= 2
    once = bf.backfill_months(spark, log, months, os.path.join(scratch, "once"))
    piecewise = os.path.join(scratch, "piecewise")
    for m in reversed(months):
        bf.backfill_months(spark, log, [m], piecewise)
    bf.backfill_months(spark, log, [months[0]], piecewise)
    assert _rows(bf.read_backfill(spark, piecewise)) == _rows(bf.read_backfill(spark, once))


def test_backfill_replaces_only_its_months(spark, data_root, scratch):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "activity_log.parquet"))
    months = bf.months_in_log(log)
    target = os.path.join(scratch, "t")
    bf.backfill_months(spark, log, months, target)
    before = bf.read_backfill(spark, target)
    kept = _rows(before.where(F.col("load_month") != F.lit(months[-1])))
    # Reload the last month from a log holding only half of that month's rows.
    last = bf.month_prefix(months[-1])
    half = log.where(~F.col("source_file").startswith(last) | (F.col("ts") % 2 == 0))
    bf.backfill_months(spark, half, [months[-1]], target)
    after = bf.read_backfill(spark, target)
    assert _rows(after.where(F.col("load_month") != F.lit(months[-1]))) == kept
    want = bf.month_rows(half, [months[-1]]).select(*bf.BACKFILL_COLUMNS)
    assert _rows(after.where(F.col("load_month") == F.lit(months[-1]))) == _rows(want)
