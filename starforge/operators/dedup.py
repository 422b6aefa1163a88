"""One row per key under a total order, as insert-ignore and last-write-wins loads leave it.

The winner is found with one grouped ``min``/``max`` over a struct of (order, payload).
Struct comparison is lexicographic with NULL lowest, so ascending order puts NULLs first
and the payload breaks any remaining tie: the result never depends on file or task order.
Partial aggregation runs before the shuffle, so a hot key sends one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder


def _winner(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None,
            pick) -> DataFrame:
    keys = list(keys)
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    held = list(dict.fromkeys([*order, *[c for c in df.columns if c not in keys]]))   # each column once
    won = df.groupBy(*keys).agg(pick(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(held)])).alias("w"))
    return won.select(*keys, *[F.col(f"w.c{held.index(c)}").alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  cols: Sequence[str] | None = None) -> DataFrame:
    """The first row of each key under ``order`` ascending (NULLs first), then all other columns."""
    return _winner(df, keys, order, cols, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 cols: Sequence[str] | None = None) -> DataFrame:
    """The last row of each key under ``order`` (NULLs lowest), then all other columns."""
    return _winner(df, keys, order, cols, F.max)


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """SHA-256 digest of each row's ``columns`` (default: all), for telling rows apart."""
    # As in a plain distinct, the two zeros of a fractional column are equal.
    whole = [(F.col(c) + F.lit(0.0).cast(t)).alias(c) if t in ("double", "float") else F.col(c)
             for c, t in df.dtypes if columns is None or c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*whole)), 256))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every row of ``df``, where rows equal in all columns of ``df`` count once.

    Whole rows are compared by their SHA-256 digest, so that wide rows are neither held in
    memory nor shuffled for a few of their columns.
    """
    return df.select(row_digest(df).alias("_row"), *columns).distinct().drop("_row")


def duplicates_after_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                           occurrence_col: str = "occurrence", work_path: str | None = None) -> DataFrame:
    """Every row after the first of its key, numbered from 2 within the key.

    Rows are ordered by ``order`` (default: the non-key columns in table order), NULLs first;
    NULL keys form groups of their own.  A window partitioned by the key would put all rows
    of a hot key into one task, so instead the rows are range-partitioned on (key, order):
    the sampled bounds split a hot key over several ranges, each holding a contiguous run of
    its order.  Positions inside each range are stored once under ``work_path`` (default: a
    new run folder), which fixes them against recomputation.  A count table with one row
    per (key, range) then gives each range the number of the key's rows in earlier ranges.
    """
    spark = df.sparkSession
    keys = list(keys)
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    sort_cols = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    ranged = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_pos", F.monotonically_increasing_id()))
    path = work_path or run_folder(spark, "duplicates")
    ranged.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_pos", 33))
    stats = stored.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_range").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*[f"_k{i}" for i in range(len(keys))]).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cond = [stored[k].eqNullSafe(stats[f"_k{i}"]) for i, k in enumerate(keys)] + [
        stored["_range"] == stats["_range"]]
    numbered = stored.join(stats, cond).withColumn(
        occurrence_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int"))
    return numbered.where(F.col(occurrence_col) >= 2).select(*df.columns, occurrence_col)
