"""Each row's predecessor within its key, or the last value before it, without a per-key window.

A ``lag`` over a window partitioned by the key sorts all of a key's rows in one task.
Here the rows are range-partitioned on (key, order), so the sampled bounds split a hot
key over several ranges, and each range holds a contiguous run of that key's order.
Within a range the predecessor is a windowed ``lag`` over (range, key), a group bounded
by the range size.  The first row of a key in a range takes the last row of the same key
in the nearest earlier range, from a table with one row per (key, range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder


def _in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], work_path: str | None) -> DataFrame:
    """The rows stored in ranges of (key, order), with their range and their position over all."""
    sort_cols = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    ranged = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_pos", F.monotonically_increasing_id()))
    path = work_path or run_folder(df.sparkSession, "previous")
    ranged.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_pos", 33))


def with_last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str,
                     work_path: str | None = None) -> DataFrame:
    """Add ``name``: the last value of column ``value`` that is not NULL in an earlier row of the key.

    Rows are ordered by ``order`` ascending, NULLs first; NULL keys form a group of their own.
    """
    keys = list(keys)
    stored = _in_ranges(df, keys, order, work_path)
    local = Window.partitionBy("_range", *keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    rows = stored.select("*", F.last(value, ignorenulls=True).over(local).alias("_local"))
    names = [f"_k{i}" for i in range(len(keys))]
    per_range = stored.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col("_range").alias("_r")).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_pos"))).alias("_last"))
    earlier = Window.partitionBy(*names).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(*names, "_r", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    same = [rows[k].eqNullSafe(carry[n]) for k, n in zip(keys, names)] + [rows["_range"] == carry["_r"]]
    return rows.join(carry, same).select(*df.columns, F.coalesce("_local", "_carry").alias(name))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  prefix: str = "previous_", work_path: str | None = None) -> DataFrame:
    """Add ``<prefix><col>`` for each of ``cols``: its value in the key's previous row.

    ``order`` ascending, NULLs first, should be a total order within the key.  The first
    row of each key gets NULLs.  Positions are stored once under ``work_path`` (default: a
    new run folder), which fixes them against recomputation.
    """
    keys, cols = list(keys), list(cols)
    stored = _in_ranges(df, keys, order, work_path)
    values = F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(cols)])
    local = Window.partitionBy("_range", *keys).orderBy("_pos")
    rows = stored.select("*", F.lag(values).over(local).alias("_local"))

    key_alias = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    per_range = stored.groupBy(*key_alias, "_range").agg(F.max_by(values, "_pos").alias("_last"))
    earlier = Window.partitionBy(*[f"_k{i}" for i in range(len(keys))]).orderBy("_range")
    carry = per_range.select(*[f"_k{i}" for i in range(len(keys))], "_range",
                             F.lag("_last").over(earlier).alias("_carry"))
    cond = [rows[k].eqNullSafe(carry[f"_k{i}"]) for i, k in enumerate(keys)] + [
        rows["_range"] == carry["_range"]]
    joined = rows.join(carry, cond)
    previous = F.coalesce(F.col("_local"), F.col("_carry"))
    return joined.select(*df.columns, *[previous[f"v{i}"].alias(f"{prefix}{c}") for i, c in enumerate(cols)])
