"""Surrogate keys: consecutive sequence ids across loads, and unique sparse ids.

Consecutive ids need a global order, but a global ``row_number`` runs in one task.
Instead the rows are range-partitioned on the order (sampled bounds, so a hot value of
the first column still spreads over tasks when later columns differ) and sorted within
each range.  ``monotonically_increasing_id`` then encodes (range index, position in
range).  After the numbered rows are stored, the row count of each range gives its
offset; that table has one row per range, so it is small and broadcast by construction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder

_LOW_BITS = (1 << 33) - 1


def sequential_ids(df: DataFrame, order: Sequence[str], id_col: str = "id", start: int = 1,
                   work_path: str | None = None, distinct: bool = False,
                   choose: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` ascending, NULLs first, with no gaps.

    ``order`` should be a total order of the rows (ties get consecutive ids in task order).
    The numbered rows are stored under ``work_path`` (default: a new run folder) so that
    the ids are fixed once, whatever is recomputed later.  With ``distinct`` equal rows count
    once; they share a range, so that takes no shuffle of its own.  Nor does ``choose``, which
    may take the rows to those that get a number, as long as it only groups them by ``order``.
    """
    spark = df.sparkSession
    cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(*cols)
    ranged = ranged.distinct() if distinct else ranged
    chosen = choose(ranged) if choose else ranged
    ranged = chosen.sortWithinPartitions(*cols).withColumn("_mid", F.monotonically_increasing_id())
    path = work_path or run_folder(spark, "sequence")
    ranged.write.mode("overwrite").option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_mid", 33))
    counts = stored.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_range", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = stored.join(F.broadcast(offsets), "_range").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).cast("bigint"))
    return numbered.select(id_col, *chosen.columns)


def unique_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Unique 64-bit ids with no promise of order or density."""
    return df.select(F.monotonically_increasing_id().alias(id_col), *df.columns)


def max_id(df: DataFrame, id_col: str = "id", empty: int = 0) -> int:
    """Largest stored id, or ``empty`` for an empty table (one aggregate value to the driver)."""
    v = df.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else empty
