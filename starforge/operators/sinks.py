"""Table writers and load modes: replace, partitioned replace, append, dimension modes,
quoted CSV, keyed layout and sorted layout."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_MODES = ("delete-load", "append-only")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Replace (or append to) a Parquet table."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    return path


def writer_tasks(spark: SparkSession) -> int:
    """Tasks that keep the whole cluster writing."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite",
                      tasks: int | None = None, in_ranges: bool = False) -> str:
    """Replace a table partitioned on ``columns``; NULL values get their own partition.

    By default a rebalance on the partition columns gives each partition few files, and
    adaptive execution splits a partition value that holds a large share of the rows.
    That suits few, large partitions (a fact by year and month).  A small table split
    into very many partition values (songs by year and artist) is bound by the cost of
    each file rather than by bytes, and adaptive execution would fold it into one task;
    ``tasks`` then gives that many writer tasks one range of rows each, in the order of the
    partition values.  A value with very many rows is cut between tasks.  On local and mounted
    disks these tasks write through Arrow (``_write_small_files``).  ``in_ranges`` says that the
    rows already come in ranges of the partition values, so each task writes those that it has.
    """
    if tasks:
        df = df.repartitionByRange(tasks, *columns, *[c for c in df.columns if c not in columns])
        if "://" not in path or path.startswith("file:"):
            return _write_small_files(df, path, columns, mode)
    elif not in_ranges:
        df = df.hint("rebalance", *columns)
    df.write.mode(mode).option("compression", "zstd").partitionBy(*columns).parquet(path)
    return path


#: Characters that stand as %XX in the folder names of a partitioned table, the percent sign first.
_ESCAPED = "%\"#'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32)))


def _folder_text(text: Column) -> Column:
    """A value as partition folders spell it; an empty text shares the partition of NULL."""
    spelled = reduce(lambda c, char: F.replace(c, F.lit(char), F.lit(f"%{ord(char):02X}")), _ESCAPED, text)
    return F.when(text.rlike(r"""[%"#'*/:=?\\{\[\]^\x7f\x01-\x1f]"""), spelled).when(text != "", text).otherwise("__HIVE_DEFAULT_PARTITION__")


def _write_small_files(df: DataFrame, path: str, columns: Sequence[str], mode: str) -> str:
    """Write a table of very many small partitions to a disk that all tasks see.

    Hadoop starts processes for every file on such disks, to set its permissions, which takes
    far longer than the writing.  Arrow does not.  A task that is run again writes the same
    files again, and ``_SUCCESS`` follows once all tasks are done.
    """
    folder = "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else os.path.abspath(path)
    # The table's old contents are replaced or kept by an empty write in the same mode.
    df.limit(0).write.mode(mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(*columns).parquet(path)
    run = uuid.uuid4().hex[:12]

    def write(batches):
        place, out = None, None
        for batch in batches:
            places, rows = batch.column(0).to_pylist(), batch.select(batch.schema.names[1:])
            start = 0
            for name, same in groupby(places):
                n = sum(1 for _ in same)
                if name != place:
                    if out:
                        out.close()
                    os.makedirs(f"{folder}/{name}", exist_ok=True)
                    place, out = name, pq.ParquetWriter(f"{folder}/{name}/part-{TaskContext.get().partitionId():05d}-{run}.parquet", rows.schema)
                out.write_batch(rows.slice(start, n))
                start += n
        if out:
            out.close()
        yield from ()

    place = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), _folder_text(F.col(c).cast("string"))) for c in columns])
    rows = df.select(place.alias("place"), *[c for c in df.columns if c not in columns]).sortWithinPartitions("place")
    rows.mapInArrow(write, "done int").count()
    open(f"{folder}/_SUCCESS", "w").close()
    return path


def write_csv_quoted(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write UTF-8 CSV with a header and every field quoted, inner quotes doubled.

    Tasks write their parts in parallel; each part carries the header line, so the
    folder reads back as one CSV dataset with ``header=True``.
    """
    (df.write.mode(mode).option("header", "true").option("quoteAll", "true")
     .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").csv(path))
    return path


def _source_rows(spark: SparkSession, source) -> DataFrame:
    return spark.sql(source) if isinstance(source, str) else source


def append_rows(spark: SparkSession, table: str, source) -> str:
    """Append rows (Spark SQL text or a DataFrame) to a catalogue table, matched by column position."""
    _source_rows(spark, source).write.insertInto(table)
    return table


def load_dimension(spark: SparkSession, target: str, source, mode: str = "append-only") -> str:
    """Load a dimension: 'delete-load' empties the target first, 'append-only' appends.

    Any other mode fails before the target is touched.  ``source`` is Spark SQL text or a
    DataFrame; it must not read the target itself when the mode is 'delete-load'.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    rows = _source_rows(spark, source)
    rows.write.mode("overwrite" if mode == "delete-load" else "append").parquet(target)
    return target


def restage_table(df: DataFrame, path: str) -> str:
    """Empty a staging table and bulk-load it."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def write_keyed_table(df: DataFrame, path: str, partition_keys: Sequence[str],
                      cluster_keys: Sequence[str], in_ranges: bool = False) -> str:
    """Lay rows out for lookup by partition key, clustered in key order.

    Files hold contiguous, non-overlapping key ranges sorted within, so a key lookup
    reads only the row groups whose statistics cover it.  The range includes the
    clustering keys, so one very large partition key still spreads over several files.
    ``in_ranges`` says that the rows already come in ranges of all these keys.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*partition_keys, *cluster_keys]]
    ranged = df if in_ranges else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def write_sorted_table(df: DataFrame, path: str, sort_keys: Sequence[str],
                       tie_keys: Sequence[str] = ()) -> str:
    """Store rows in sort-key order: each file covers its own range of the sort key."""
    keys = [F.col(c).asc_nulls_first() for c in [*sort_keys, *tie_keys]]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path
