"""Erase listeners who closed their account from the stored music tables.

Deleting rewrites a table without the listeners' rows.  The ids are remembered beside the
tables, so loading an old log again brings nobody back.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..operators.fsutil import exists
from ..operators.merge import SnapshotTable
from ..operators.sinks import write_parquet, write_partitioned
from ..session import run_folder
from ..tables import TableSpec
from . import events as ev
from . import music as mu

CLOSED_PAGE = "Cancellation Confirmation"


class PersonalTable(NamedTuple):
    """A stored table with a user_id; rows(catalog, log) are what a load puts into it."""

    spec: TableSpec
    rows: Callable[[DataFrame, DataFrame], DataFrame]


PERSONAL_TABLES = {
    "staging_events": PersonalTable(mu.STAGING_EVENTS, lambda catalog, log: mu.stage_events(log)),
    "songplays": PersonalTable(mu.SONGPLAYS_LAKE, lambda catalog, log: mu.lake_songplays(log, catalog)),
    "users": PersonalTable(mu.USERS, lambda catalog, log: mu.dim_users_distinct(log)),
    "playlist_by_user_session": PersonalTable(ev.PLAYLIST_BY_USER_SESSION, lambda catalog, log: ev.playlist_by_user_session(log)),
    "listeners_by_song": PersonalTable(ev.LISTENERS_BY_SONG, lambda catalog, log: ev.listeners_by_song(log)),
}


def _store(name: str, rows: DataFrame, path: str, loaded: bool = False) -> None:
    if PERSONAL_TABLES[name].spec.partition_by:
        write_partitioned(rows, path, PERSONAL_TABLES[name].spec.partition_by, in_ranges=True)
    elif name in ev.KEYED_LAYOUT:
        ev.store_keyed(rows, name, path, in_ranges=loaded and name == "playlist_by_user_session")
    else:
        write_parquet(rows, path)


def erased_listeners(spark: SparkSession, root: str) -> DataFrame:
    """(user_id) of all listeners erased so far."""
    stored = SnapshotTable(spark, f"{root}/erased_listeners").read("user_id int")
    # An empty range, unlike empty local rows, is known to be small, so joins with it move nothing.
    return stored if stored is not None else spark.range(0).select(F.col("id").cast("int").alias("user_id"))


def load_personal_tables(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str) -> None:
    """Replace the tables under ``root`` by what the log holds about listeners who were not erased."""
    log = mu.with_user_id(log).join(erased_listeners(spark, root), "user_id", "left_anti").select(*log.columns)
    for name, table in PERSONAL_TABLES.items():
        _store(name, table.rows(catalog, log), f"{root}/{name}", loaded=True)


def _count_rows(rows: DataFrame, erased: DataFrame) -> tuple[int, int]:
    """Number of rows, and how many of them belong to erased listeners."""
    marked = rows.select("user_id").join(erased.withColumn("gone", F.lit(True)), "user_id", "left")
    return tuple(marked.agg(F.count(F.lit(1)), F.count("gone")).first())


def erase_closed_accounts(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Delete every row of listeners whose log says that they closed their account; returns row counts per table.

    What remains of a table is first stored aside, so a failure while the table is rewritten loses
    nothing.  Tables without such rows are neither copied nor rewritten.  Fails if an erased id is still found.
    """
    closed = mu.with_user_id(log.where(F.col("page") == CLOSED_PAGE)).select("user_id").where("user_id is not null")
    SnapshotTable(spark, f"{root}/erased_listeners").commit(closed.union(erased_listeners(spark, root)).distinct())
    erased, aside = erased_listeners(spark, root), run_folder(spark, "erasure")
    report = []
    for name, table in PERSONAL_TABLES.items():
        path = f"{root}/{name}"
        if not exists(spark, path):
            continue
        before, gone = _count_rows(table.spec.read(spark, path), erased)
        after = before
        if gone:
            rest = table.spec.read(spark, path).join(erased, "user_id", "left_anti").select(*table.spec.column_names)
            _store(name, table.spec.read(spark, write_parquet(rest, f"{aside}/{name}")), path)
            after, left = _count_rows(table.spec.read(spark, path), erased)
            if left:
                raise q.DataQualityError(f"table {name} still holds erased listeners")
        report.append((name, before, gone, after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, erased bigint, rows_after bigint")
