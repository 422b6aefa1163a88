"""The music warehouse as a database of typed tables, rebuilt from nothing by each load.

A load drops the database with everything in it, creates its tables from their column
lists, stages the log and the song records, and then fills the other tables in order from
SQL texts.  The texts are data: other texts or further tables need no other job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as q
from ..operators.keys import sequential_ids
from ..operators.sinks import append_rows
from ..tables import create_tables, list_tables_columns, reset_database
from . import music as mu

DATABASE_TABLES = [
    mu.STAGING_EVENTS, mu.STAGING_SONGS, replace(mu.SONGPLAYS, name="songplay"), mu.USERS,
    replace(mu.SONGS, name="song"), replace(mu.ARTISTS, name="artist"), mu.TIME_SUNDAY0]


class TableLoad(NamedTuple):
    """One step of a load: the query's columns fill the table's by position.

    With ``numbered_by`` the table's first column gets the numbers 0, 1, 2, ... in that order
    of the query's rows, and the query fills the columns after it.  Where ``distinct`` is set,
    equal rows count once.
    """

    table: str
    query: str
    numbered_by: Sequence[str] = ()
    distinct: bool = False


STAR_LOADS = [
    TableLoad("songplay", """
        SELECT timestamp_seconds(floor(e.ts / 1000)) AS start_time, e.user_id, e.level, s.song_id,
               s.artist_id, e.session_id, e.location, e.user_agent
        FROM staging_events e
        JOIN staging_songs s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
        WHERE e.page = 'NextSong'""", mu.WAREHOUSE_ORDER, distinct=True),
    TableLoad("users", """
        SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staging_events
        WHERE page = 'NextSong' AND user_id IS NOT NULL"""),
    TableLoad("song", "SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs"),
    TableLoad("artist", """
        SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
        FROM staging_songs"""),
    TableLoad("time", """
        SELECT start_time, hour(start_time), day(start_time), weekofyear(start_time), month(start_time),
               year(start_time), dayofweek(start_time) - 1
        FROM songplay"""),
]


def reload_database(spark: SparkSession, database: str, catalog: DataFrame, log: DataFrame,
                    loads: Sequence[TableLoad] = STAR_LOADS) -> None:
    """Rebuild the database; texts name its tables without the database."""
    reset_database(spark, database)
    create_tables(spark, database, DATABASE_TABLES)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        append_rows(spark, "staging_events", mu.stage_events(log))
        append_rows(spark, "staging_songs", mu.stage_songs(catalog))
        for load in loads:
            rows = spark.sql(load.query)
            append_rows(spark, load.table, sequential_ids(rows, load.numbered_by, start=0, distinct=load.distinct) if load.numbered_by else rows)
    finally:
        spark.catalog.setCurrentDatabase(before)


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Every column of every table as the catalogue lists it, with the table's number of rows."""
    columns = list_tables_columns(spark, database)
    names = [r[0] for r in columns.select("table_name").distinct().collect()]
    counts = q.row_count_report([(n, spark.table(f"`{database}`.`{n}`")) for n in names])
    return columns.join(counts.drop("position"), "table_name").select("table_name", "position", "column_name", "data_type", "rows")
