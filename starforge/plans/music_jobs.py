"""Runnable music-streaming jobs: (spark, folder of input tables) -> result DataFrame.

The ``*_SQL`` constants state each result in plain SQL (DuckDB dialect) over the raw
``song_catalog`` and ``activity_log`` tables, for comparison in tests.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import functions as sf
from ..operators import quality as q
from ..operators.keys import max_id, sequential_ids
from ..operators.merge import SnapshotTable, insert_ignore, upsert_columns
from ..operators.sinks import load_dimension, restage_table, write_parquet, write_partitioned, write_sorted_table
from ..session import read_input, run_folder
from . import erasure as er
from . import events as ev
from . import listening as li
from . import music as mu
from . import music_database as mdb
from . import recommendations as rec

logger = logging.getLogger(__name__)


def _inputs(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, source_dir, n) for n in names]


# Star loads ---------------------------------------------------------------------------------

def run_music_star_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constrained star merged from the song records and log; returns the stored songplays."""
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    paths = mu.load_upsert_star(spark, catalog, log, run_folder(spark, "music_star_upsert"))
    return mu.SONGPLAYS.read(spark, paths["songplays"])


def run_music_star_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    paths = mu.load_warehouse_star(spark, catalog, log, run_folder(spark, "music_star_warehouse"))
    return mu.SONGPLAYS.read(spark, paths["songplays"])


def run_music_star_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    paths = mu.load_lake_star(spark, catalog, log, run_folder(spark, "music_star_lake"))
    return mu.SONGPLAYS_LAKE.read(spark, paths["songplays"])


def run_music_star_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    _, appended = mu.load_incremental_star(spark, catalog, log, run_folder(spark, "music_star_incremental"))
    return appended


def run_warehouse_reset_and_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the music database twice, from nothing each time; return what its catalogue lists then."""
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    database = f"music_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        mdb.reload_database(spark, database, catalog, log)
    return mdb.describe_database(spark, database)


def run_sorted_fact_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse songplays stored range-partitioned and sorted on start_time, read back."""
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    root = run_folder(spark, "sorted_fact_layout")
    paths = mu.load_warehouse_star(spark, catalog, log, root)
    fact = mu.SONGPLAYS.read(spark, paths["songplays"])
    path = write_sorted_table(fact, f"{root}/songplays_sorted", ["start_time"], ["songplay_id"])
    return mu.SONGPLAYS.read(spark, path)


# Dimensions ---------------------------------------------------------------------------------

def run_dim_songs_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    (catalog,) = _inputs(spark, source_dir, "song_catalog")
    return mu.dim_songs_distinct(catalog)


def run_dim_artists_first(spark: SparkSession, source_dir: str) -> DataFrame:
    (catalog,) = _inputs(spark, source_dir, "song_catalog")
    return mu.dim_artists_first(catalog)


def run_dim_users_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return mu.dim_users_distinct(log)


def run_dim_users_current(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return mu.dim_users_current(log)


def run_dim_time_from_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return mu.dim_time_from_plays(log)


def run_dim_time_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    path = mu.store_time_lake(log, f"{run_folder(spark, 'dim_time_lake')}/time")
    return mu.TIME.read(spark, path)


def run_dim_time_from_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    fact = mu.incremental_songplays(mu.stage_events(log), mu.stage_songs(catalog))
    return mu.dim_time_from_fact(fact)


def run_song_files_first_record(spark: SparkSession, source_dir: str) -> DataFrame:
    (catalog,) = _inputs(spark, source_dir, "song_catalog")
    return mu.song_files_first_record(catalog)


# Merges and ids --------------------------------------------------------------------------------

def run_upsert_users_prior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the log's current listeners into the prior users table as a new snapshot."""
    prior, log = _inputs(spark, source_dir, "prior_users", "activity_log")
    root = run_folder(spark, "upsert_users_prior")
    table = SnapshotTable(spark, f"{root}/users")
    table.commit(prior.select("user_id", "first_name", "last_name", "gender", "level"))
    source = mu.dim_users_current(log).withColumn("user_id", F.col("user_id").cast("bigint"))
    merged = upsert_columns(table.read(), source, ["user_id"], ["level"])
    path = table.commit(merged)
    return spark.read.parquet(path)


def run_songplay_id_continuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two loads numbered consecutively: January's files first, then all others."""
    (log,) = _inputs(spark, source_dir, "activity_log")
    root = run_folder(spark, "songplay_id_continuation")
    p = mu.plays(log)
    first = F.col("source_file").startswith("log_data/2023/1/")
    outputs = []
    start = 1
    target = f"{root}/songplays"
    for load, rows in ((1, p.where(first)), (2, p.where(~first))):
        numbered = sequential_ids(rows, mu.LOG_ORDER, "songplay_id", start, f"{root}/_work{load}")
        out = numbered.select("songplay_id", F.lit(load).alias("load"), sf.epoch_millis("ts").alias("start_time"),
                              F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                              sf.whole_number_user("userId").alias("user_id"))
        out.write.mode("append").parquet(target)
        start = max_id(spark.read.parquet(target), "songplay_id") + 1
        outputs.append(load)
    return spark.read.parquet(target).select("songplay_id", F.col("load").cast("int"), "start_time", "session_id",
                                             "item_in_session", "user_id")


def run_songs_insert_ignore_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert song records in two batches; only unseen song ids are added."""
    (catalog,) = _inputs(spark, source_dir, "song_catalog")
    root = run_folder(spark, "songs_insert_ignore_batches")
    table = SnapshotTable(spark, f"{root}/songs")
    first = F.col("source_file") < F.lit("song_data/8")
    rows = catalog.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration",
                          "source_file", "line_in_file")
    order = ["source_file", "line_in_file", "title", "artist_id", "year", "duration"]
    for batch in (rows.where(first), rows.where(~first)):
        merged = insert_ignore(table.read(), batch, ["song_id"], order)
        table.commit(merged.select("song_id", "title", "artist_id", "year", "duration"))
    return table.read()


# Staging -----------------------------------------------------------------------------------------

def run_stage_events_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    path = restage_table(mu.stage_events(log), f"{run_folder(spark, 'stage_events')}/staging_events")
    return mu.STAGING_EVENTS.read(spark, path)


def run_stage_songs_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    (catalog,) = _inputs(spark, source_dir, "song_catalog")
    path = restage_table(mu.stage_songs(catalog), f"{run_folder(spark, 'stage_songs')}/staging_songs")
    return mu.STAGING_SONGS.read(spark, path)


def log_month_prefix(run_date: dt.date) -> str:
    """The log folder of a run date's month, month not zero-padded: 2023-01-15 -> log_data/2023/1/."""
    return f"log_data/{run_date.year}/{run_date.month}/"


def run_stage_log_month(spark: SparkSession, source_dir: str, run_date: dt.date = dt.date(2023, 1, 15)) -> DataFrame:
    """Stage only the log files of the run date's month into the events staging table."""
    (log,) = _inputs(spark, source_dir, "activity_log")
    rows = log.where(F.col("source_file").startswith(log_month_prefix(run_date)))
    path = restage_table(mu.stage_events(rows), f"{run_folder(spark, 'stage_log_month')}/staging_events")
    return mu.STAGING_EVENTS.read(spark, path)


def run_load_dimension_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load distinct users twice into one 'delete-load' and one 'append-only' target."""
    (log,) = _inputs(spark, source_dir, "activity_log")
    root = run_folder(spark, "load_dimension_modes")
    src_path = write_parquet(mu.dim_users_distinct(log), f"{root}/source")
    view = f"users_source_{root.rsplit('-', 1)[-1]}"
    spark.read.parquet(src_path).createOrReplaceTempView(view)
    parts = []
    for mode in ("delete-load", "append-only"):
        target = f"{root}/{mode}"
        load_dimension(spark, target, f"SELECT * FROM {view}", mode)
        load_dimension(spark, target, spark.read.parquet(src_path), mode)
        parts.append(mu.USERS.read(spark, target).select(F.lit(mode).alias("mode"), *mu.USERS.column_names))
    spark.catalog.dropTempView(view)
    return parts[0].unionByName(parts[1])


def run_input_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every song and log input file with its record count."""
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    songs = catalog.groupBy("source_file").agg(F.count(F.lit(1)).alias("records")).withColumn("dataset", F.lit("songs"))
    logs = log.groupBy("source_file").agg(F.count(F.lit(1)).alias("records")).withColumn("dataset", F.lit("logs"))
    return songs.unionByName(logs).select("source_file", "dataset", "records")


# Event tables ----------------------------------------------------------------------------------------

def run_event_extract_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    path = ev.write_event_extract(log, f"{run_folder(spark, 'event_extract')}/event_datafile")
    return ev.read_event_extract(spark, path)


def _run_keyed(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    path = ev.store_keyed(build(log), name, f"{run_folder(spark, name)}/{name}")
    spec = {"song_by_session_item": ev.SONG_BY_SESSION_ITEM, "playlist_by_user_session": ev.PLAYLIST_BY_USER_SESSION,
            "listeners_by_song": ev.LISTENERS_BY_SONG}[name]
    return spec.read(spark, path)


def run_song_by_session_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_keyed(spark, source_dir, "song_by_session_item", ev.song_by_session_item)


def run_playlist_by_user_session(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_keyed(spark, source_dir, "playlist_by_user_session", ev.playlist_by_user_session).orderBy(
        "user_id", "session_id", "item_in_session")


def run_listeners_by_song(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_keyed(spark, source_dir, "listeners_by_song", ev.listeners_by_song).orderBy("song_title", "user_id")


def run_event_tables_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the events to CSV, build the three keyed tables from it, answer one lookup each."""
    (log,) = _inputs(spark, source_dir, "activity_log")
    root = run_folder(spark, "event_tables_build")
    extract = ev.read_in_play_order(spark, ev.write_event_extract(log, f"{root}/event_datafile"))
    specs = {"song_by_session_item": ev.SONG_BY_SESSION_ITEM, "playlist_by_user_session": ev.PLAYLIST_BY_USER_SESSION,
             "listeners_by_song": ev.LISTENERS_BY_SONG}
    tables = {}
    for name, df in ev.keyed_tables_from_extract(extract).items():
        tables[name] = specs[name].read(spark, ev.store_keyed(df, name, f"{root}/{name}"))
    song_key = ev.smallest_key(tables["song_by_session_item"], ["session_id", "item_in_session"])
    play_key = ev.smallest_key(tables["playlist_by_user_session"], ["user_id", "session_id"])
    title_key = ev.smallest_key(tables["listeners_by_song"], ["song_title"])
    lookups = {
        "song_by_session_item": ev.lookup_song(tables["song_by_session_item"], *song_key) if song_key else None,
        "playlist_by_user_session": ev.lookup_playlist(tables["playlist_by_user_session"], *play_key)
        if play_key else None,
        "listeners_by_song": ev.lookup_listeners(tables["listeners_by_song"], title_key[0]) if title_key else None,
    }
    parts = []
    for name, table in tables.items():
        found = lookups[name]
        n = F.lit(0).cast("bigint") if found is None else F.lit(found.count()).cast("bigint")
        parts.append(table.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows", n.alias("lookup_rows")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Analytics ------------------------------------------------------------------------------------------

def run_top_songs_by_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    return li.top_songs_by_plays(log, catalog)


def run_plays_by_hour_and_level(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return li.plays_by_hour_and_level(log)


def run_plays_by_weekday_and_level(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return li.plays_by_weekday_and_level(log)


def run_songs_per_artist_year(spark: SparkSession, source_dir: str) -> DataFrame:
    (catalog,) = _inputs(spark, source_dir, "song_catalog")
    return li.songs_per_artist_year(catalog)


def run_sessions_per_user_day(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return li.sessions_per_user_day(log)


def run_level_changes_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return li.level_changes_per_user(log)


def run_daily_listeners_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return li.daily_listeners_approx(log)


def run_songs_heard_together(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return li.songs_heard_together(log)


def run_song_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten new songs per listener, as of a week before the last play.

    The hits of that week are logged and stored, beside those of the most played songs.
    """
    (log,) = _inputs(spark, source_dir, "activity_log")
    as_of = rec.week_before_last_play(log)
    if as_of is None:
        return spark.createDataFrame([], "user_id int, rank int, artist string, song string")
    recommended, most_played = rec.recommend_songs(log, as_of)
    report = write_parquet(rec.later_hits(log, as_of, recommended=recommended, most_played=most_played),
                           f"{run_folder(spark, 'song_recommendations')}/hits")
    for row in spark.read.parquet(report).collect():
        logger.info("%s: %d of %d songs were played in the week after (%s)", row.method, row.hits, row.recommended, report)
    return recommended


def run_listener_retention_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return li.listener_retention_by_week(log)


def run_song_match_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    return li.song_match_gaps(log, catalog)


def run_song_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    (log,) = _inputs(spark, source_dir, "activity_log")
    return li.song_feedback(log)


def run_plays_by_recording(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    return li.plays_by_recording(log, catalog)


def run_play_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the constrained star, then report per log file which of its plays are in it."""
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    root = run_folder(spark, "play_load_audit")
    mu.load_upsert_star(spark, catalog, log, root)
    return mu.audit_plays(spark, log, root)


def run_erase_closed_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store five tables about listeners, then delete the rows of those who closed their account."""
    catalog, log = _inputs(spark, source_dir, "song_catalog", "activity_log")
    root = run_folder(spark, "erase_closed_accounts")
    er.load_personal_tables(spark, catalog, log, root)
    return er.erase_closed_accounts(spark, log, root)


def run_backfill_log_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill every month of the log, out of order and with one month loaded twice."""
    from ..streaming import backfill as bf
    (log,) = _inputs(spark, source_dir, "activity_log")
    months = bf.months_in_log(log)
    target = f"{run_folder(spark, 'backfill_log_months')}/plays"
    bf.backfill_months(spark, log, list(reversed(months[1:])), target)
    bf.backfill_months(spark, log, months[:2], target)
    return bf.read_backfill(spark, target)


# Checks -------------------------------------------------------------------------------------------------

INPUT_TABLES = ["song_catalog", "activity_log", "prior_users", "arrivals", "city_temperatures",
                "us_demographics", "label_file_lines"]


def run_check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the seven input tables, failing at the first empty one."""
    frames = _inputs(spark, source_dir, *INPUT_TABLES)
    return q.check_not_empty(list(zip(INPUT_TABLES, frames)))


def expected_checks(views: dict[str, str]) -> list[tuple[str, str, str]]:
    """The standing SQL checks of the music inputs, over the given view names."""
    a, p = views["activity_log"], views["prior_users"]
    return [
        ("no_null_ts", f"SELECT count(*) FROM {a} WHERE ts IS NULL", "0"),
        ("prior_user_key_repeats", f"SELECT count(*) - count(DISTINCT user_id) FROM {p}", "0"),
        ("plays_without_song", f"SELECT count(*) FROM {a} WHERE page = 'NextSong' AND song IS NULL", "0"),
    ]


def run_check_sql_expected(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Run the standing SQL checks; with ``raise_on_failure`` the run fails after reporting."""
    names = ["activity_log", "prior_users", "song_catalog"]
    token = run_folder(spark, "check_sql_expected").rsplit("-", 1)[-1]
    views = {}
    for n, df in zip(names, _inputs(spark, source_dir, *names)):
        views[n] = f"{n}_{token}"
        df.createOrReplaceTempView(views[n])
    report = q.sql_expectation_report(spark, expected_checks(views)).cache()
    report.count()
    for v in views.values():
        spark.catalog.dropTempView(v)
    if raise_on_failure:
        q.assert_passed(report)
    return report


def run_check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    entries = [("arrivals", ["cicid"]), ("song_catalog", ["song_id"]), ("prior_users", ["user_id"]),
               ("activity_log", ["sessionId", "itemInSession"]), ("us_demographics", ["City", "State", "Race"])]
    return q.unique_key_report([(t, read_input(spark, source_dir, t), k) for t, k in entries])


def run_find_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators.dedup import duplicates_after_first
    (demo,) = _inputs(spark, source_dir, "us_demographics")
    return duplicates_after_first(demo, ["City", "State", "Race"])


def run_check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in required columns of the upsert star's candidate rows."""
    log, catalog = _inputs(spark, source_dir, "activity_log", "song_catalog")
    p = mu.plays(log).select(F.col("ts").alias("start_time"), sf.whole_number_user("userId").alias("user_id"))
    return q.required_null_report([
        ("songplays", p, ["start_time", "user_id"]),
        ("songs", catalog, ["title", "duration"]),
        ("artists", catalog.select(F.col("artist_name").alias("name")), ["name"]),
    ])


def run_check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    log, prior = _inputs(spark, source_dir, "activity_log", "prior_users")
    child = mu.plays(log).select(sf.whole_number_user("userId").cast("bigint").alias("user_id"))
    return q.foreign_key_orphans(child, "user_id", prior, "user_id")


def run_check_key_declared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared primary keys of the stored warehouse tables, with a warning where none is
    declared, and whether the stored rows actually hold each declared key once."""
    from . import immigration as im
    arrivals, temps, demo, lines = _inputs(spark, source_dir, "arrivals", "city_temperatures",
                                           "us_demographics", "label_file_lines")
    root = run_folder(spark, "check_key_declared")
    im.write_immigration_star(spark, arrivals, temps, demo, lines, root)
    declared = q.declared_keys_report(im.STAR_SPECS)
    stored = q.unique_key_report([(s.name, s.read(spark, f"{root}/{s.name}"), list(s.primary_key))
                                  for s in im.STAR_SPECS if s.primary_key])
    return (declared.join(stored.select("table_name", "rows", "distinct_keys", "is_unique"), "table_name", "left")
            .select("table_name", "key_columns", "key_column_count", "rows", "distinct_keys", "is_unique",
                    "warning"))


# Reference SQL ---------------------------------------------------------------------------------------

def _nf(cols):
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


_LOG_ORDER_SQL = _nf(mu.LOG_ORDER)
_UID = "TRY_CAST(userId AS INTEGER)"
_MS = "make_timestamp(ts * 1000)"
_SEC = "make_timestamp((ts // 1000) * 1000000)"

DIM_SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_catalog
"""

DIM_ARTISTS_FIRST_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS FIRST, source_file NULLS FIRST,
      line_in_file NULLS FIRST, num_songs NULLS FIRST, artist_latitude NULLS FIRST, artist_longitude NULLS FIRST,
      artist_location NULLS FIRST, artist_name NULLS FIRST, title NULLS FIRST, duration NULLS FIRST,
      year NULLS FIRST) AS rn FROM song_catalog)
WHERE rn = 1
"""

_LISTENER_PLAYS = f"SELECT *, {_UID} AS user_id FROM activity_log WHERE page = 'NextSong' AND {_UID} IS NOT NULL"

DIM_USERS_DISTINCT_SQL = f"""
SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM ({_LISTENER_PLAYS})
"""

DIM_USERS_CURRENT_SQL = f"""
WITH p AS ({_LISTENER_PLAYS}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_LOG_ORDER_SQL}) AS rn FROM p)
      WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_nf(mu.LOG_ORDER).replace('ASC NULLS FIRST', 'DESC NULLS LAST')}) AS rn
      FROM p) WHERE rn = 1)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l ON f.user_id = l.user_id
"""

_TIME_COLS = ("CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day, "
              "CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month, "
              "CAST(year(start_time) AS INTEGER) AS year")

DIM_TIME_FROM_PLAYS_SQL = f"""
SELECT start_time, {_TIME_COLS}, CAST(isodow(start_time) - 1 AS VARCHAR) AS weekday
FROM (SELECT DISTINCT {_MS} AS start_time FROM activity_log WHERE page = 'NextSong')
"""

DIM_TIME_LAKE_SQL = f"""
SELECT start_time, {_TIME_COLS}, strftime(start_time, '%a') AS weekday
FROM (SELECT DISTINCT {_MS} AS start_time FROM activity_log WHERE page = 'NextSong')
"""

# The lake's songplays without their open id: every distinct pairing of a play with a
# catalogue song on exact title, artist name and duration.
_LOG_NO_FILE = ", ".join(f"p.{c}" for c in mu.LOG_COLUMNS if c != "source_file")
_SONG_NO_FILE = ", ".join(f"s.{c}" for c in mu.SONG_COLUMNS if c not in ("source_file", "line_in_file"))
MUSIC_STAR_LAKE_ROWS_SQL = f"""
SELECT {_MS} AS start_time, {_UID} AS user_id, level, song_id, artist_id, CAST(sessionId AS INTEGER) AS session_id,
       location, userAgent AS user_agent, CAST(year({_MS}) AS INTEGER) AS year,
       CAST(month({_MS}) AS INTEGER) AS month
FROM (SELECT DISTINCT {_LOG_NO_FILE}, {_SONG_NO_FILE}
      FROM activity_log p JOIN song_catalog s
        ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
      WHERE p.page = 'NextSong')
"""

SONG_FILES_FIRST_RECORD_SQL = """
SELECT source_file, song_id, title, artist_id, artist_name, duration, CAST(year AS INTEGER) AS year
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_in_file, song_id, title, artist_id,
      artist_name, duration, year) AS rn FROM song_catalog) WHERE rn = 1
"""

_INCREMENTAL_FACT = f"""
SELECT md5(CAST(CAST(p.sessionId AS INTEGER) AS VARCHAR) || strftime({_SEC.replace('ts', 'p.ts')}, '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       {_SEC.replace('ts', 'p.ts')} AS start_time, TRY_CAST(p.userId AS INTEGER) AS user_id, p.level, s.song_id,
       s.artist_id, CAST(p.sessionId AS INTEGER) AS session_id, p.location, p.userAgent AS user_agent
FROM (SELECT * FROM activity_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL) p
LEFT JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name
     AND round(p.length) = round(s.duration)
"""

MUSIC_STAR_INCREMENTAL_SQL = _INCREMENTAL_FACT

DIM_TIME_FROM_FACT_SQL = f"""
SELECT start_time, {_TIME_COLS}, CAST(dayofweek(start_time) AS INTEGER) AS weekday FROM ({_INCREMENTAL_FACT})
"""

_WAREHOUSE_ROWS = f"""
SELECT DISTINCT {_SEC.replace('ts', 'p.ts')} AS start_time, TRY_CAST(p.userId AS INTEGER) AS user_id, p.level,
       s.song_id, s.artist_id, CAST(p.sessionId AS INTEGER) AS session_id, p.location, p.userAgent AS user_agent
FROM (SELECT * FROM activity_log WHERE page = 'NextSong') p
JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""

MUSIC_STAR_WAREHOUSE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_nf(mu.WAREHOUSE_ORDER)}) - 1 AS BIGINT) AS songplay_id, start_time,
       user_id, level, song_id, artist_id, session_id, location, user_agent
FROM ({_WAREHOUSE_ROWS})
"""

SORTED_FACT_LAYOUT_SQL = MUSIC_STAR_WAREHOUSE_SQL

_SONG_ORDER = _nf([c for c in mu.SONG_COLUMNS if c != "song_id"])

MUSIC_STAR_UPSERT_SQL = f"""
WITH p AS (SELECT * FROM activity_log WHERE page = 'NextSong' AND {_UID} IS NOT NULL),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ts ORDER BY {_LOG_ORDER_SQL}) AS rn FROM p)
          WHERE rn = 1),
songs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY {_SONG_ORDER}) AS rn
          FROM song_catalog) WHERE rn = 1),
artists AS ({DIM_ARTISTS_FIRST_SQL}),
m AS (SELECT s.title, s.duration, a.name, min(s.song_id) AS song_id FROM songs s JOIN artists a
      ON s.artist_id = a.artist_id GROUP BY 1, 2, 3),
mm AS (SELECT m.title, m.duration, m.name, m.song_id, s.artist_id FROM m JOIN songs s ON m.song_id = s.song_id)
SELECT CAST(row_number() OVER (ORDER BY f.ts) AS BIGINT) AS songplay_id, make_timestamp(f.ts * 1000) AS start_time,
       TRY_CAST(f.userId AS INTEGER) AS user_id, f.level, mm.song_id, mm.artist_id,
       CAST(f.sessionId AS INTEGER) AS session_id, f.location, f.userAgent AS user_agent
FROM first f LEFT JOIN mm ON f.song = mm.title AND f.length = mm.duration AND f.artist = mm.name
"""

UPSERT_USERS_PRIOR_SQL = f"""
WITH src AS ({DIM_USERS_CURRENT_SQL})
SELECT coalesce(t.user_id, CAST(s.user_id AS BIGINT)) AS user_id,
       CASE WHEN t.user_id IS NOT NULL THEN t.first_name ELSE s.first_name END AS first_name,
       CASE WHEN t.user_id IS NOT NULL THEN t.last_name ELSE s.last_name END AS last_name,
       CASE WHEN t.user_id IS NOT NULL THEN t.gender ELSE s.gender END AS gender,
       CASE WHEN s.user_id IS NOT NULL THEN s.level ELSE t.level END AS level
FROM prior_users t FULL OUTER JOIN src s ON t.user_id = s.user_id
"""

SONGPLAY_ID_CONTINUATION_SQL = f"""
WITH p AS (SELECT *, CASE WHEN starts_with(source_file, 'log_data/2023/1/') THEN 1 ELSE 2 END AS load
           FROM activity_log WHERE page = 'NextSong')
SELECT CAST(row_number() OVER (ORDER BY load, {_LOG_ORDER_SQL}) AS BIGINT) AS songplay_id, CAST(load AS INTEGER) AS load,
       {_MS} AS start_time, sessionId AS session_id, itemInSession AS item_in_session, {_UID} AS user_id
FROM p
"""

SONGS_INSERT_IGNORE_BATCHES_SQL = """
WITH b AS (SELECT *, CASE WHEN source_file < 'song_data/8' THEN 1 ELSE 2 END AS batch FROM song_catalog)
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY batch, source_file, line_in_file, title NULLS FIRST,
      artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn FROM b) WHERE rn = 1
"""

STAGE_EVENTS_TYPED_SQL = """
SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
       lastName AS last_name, length, level, location, method, page, registration,
       CAST(sessionId AS INTEGER) AS session_id, song, CAST(status AS INTEGER) AS status, ts,
       userAgent AS user_agent, TRY_CAST(userId AS INTEGER) AS user_id
FROM activity_log
"""

STAGE_LOG_MONTH_SQL = STAGE_EVENTS_TYPED_SQL + " WHERE starts_with(source_file, 'log_data/2023/1/')"

STAGE_SONGS_TYPED_SQL = """
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
       artist_name, song_id, title, duration, CAST(year AS INTEGER) AS year
FROM song_catalog
"""

EVENT_EXTRACT_CSV_SQL = """
SELECT artist, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
       lastName AS last_name, CAST(length AS FLOAT) AS length, level, location,
       CAST(sessionId AS INTEGER) AS session_id, song, TRY_CAST(userId AS INTEGER) AS user_id
FROM activity_log WHERE artist IS NOT NULL AND artist <> ''
"""

LOAD_DIMENSION_MODES_SQL = f"""
WITH u AS ({DIM_USERS_DISTINCT_SQL})
SELECT 'delete-load' AS mode, * FROM u
UNION ALL SELECT 'append-only', * FROM u
UNION ALL SELECT 'append-only', * FROM u
"""

INPUT_FILE_INVENTORY_SQL = """
SELECT source_file, 'songs' AS dataset, CAST(count(*) AS BIGINT) AS records FROM song_catalog GROUP BY 1
UNION ALL
SELECT source_file, 'logs', CAST(count(*) AS BIGINT) FROM activity_log GROUP BY 1
"""

SONG_BY_SESSION_ITEM_SQL = """
SELECT CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
       artist AS artist_name, song AS song_title, CAST(length AS FLOAT) AS song_length
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY ts DESC NULLS LAST,
      userId DESC NULLS LAST, song DESC NULLS LAST, artist DESC NULLS LAST, length DESC NULLS LAST) AS rn
      FROM activity_log WHERE artist IS NOT NULL AND artist <> '') WHERE rn = 1
"""

PLAYLIST_BY_USER_SESSION_SQL = f"""
SELECT user_id, CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
       artist AS artist_name, song AS song_title, firstName AS first_name, lastName AS last_name
FROM (SELECT *, {_UID} AS user_id, row_number() OVER (PARTITION BY {_UID}, sessionId, itemInSession
      ORDER BY ts DESC NULLS LAST, song DESC NULLS LAST, artist DESC NULLS LAST, firstName DESC NULLS LAST,
      lastName DESC NULLS LAST) AS rn
      FROM activity_log WHERE artist IS NOT NULL AND artist <> '' AND {_UID} IS NOT NULL) WHERE rn = 1
"""

LISTENERS_BY_SONG_SQL = f"""
SELECT song AS song_title, user_id, firstName AS first_name, lastName AS last_name
FROM (SELECT *, {_UID} AS user_id, row_number() OVER (PARTITION BY song, {_UID}
      ORDER BY ts DESC, sessionId DESC, itemInSession DESC, firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS rn
      FROM activity_log WHERE artist IS NOT NULL AND artist <> '' AND song IS NOT NULL AND {_UID} IS NOT NULL)
WHERE rn = 1
"""

EVENT_TABLES_BUILD_SQL = f"""
WITH a AS ({SONG_BY_SESSION_ITEM_SQL}), b AS ({PLAYLIST_BY_USER_SESSION_SQL}), c AS ({LISTENERS_BY_SONG_SQL}),
ka AS (SELECT session_id, item_in_session FROM a ORDER BY 1, 2 LIMIT 1),
kb AS (SELECT user_id, session_id FROM b ORDER BY 1, 2 LIMIT 1),
kc AS (SELECT song_title FROM c ORDER BY 1 LIMIT 1)
SELECT 'song_by_session_item' AS table_name, CAST((SELECT count(*) FROM a) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM a JOIN ka USING (session_id, item_in_session)) AS BIGINT) AS lookup_rows
UNION ALL SELECT 'playlist_by_user_session', (SELECT count(*) FROM b),
       (SELECT count(*) FROM b JOIN kb USING (user_id, session_id))
UNION ALL SELECT 'listeners_by_song', (SELECT count(*) FROM c), (SELECT count(*) FROM c JOIN kc USING (song_title))
"""

TOP_SONGS_BY_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong'),
s AS (SELECT DISTINCT title, artist_name, duration, song_id FROM song_catalog),
c AS (SELECT s.song_id, count(*) AS plays FROM p JOIN s ON p.song = s.title AND p.artist = s.artist_name
      AND p.length = s.duration GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id,
      CAST(plays AS BIGINT) AS plays FROM c)
SELECT * FROM r WHERE rank <= 20
"""

PLAYS_BY_HOUR_AND_LEVEL_SQL = f"""
SELECT CAST(hour({_MS}) AS INTEGER) AS hour, level, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS BIGINT) AS listeners
FROM (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong') GROUP BY 1, 2
"""

PLAYS_BY_WEEKDAY_AND_LEVEL_SQL = f"""
SELECT CAST(isodow({_MS}) AS INTEGER) AS weekday_number, strftime({_MS}, '%a') AS weekday, level,
       CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS BIGINT) AS listeners
FROM (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong') GROUP BY 1, 2, 3
"""

SONGS_PER_ARTIST_YEAR_SQL = f"""
SELECT artist_id, year, CAST(count(DISTINCT song_id) AS BIGINT) AS songs,
       CAST(count(DISTINCT title) AS BIGINT) AS titles
FROM ({DIM_SONGS_DISTINCT_SQL}) GROUP BY artist_id, year
"""

SESSIONS_PER_USER_DAY_SQL = f"""
WITH p AS (SELECT *, {_UID} AS user_id FROM (SELECT DISTINCT * FROM activity_log)
           WHERE page = 'NextSong' AND {_UID} IS NOT NULL),
s AS (SELECT user_id, CAST({_MS} AS DATE) AS day, sessionId, count(*) AS n,
             (max(ts) - min(ts)) / 60000.0 AS minutes
      FROM p GROUP BY 1, 2, 3)
SELECT user_id, day, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(n) AS BIGINT) AS plays,
       avg(minutes) AS avg_session_minutes, max(minutes) AS max_session_minutes
FROM s GROUP BY user_id, day
"""

LEVEL_CHANGES_PER_USER_SQL = f"""
WITH p AS (SELECT *, {_UID} AS user_id FROM (SELECT DISTINCT * FROM activity_log)
           WHERE page = 'NextSong' AND {_UID} IS NOT NULL),
o AS (SELECT user_id, ts, level,
             lag(level) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, sessionId NULLS FIRST,
                              itemInSession NULLS FIRST, level NULLS FIRST) AS from_level
      FROM p)
SELECT user_id, from_level, level AS to_level, CAST(count(*) AS BIGINT) AS changes,
       min(make_timestamp(ts * 1000)) AS first_change_at, max(make_timestamp(ts * 1000)) AS last_change_at
FROM o WHERE from_level IS NOT NULL AND from_level <> level
GROUP BY user_id, from_level, level
"""

CHECK_NOT_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for i, t in enumerate(INPUT_TABLES, start=1))

CHECK_SQL_EXPECTED_SQL = """
SELECT 'no_null_ts' AS check_name, CAST(count(*) AS VARCHAR) AS actual, '0' AS expected, count(*) = 0 AS passed
FROM activity_log WHERE ts IS NULL
UNION ALL
SELECT 'prior_user_key_repeats', CAST(count(*) - count(DISTINCT user_id) AS VARCHAR), '0',
       count(*) - count(DISTINCT user_id) = 0 FROM prior_users
UNION ALL
SELECT 'plays_without_song', CAST(count(*) AS VARCHAR), '0', count(*) = 0
FROM activity_log WHERE page = 'NextSong' AND song IS NULL
"""

CHECK_UNIQUE_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS BIGINT) AS distinct_keys, "
    f"count(*) = (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS is_unique FROM {t}"
    for t, k in [("arrivals", ["cicid"]), ("song_catalog", ["song_id"]), ("prior_users", ["user_id"]),
                 ("activity_log", ["sessionId", "itemInSession"]), ("us_demographics", ["City", "State", "Race"])])

FIND_DUPLICATES_SQL = """
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY City, State, Race ORDER BY
      Median_Age NULLS FIRST, Male_Population NULLS FIRST, Female_Population NULLS FIRST,
      Total_Population NULLS FIRST, Number_of_Veterans NULLS FIRST, Foreign_born NULLS FIRST,
      Average_Household_Size NULLS FIRST, State_Code NULLS FIRST, Race_Count NULLS FIRST) AS INTEGER) AS occurrence
      FROM us_demographics) WHERE occurrence >= 2
"""

CHECK_NOT_NULL_SQL = f"""
SELECT 'songplays' AS table_name, 'start_time' AS column_name,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS null_rows FROM activity_log WHERE page = 'NextSong'
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE {_UID} IS NULL) FROM activity_log
  WHERE page = 'NextSong'
UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM song_catalog
UNION ALL SELECT 'songs', 'duration', count(*) FILTER (WHERE duration IS NULL) FROM song_catalog
UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE artist_name IS NULL) FROM song_catalog
"""

CHECK_FOREIGN_KEYS_SQL = f"""
SELECT CAST({_UID} AS BIGINT) AS user_id, CAST(count(*) AS BIGINT) AS plays FROM activity_log
WHERE page = 'NextSong' AND {_UID} IS NOT NULL AND {_UID} NOT IN (SELECT user_id FROM prior_users)
GROUP BY 1
"""

BACKFILL_LOG_MONTHS_SQL = f"""
SELECT make_date(CAST(regexp_extract(source_file, '^log_data/([0-9]+)/', 1) AS INTEGER),
                 CAST(regexp_extract(source_file, '^log_data/[0-9]+/([0-9]+)/', 1) AS INTEGER), 1) AS load_month,
       {_MS} AS start_time, {_UID} AS user_id, level, sessionId AS session_id, itemInSession AS item_in_session,
       song, artist, length, location, userAgent AS user_agent
FROM activity_log WHERE page = 'NextSong'
"""

_DATABASE_ROWS = {
    "staging_events": "SELECT 1 FROM activity_log", "staging_songs": "SELECT 1 FROM song_catalog",
    "songplay": _WAREHOUSE_ROWS, "users": DIM_USERS_DISTINCT_SQL, "song": DIM_SONGS_DISTINCT_SQL,
    "artist": "SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog",
    "time": _WAREHOUSE_ROWS}
WAREHOUSE_RESET_AND_RELOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{s.name}' AS table_name, CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type,
       CAST((SELECT count(*) FROM ({_DATABASE_ROWS[s.name]})) AS BIGINT) AS rows
FROM (VALUES {", ".join(f"({i}, '{c}', '{t}')" for i, (c, t) in enumerate(s.columns, 1))}) c(position, column_name, data_type)"""
    for s in mdb.DATABASE_TABLES)

SONGS_HEARD_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT userId, sessionId, artist, song FROM activity_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
p AS (SELECT a.artist, a.song, b.artist AS companion_artist, b.song AS companion_song, count(*) AS sessions
      FROM h a JOIN h b ON a.userId = b.userId AND a.sessionId = b.sessionId
       AND (a.artist <> b.artist OR a.song <> b.song)
      GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY artist, song ORDER BY sessions DESC, companion_artist, companion_song) AS rank
      FROM p)
SELECT artist, song, CAST(rank AS INTEGER) AS rank, companion_artist, companion_song, CAST(sessions AS BIGINT) AS sessions
FROM r WHERE rank <= 10
"""

LISTENER_RETENTION_BY_WEEK_SQL = f"""
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('week', {_MS}) AS DATE) AS week FROM activity_log
           WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, min(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort_week, cohort_size,
             unnest(range((((SELECT max(week) FROM a) - cohort_week) // 7 + 1)::BIGINT)) AS weeks_since FROM s)
SELECT g.cohort_week, CAST(g.weeks_since AS INTEGER) AS weeks_since, CAST(any_value(g.cohort_size) AS BIGINT) AS cohort_size,
       CAST(count(a.userId) AS BIGINT) AS active, count(a.userId) / any_value(CAST(g.cohort_size AS DOUBLE)) AS retention
FROM g JOIN f ON f.cohort_week = g.cohort_week
LEFT JOIN a ON a.userId = f.userId AND a.week = g.cohort_week + CAST(7 * g.weeks_since AS INTEGER)
GROUP BY g.cohort_week, g.weeks_since
"""

SONG_MATCH_GAPS_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong'),
u AS (SELECT song, artist, length, count(*) AS plays FROM p
      WHERE NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length)
      GROUP BY 1, 2, 3),
n AS (SELECT u.song, u.artist, u.length, s.song_id, abs(s.duration - u.length) AS gap,
             row_number() OVER (PARTITION BY u.song, u.artist, u.length ORDER BY abs(s.duration - u.length), s.song_id) AS place
      FROM u JOIN song_catalog s ON lower(trim(s.title, ' ')) = lower(trim(u.song, ' '))
                                AND lower(trim(s.artist_name, ' ')) = lower(trim(u.artist, ' '))
      WHERE u.length IS NOT NULL)
SELECT u.song, u.artist, u.length, CAST(u.plays AS BIGINT) AS plays,
       CASE WHEN u.song IS NULL OR u.artist IS NULL OR u.length IS NULL THEN 'incomplete'
            WHEN n.gap = 0 THEN 'text' WHEN n.gap > 0 THEN 'length' ELSE 'absent' END AS reason, n.song_id
FROM u LEFT JOIN n ON n.place = 1 AND u.song IS NOT DISTINCT FROM n.song AND u.artist IS NOT DISTINCT FROM n.artist
                  AND u.length IS NOT DISTINCT FROM n.length
"""

_FEEDBACK = "('Thumbs Up', 'Thumbs Down', 'Add to Playlist')"
SONG_FEEDBACK_SQL = f"""
WITH d AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM activity_log WHERE userId <> '')),
p AS (SELECT * FROM d WHERE page = 'NextSong'),
f AS (SELECT d.id, d.page, p.artist, p.song,
             row_number() OVER (PARTITION BY d.id ORDER BY p.ts DESC, p.itemInSession DESC, p.artist DESC NULLS LAST, p.song DESC NULLS LAST) AS place
      FROM d JOIN p ON d.userId = p.userId AND d.sessionId = p.sessionId
                   AND (p.ts < d.ts OR p.ts = d.ts AND p.itemInSession < d.itemInSession)
      WHERE d.page IN {_FEEDBACK}),
a AS (SELECT page, artist, song FROM p UNION ALL SELECT page, artist, song FROM f WHERE place = 1),
c AS (SELECT artist, song, CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
             CAST(count(*) FILTER (WHERE page = 'Thumbs Up') AS BIGINT) AS thumbs_up, CAST(count(*) FILTER (WHERE page = 'Thumbs Down') AS BIGINT) AS thumbs_down,
             CAST(count(*) FILTER (WHERE page = 'Add to Playlist') AS BIGINT) AS playlist_adds
      FROM a GROUP BY artist, song)
SELECT *, CASE WHEN thumbs_up + thumbs_down > 0 THEN CAST(thumbs_up AS DOUBLE) / (thumbs_up + thumbs_down) END AS approval FROM c
"""

PLAYS_BY_RECORDING_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT song_id, title, artist_name, duration, artist_id, lower(trim(title, ' ')) AS t, lower(trim(artist_name, ' ')) AS a FROM song_catalog),
links AS (SELECT DISTINCT x.song_id AS a, y.song_id AS b FROM s x JOIN s y ON x.duration = y.duration AND x.t = y.t AND (x.artist_id = y.artist_id OR x.a = y.a)),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
r AS (SELECT a AS song_id, min(b) AS recording_id FROM reach GROUP BY 1),
p AS (SELECT song, artist, length, count(*) AS n FROM (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong') GROUP BY ALL),
k AS (SELECT DISTINCT recording_id, title, artist_name, duration FROM s JOIN r USING (song_id)),
c AS (SELECT recording_id, sum(n) AS plays FROM k JOIN p ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration GROUP BY 1)
SELECT r.recording_id, list(r.song_id ORDER BY r.song_id) AS song_ids, CAST(coalesce(any_value(c.plays), 0) AS BIGINT) AS plays
FROM r LEFT JOIN c ON c.recording_id = r.recording_id GROUP BY r.recording_id
"""

_BUT_FILE = [c for c in mu.LOG_COLUMNS if c != "source_file"]
PLAY_LOAD_AUDIT_SQL = f"""
WITH l AS (SELECT *, {_UID} AS uid, row_number() OVER () AS id FROM activity_log),
o AS (SELECT *, row_number() OVER (PARTITION BY ts ORDER BY {_LOG_ORDER_SQL}, id) AS place FROM l WHERE page = 'NextSong' AND uid IS NOT NULL),
k AS (SELECT o.source_file, o.ts, CASE WHEN o.place = 1 THEN 'loaded'
             WHEN {" AND ".join(f"o.{c} IS NOT DISTINCT FROM w.{c}" for c in _BUT_FILE)} THEN 'repeated' ELSE 'lost' END AS kind
      FROM o JOIN o w ON w.ts = o.ts AND w.place = 1),
u AS ({MUSIC_STAR_UPSERT_SQL}),
n AS (SELECT k.source_file, count(*) FILTER (WHERE kind = 'loaded') AS loaded, count(*) FILTER (WHERE kind = 'repeated') AS repeated,
             count(*) FILTER (WHERE kind = 'lost') AS lost, count(*) FILTER (WHERE kind = 'loaded' AND u.song_id IS NULL) AS without_song
      FROM k JOIN u ON u.start_time = make_timestamp(k.ts * 1000) GROUP BY 1),
f AS (SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE page = 'NextSong') AS plays,
             count(*) FILTER (WHERE page = 'NextSong' AND uid IS NULL) AS rejected FROM l GROUP BY 1)
SELECT f.source_file, CAST(lines AS BIGINT) AS lines, CAST(plays AS BIGINT) AS plays, CAST(rejected AS BIGINT) AS rejected,
       CAST(coalesce(loaded, 0) AS BIGINT) AS loaded, CAST(coalesce(repeated, 0) AS BIGINT) AS repeated, CAST(coalesce(lost, 0) AS BIGINT) AS lost,
       CAST(coalesce(without_song, 0) AS BIGINT) AS without_song
FROM f LEFT JOIN n ON n.source_file = f.source_file
"""

_PERSONAL_ROWS = {
    "staging_events": STAGE_EVENTS_TYPED_SQL, "songplays": MUSIC_STAR_LAKE_ROWS_SQL, "users": DIM_USERS_DISTINCT_SQL,
    "playlist_by_user_session": PLAYLIST_BY_USER_SESSION_SQL, "listeners_by_song": LISTENERS_BY_SONG_SQL}
ERASE_CLOSED_ACCOUNTS_SQL = f"WITH gone AS (SELECT DISTINCT {_UID} AS id FROM activity_log WHERE page = 'Cancellation Confirmation' AND {_UID} IS NOT NULL) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(gone.id) AS BIGINT) AS erased,
       CAST(count(*) - count(gone.id) AS BIGINT) AS rows_after FROM ({rows}) r LEFT JOIN gone ON gone.id = r.user_id""" for name, rows in _PERSONAL_ROWS.items())
