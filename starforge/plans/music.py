"""Music-streaming star schema: songplays fact with songs, artists, users and time.

One set of transforms serves four load styles that give different, well-defined results
from the same song records and activity log:

* ``upsert``: first play per millisecond, first matching song, ids 1..n, merged on rerun;
* ``warehouse``: matched plays only, whole-second times, distinct rows numbered from 0;
* ``lake``: matched plays, distinct over all joined columns, sparse unique ids, partitioned;
* ``incremental``: every play with an md5 id, durations compared as whole numbers.

"First" and "last" always follow a total order (``LOG_ORDER`` for plays), never file
or task order.  The song catalogue and the log both grow with the data, so their joins
are left to the planner: adaptive execution broadcasts a side only when its measured size
is small and splits skewed join keys (popular songs) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import functions as sf
from ..operators import quality as q
from ..operators.dedup import first_per_key, row_digest
from ..operators.keys import max_id, sequential_ids, unique_ids
from ..operators.merge import SnapshotTable, insert_ignore, upsert_columns
from ..operators.sinks import load_dimension, restage_table, write_parquet, write_partitioned, writer_tasks
from ..session import run_folder
from ..tables import spec

PLAY_PAGE = "NextSong"

# Raw log columns in file order, and the total order of plays built from them.
LOG_COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
               "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
               "userAgent", "userId", "source_file"]
LOG_ORDER = ["ts", "sessionId", "itemInSession"] + [c for c in LOG_COLUMNS
                                                    if c not in ("ts", "sessionId", "itemInSession")]
SONG_COLUMNS = ["song_id", "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
                "artist_name", "title", "duration", "year", "source_file", "line_in_file"]
ARTIST_ORDER = ["song_id", "source_file", "line_in_file"]

SONGPLAYS = spec(
    "songplays",
    "songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, artist_id string, "
    "session_id int, location string, user_agent string",
    primary_key=("songplay_id",), required=("songplay_id", "start_time", "user_id"),
    foreign_keys=(("user_id", "users", "user_id"), ("song_id", "songs", "song_id"),
                  ("artist_id", "artists", "artist_id"), ("start_time", "time", "start_time")),
    sort_by=("start_time",))
SONGPLAYS_HASHED = spec(
    "songplays",
    "songplay_id string, start_time timestamp, user_id int, level string, song_id string, artist_id string, "
    "session_id int, location string, user_agent string")
SONGPLAYS_LAKE = spec(
    "songplays",
    "songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, artist_id string, "
    "session_id int, location string, user_agent string, year int, month int", partition_by=("year", "month"))
SONGS = spec("songs", "song_id string, title string, artist_id string, year int, duration double",
             primary_key=("song_id",), required=("song_id", "title", "duration"),
             foreign_keys=(("artist_id", "artists", "artist_id"),))
ARTISTS = spec("artists", "artist_id string, name string, location string, latitude double, longitude double",
               primary_key=("artist_id",), required=("artist_id", "name"))
USERS = spec("users", "user_id int, first_name string, last_name string, gender string, level string",
             primary_key=("user_id",), required=("user_id", "level"))
TIME = spec("time", "start_time timestamp, hour int, day int, week int, month int, year int, weekday string",
            primary_key=("start_time",), required=("start_time",))
TIME_SUNDAY0 = spec("time", "start_time timestamp, hour int, day int, week int, month int, year int, weekday int")
STAGING_EVENTS = spec(
    "staging_events",
    "artist string, auth string, first_name string, gender string, item_in_session int, last_name string, "
    "length double, level string, location string, method string, page string, registration double, "
    "session_id int, song string, status int, ts bigint, user_agent string, user_id int")
STAGING_SONGS = spec(
    "staging_songs",
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
    "artist_name string, song_id string, title string, duration double, year int")
MUSIC_SPECS = [SONGPLAYS, SONGS, ARTISTS, USERS, TIME]

# Raw field feeding each staging column, where the names differ.
STAGING_EVENT_FIELDS = {"first_name": "firstName", "item_in_session": "itemInSession", "last_name": "lastName",
                        "session_id": "sessionId", "user_agent": "userAgent", "user_id": "userId"}


# Plays, users, songs and artists -----------------------------------------------------------

def plays(log: DataFrame) -> DataFrame:
    """Song-play events of the activity log."""
    return log.where(F.col("page") == PLAY_PAGE)


def with_user_id(log: DataFrame) -> DataFrame:
    """Add ``user_id``: userId as an int, NULL when empty or not a whole number."""
    return log.withColumn("user_id", sf.whole_number_user("userId"))


def listener_plays(log: DataFrame) -> DataFrame:
    """Plays by identified listeners (whole-number userId)."""
    return with_user_id(plays(log)).where(F.col("user_id").isNotNull())


def dim_users_distinct(log: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) of listener plays."""
    return listener_plays(log).select(
        "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level").distinct()


def dim_users_current(log: DataFrame) -> DataFrame:
    """One row per listener: name and gender of the first play, level of the last one.

    Plays are first reduced to the few names and levels of each listener, with the times between
    which each was seen.  Whole plays are compared only where two of them share a first or last time.
    """
    name = ["firstName", "gender", "lastName"]
    p = listener_plays(log).withColumn("ts", F.coalesce("ts", F.lit(-2 ** 63)))   # a NULL time comes before all others
    seen = p.groupBy("user_id", *name, "level").agg(F.min("ts").alias("since"), F.max("ts").alias("until"))
    found = seen.groupBy("user_id").agg(
        F.min(F.struct("since", *name)).alias("first"), F.max(F.struct(F.bitwise_not("since").alias("not_since"), *name)).alias("first_rival"),
        F.max(F.struct("until", "level")).alias("last"), F.min(F.struct(F.bitwise_not("until").alias("not_until"), "level")).alias("last_rival"))
    same = [F.col(f"first.{c}").eqNullSafe(F.col(f"first_rival.{c}")) for c in name] + [F.col("last.level").eqNullSafe(F.col("last_rival.level"))]
    found = found.select("user_id", "first", "last", reduce(and_, same).alias("clear"))

    def users(df: DataFrame) -> DataFrame:
        return df.select("user_id", F.col("first.firstName").alias("first_name"), F.col("first.lastName").alias("last_name"), "first.gender", "last.level")

    unclear = found.where("not clear").select("user_id", F.explode(F.array("first.since", "last.until")).alias("ts"))
    # Hardly any are expected; once stored, their size tells how to find their plays.
    unclear = log.sparkSession.read.parquet(write_parquet(unclear, f"{run_folder(log.sparkSession, 'users-current')}/unclear"))
    if unclear.isEmpty():
        return users(found)
    # The wanted values are part of the order, so the columns after them cannot change the choice and are not read.
    compared = p.join(unclear, ["user_id", "ts"], "left_semi").groupBy("user_id").agg(
        F.min(F.struct(*LOG_ORDER[:LOG_ORDER.index("lastName") + 1])).alias("first"),
        F.max(F.struct(*LOG_ORDER[:LOG_ORDER.index("level") + 1])).alias("last"))
    return users(found.where("clear")).unionByName(users(compared))


def dim_songs_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) over all song records."""
    return catalog.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
                          "duration").distinct()


def dim_songs_first(catalog: DataFrame) -> DataFrame:
    """One row per song_id: its first record ordered by song_id, then the other columns."""
    order = [c for c in SONG_COLUMNS if c != "song_id"]
    won = first_per_key(catalog, ["song_id"], order, ["title", "artist_id", "year", "duration"])
    return won.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration")


def dim_artists_first(catalog: DataFrame) -> DataFrame:
    """One row per artist_id from its first record under (song_id, source_file, line_in_file)."""
    won = first_per_key(catalog, ["artist_id"], ARTIST_ORDER,
                        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return won.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                      F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def dim_artists_distinct(catalog: DataFrame, whole_coordinates: bool = False) -> DataFrame:
    """Distinct artist projections; optionally coordinates stored with no fraction."""
    lat, lon = F.col("artist_latitude"), F.col("artist_longitude")
    if whole_coordinates:
        lat, lon = sf.whole_decimal(lat).cast("double"), sf.whole_decimal(lon).cast("double")
    return catalog.select("artist_id", F.col("artist_name").alias("name"),
                          F.col("artist_location").alias("location"), lat.alias("latitude"),
                          lon.alias("longitude")).distinct()


def song_files_first_record(catalog: DataFrame) -> DataFrame:
    """Only the first record of each song file, as a one-record-per-file loader reads it."""
    won = first_per_key(catalog, ["source_file"], ["line_in_file"],
                        ["song_id", "title", "artist_id", "artist_name", "duration", "year"])
    return won.select("source_file", "song_id", "title", "artist_id", "artist_name", "duration",
                      F.col("year").cast("int").alias("year"))


# Time ------------------------------------------------------------------------------------

def _time_rows(start_times: DataFrame, weekday) -> DataFrame:
    parts = sf.calendar_parts("start_time")
    return start_times.select("start_time", *[v.alias(k) for k, v in parts.items()],
                              weekday(F.col("start_time")).alias("weekday"))


def dim_time_from_plays(log: DataFrame) -> DataFrame:
    """One calendar row per distinct play time (milliseconds kept), weekday Monday '0'."""
    times = plays(log).select(sf.epoch_millis("ts").alias("start_time")).distinct()
    return _time_rows(times, sf.weekday_monday0)


def dim_time_lake(log: DataFrame) -> DataFrame:
    """One calendar row per distinct play time, weekday as 'Mon'..'Sun'."""
    times = plays(log).select(sf.epoch_millis("ts").alias("start_time")).distinct()
    return _time_rows(times, sf.weekday_short)


def store_time_lake(log: DataFrame, path: str) -> str:
    """Replace the time table at ``path``, partitioned by year and month.

    Its rows are tiny once compressed, so tasks of equal bytes would sort very many of them; a fixed
    number of tasks takes one range of times each.
    """
    return write_partitioned(dim_time_lake(log), path, ["year", "month"], tasks=writer_tasks(log.sparkSession))


def dim_time_from_fact(fact: DataFrame) -> DataFrame:
    """One calendar row per fact row, duplicates kept, weekday Sunday 0."""
    return _time_rows(fact.select("start_time"), sf.weekday_sunday0)


# Staging -----------------------------------------------------------------------------------

def stage_events(log: DataFrame) -> DataFrame:
    """Raw log lines as the typed events staging table; malformed values become NULL."""
    cols = []
    for name, dtype in STAGING_EVENTS.columns:
        src = STAGING_EVENT_FIELDS.get(name, name)
        c = sf.whole_number_user(src) if name == "user_id" else F.col(src).try_cast(dtype)
        cols.append(c.alias(name))
    return log.select(*cols)


def stage_songs(catalog: DataFrame) -> DataFrame:
    """Song records as the typed songs staging table."""
    return catalog.select(*[F.col(c).try_cast(t).alias(c) for c, t in STAGING_SONGS.columns])


# Fact rows per load style --------------------------------------------------------------------

def _fact_columns(df: DataFrame, start_time) -> list:
    return [start_time.alias("start_time"), sf.whole_number_user("userId").alias("user_id"), F.col("level"),
            F.col("song_id"), F.col("artist_id"), F.col("sessionId").cast("int").alias("session_id"),
            F.col("location"), F.col("userAgent").alias("user_agent")]


def _match_exact(p: DataFrame, songs: DataFrame, how: str) -> DataFrame:
    s = songs.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                     F.col("duration").alias("_duration"), *[c for c in songs.columns
                                                           if c not in ("title", "artist_name", "duration")])
    cond = ((p["song"] == s["_title"]) & (p["artist"] == s["_artist"]) & (p["length"] == s["_duration"]))
    return p.join(s, cond, how)


def upsert_match_table(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, duration, artist name) -> the lowest song_id with its artist_id."""
    joined = songs.join(artists.select("artist_id", "name"), "artist_id")
    won = joined.groupBy("title", "duration", "name").agg(
        F.min(F.struct("song_id", "artist_id")).alias("w"))
    return won.select("title", "duration", "name", F.col("w.song_id").alias("song_id"),
                      F.col("w.artist_id").alias("artist_id"))


def first_plays(p: DataFrame) -> DataFrame:
    """The first play of each millisecond, with the columns that the fact is made of."""
    # All rows are plays, and those that differ in nothing but their file are alike here.
    order = [c for c in LOG_ORDER[1:] if c not in ("page", "source_file")]
    return first_per_key(p.select("ts", *order), ["ts"], order, ["song", "artist", "length", "userId", "level", "sessionId", "location", "userAgent"])


def upsert_songplays(numbered: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Fact rows of numbered plays, each with its song match."""
    m = upsert_match_table(songs, artists)
    cond = ((numbered["song"] == m["title"]) & (numbered["length"] == m["duration"]) & (numbered["artist"] == m["name"]))
    joined = numbered.join(m, cond, "left")
    return SONGPLAYS.conform(joined.select("songplay_id", *_fact_columns(joined, sf.epoch_millis("ts"))))


def warehouse_songplays_rows(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Matched plays of the staged tables in eight columns, whole-second times, repeats kept."""
    p = staged_events.where(F.col("page") == PLAY_PAGE)
    s = staged_songs.select("title", "artist_name", "duration", "song_id", "artist_id")
    cond = (p["song"] == s["title"]) & (p["artist"] == s["artist_name"]) & (p["length"] == s["duration"])
    j = p.join(s, cond, "inner")
    return j.select(sf.epoch_seconds("ts").alias("start_time"), "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent")


WAREHOUSE_ORDER = ["start_time", "session_id", "user_id", "level", "song_id", "artist_id", "location",
                   "user_agent"]


def lake_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched play/song pairs distinct over both sides' columns, with year, month and sparse ids, in ranges of time."""
    p = plays(log).drop("source_file")
    p = p.select(row_digest(p).alias("play"), "ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length")
    songs = catalog.drop("source_file", "line_in_file").distinct()
    # Song records that differ only in what the fact does not hold still give a row each.
    songs = songs.groupBy("title", "artist_name", "duration", "song_id", "artist_id").agg(F.count(F.lit(1)).cast("int").alias("records"))
    pairs = _match_exact(p, songs, "inner").drop("song", "artist", "length", "_title", "_artist", "_duration")
    pairs = pairs.repartitionByRange("ts").distinct().withColumn("record", F.explode(F.sequence(F.lit(1), "records")))
    st = sf.epoch_millis("ts")
    rows = pairs.select(*_fact_columns(pairs, st)[:8],
                        F.year(st).cast("int").alias("year"), F.month(st).cast("int").alias("month"))
    return unique_ids(rows, "songplay_id")


def incremental_songplays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Every listener play of the staged log, paired with every song whose rounded duration,
    title and artist match; unmatched plays stay once.  Ids are md5(session, second)."""
    p = staged_events.where((F.col("page") == PLAY_PAGE) & F.col("user_id").isNotNull())
    s = staged_songs.select("title", "artist_name", sf.whole_decimal("duration").alias("_dur"),
                            "song_id", "artist_id")
    cond = ((p["song"] == s["title"]) & (p["artist"] == s["artist_name"])
            & (sf.whole_decimal(p["length"]) == s["_dur"]))
    j = p.join(s, cond, "left")
    st = sf.epoch_seconds("ts")
    return j.select(sf.key_md5("session_id", st).alias("songplay_id"), st.alias("start_time"), "user_id", "level",
                    "song_id", "artist_id", "session_id", "location", "user_agent")


# Stored loads ------------------------------------------------------------------------------------

def load_upsert_star(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str) -> dict[str, str]:
    """Merge one batch of song records and log lines into the constrained star under ``root``.

    Songs, artists and time insert unseen keys only; users insert unseen ids and update
    only the level of known ones; plays are appended by ``append_songplays``.  Rows with a NULL
    key or required column, or a song without its artist, are kept aside (``rejected_rows``)
    instead of stored.  Every table gets a new snapshot; returns the paths of the new snapshots.
    """
    tables = {s.name: SnapshotTable(spark, f"{root}/{s.name}") for s in (SONGS, ARTISTS, USERS)}
    current = {n: t.read(spec_by_name(n).schema) for n, t in tables.items()}
    out: dict[str, str] = {}

    # Required values are tested before the first record of a key is picked, so a bad record hides no good one.
    named, rej = q.split_required(catalog, ["artist_id", "artist_name"])
    _reject(rej, root, "artists")
    src_artists = dim_artists_first(named)
    artists = insert_ignore(current["artists"], src_artists, ["artist_id"], ["name", "location", "latitude",
                                                                            "longitude"])
    out["artists"] = tables["artists"].commit(artists)
    artists = ARTISTS.read(spark, out["artists"])

    titled, rej = q.split_required(catalog, SONGS.required)
    orphan = titled.join(artists.select("artist_id"), "artist_id", "left_anti")
    _reject(rej.unionByName(orphan.withColumn("failed_columns", F.array(F.lit("artist_id")))), root, "songs")
    src_songs = dim_songs_first(titled.join(artists.select("artist_id"), "artist_id", "left_semi"))
    songs = insert_ignore(current["songs"], src_songs, ["song_id"], ["title", "artist_id", "year", "duration"])
    out["songs"] = tables["songs"].commit(songs)

    users = upsert_columns(current["users"], dim_users_current(log), ["user_id"], ["level"])
    out["users"] = tables["users"].commit(users)
    return out | append_songplays(spark, log, root)


def append_songplays(spark: SparkSession, log: DataFrame, root: str) -> dict[str, str]:
    """Append a log's plays, and their times, to the star under ``root`` as its dimensions stand.

    Fails, with nothing stored, when a play's user is not in the stored users table.  Plays of
    unseen milliseconds get ids after the stored maximum; those without a time or user are kept aside.
    """
    users, songs, artists = (SnapshotTable(spark, f"{root}/{s.name}").read(s.schema) for s in (USERS, SONGS, ARTISTS))
    q.assert_no_orphans(q.foreign_key_orphans(listener_plays(log), "user_id", users, "user_id"), "songplays")
    timed = with_user_id(plays(log)).withColumn("start_time", sf.epoch_millis("ts"))
    _reject(q.split_required(timed, ["start_time", "user_id"])[1], root, "songplays")
    good = listener_plays(log.where(F.col("ts").isNotNull()))
    fact, time = SnapshotTable(spark, f"{root}/songplays"), SnapshotTable(spark, f"{root}/time")
    prior = fact.read(SONGPLAYS.schema)
    if prior is not None:
        good = good.join(prior.select(F.unix_millis("start_time").alias("ts")), "ts", "left_anti")
        start = max_id(prior, "songplay_id") + 1
    else:
        start = 1
    numbered = sequential_ids(good, ["ts"], "songplay_id", start, f"{root}/_work/{_token()}", choose=first_plays)
    new_plays = upsert_songplays(numbered, songs, artists)
    times = _time_rows(numbered.select(sf.epoch_millis("ts").alias("start_time")), sf.weekday_monday0)
    # Times go first: after a failure in between, the plays are still unseen and come again, and known times are ignored.
    times = insert_ignore(time.read(TIME.schema), times, ["start_time"], [c for c in TIME.column_names if c != "start_time"])
    return {"time": time.commit(times), "songplays": fact.commit(new_plays if prior is None else prior.unionByName(new_plays))}


def audit_plays(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Per log file, what became of its plays in the star that ``load_upsert_star`` stored from this log under ``root``.

    A play is rejected (no user), loaded, repeated (equal to the loaded play of its millisecond
    but for the file) or lost (another play of that millisecond was loaded).  Fails when the
    loaded plays do not add up to the stored fact.
    """
    fact = SnapshotTable(spark, f"{root}/songplays").read(SONGPLAYS.schema)
    # Plays are told apart by digests.  Only where these leave open which one comes first are whole plays compared.
    whole = listener_plays(log).where(F.col("ts").isNotNull()).select(*LOG_COLUMNS)
    place, but_file = ["sessionId", "itemInSession"], [c for c in LOG_COLUMNS if c != "source_file"]
    played = whole.select("ts", *place, row_digest(whole, but_file).alias("play"), "source_file")
    of_time = Window.partitionBy("ts")
    in_order = of_time.orderBy(*place, "play", "source_file")
    played = played.withColumns({"number": F.row_number().over(in_order), "first": F.first(F.struct(*place, "play")).over(in_order)})
    is_like = F.col("play") == F.col("first.play")
    is_rival = reduce(and_, [F.col(c).eqNullSafe(F.col(f"first.{c}")) for c in place]) & ~is_like
    stored = fact.select(F.unix_millis("start_time").alias("ts"), F.col("song_id").isNull().alias("no_song"))
    found = played.withColumn("is_open", F.max(is_rival).over(of_time)).join(stored, "ts", "left")
    # Plays are added up per file, but those of an open time stay apart until it is settled.
    apart = [F.when(F.col("is_open"), F.col(c)).alias(c) for c in ("ts", "play")]
    found = found.groupBy("source_file", F.coalesce("no_song", F.lit(True)).alias("no_song"), *apart).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("number") == 1).alias("loaded"), F.count_if(is_like).alias("alike"))
    found = spark.read.parquet(write_parquet(found, f"{root}/_work/{_token()}"))
    open_times = found.where("ts is not null").select("ts").distinct()
    if not open_times.isEmpty():
        compared = first_per_key(whole.join(open_times, "ts", "left_semi"), ["ts"], LOG_ORDER[1:]).select(*LOG_COLUMNS)
        compared = compared.select("ts", F.struct(row_digest(compared, but_file).alias("play"), "source_file").alias("first"))
        is_loaded = is_like & (F.col("source_file") == F.col("first.source_file"))
        settled = found.where("ts is not null").join(compared, "ts").withColumns({
            "loaded": F.when(is_loaded, 1).otherwise(0), "alike": F.when(is_like, F.col("n")).otherwise(0)})
        found = found.where("ts is null").unionByName(settled.select(*found.columns))
    sums = {"loaded": F.col("loaded"), "repeated": F.col("alike") - F.col("loaded"), "lost": F.col("n") - F.col("alike"),
            "without_song": F.when(F.col("no_song"), F.col("loaded")).otherwise(0)}
    kinds = found.groupBy("source_file").agg(*[F.sum(v).alias(c) for c, v in sums.items()])
    files = with_user_id(log).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays"), F.count_if((F.col("page") == PLAY_PAGE) & F.col("user_id").isNull()).alias("rejected"))
    report = files.join(kinds, "source_file", "left").fillna(0, list(sums)).select("source_file", "lines", "plays", "rejected", *sums)
    report = spark.read.parquet(write_parquet(report, f"{root}/_work/{_token()}"))
    loaded, stored = report.agg(F.sum("loaded")).first()[0] or 0, fact.count()
    if loaded != stored:
        raise q.DataQualityError(f"{loaded} plays should be loaded, {stored} are stored", report)
    return report


def _reject(rows: DataFrame, root: str, table: str) -> None:
    SnapshotTable(rows.sparkSession, f"{root}/rejected/{table}").commit(rows)


def rejected_rows(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """What the latest load kept out of a table; failed_columns names the missing values."""
    return SnapshotTable(spark, f"{root}/rejected/{table}").read()


def _token() -> str:
    import uuid
    return uuid.uuid4().hex[:10]


def spec_by_name(name: str):
    return {s.name: s for s in MUSIC_SPECS}[name]


def load_warehouse_star(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str,
                        reset: bool = True) -> dict[str, str]:
    """Stage both inputs, then insert the warehouse star; without ``reset`` a run appends."""
    paths = {n: f"{root}/{n}" for n in ("staging_events", "staging_songs", "songplays", "users", "songs",
                                        "artists", "time")}
    mode = "overwrite" if reset else "append"
    events = STAGING_EVENTS.read(spark, restage_table(stage_events(log), paths["staging_events"]))
    songs = STAGING_SONGS.read(spark, restage_table(stage_songs(catalog), paths["staging_songs"]))
    rows = warehouse_songplays_rows(events, songs)
    start = 0
    if not reset:
        from ..operators.fsutil import exists
        if exists(spark, paths["songplays"]):
            start = max_id(spark.read.parquet(paths["songplays"]), "songplay_id", empty=-1) + 1
    numbered = sequential_ids(rows, WAREHOUSE_ORDER, "songplay_id", start, f"{root}/_work/{_token()}", distinct=True)
    write_parquet(SONGPLAYS.conform(numbered), paths["songplays"], mode)
    fact = SONGPLAYS.read(spark, paths["songplays"])
    p = events.where((F.col("page") == PLAY_PAGE) & F.col("user_id").isNotNull())
    write_parquet(p.select(*USERS.column_names).distinct(), paths["users"], mode)
    write_parquet(songs.where(F.col("song_id").isNotNull())
                  .select("song_id", "title", "artist_id", "year", "duration").distinct(), paths["songs"], mode)
    write_parquet(songs.where(F.col("artist_id").isNotNull())
                  .select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                          F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
                  .distinct(), paths["artists"], mode)
    write_parquet(dim_time_from_fact(numbered.select("start_time")), paths["time"], mode)
    return paths


def load_lake_star(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str,
                   song_partitions: Sequence[str] = ("year", "artist_id")) -> dict[str, str]:
    """Write the five lake tables as Parquet, replacing all.

    Time and plays are partitioned by year and month, songs by ``song_partitions``.  By artist a
    song can be found without a scan, but every artist and year costs a file; ``("year",)`` loads faster.
    """
    paths = {n: f"{root}/{n}" for n in ("songs", "artists", "users", "time", "songplays")}
    write_partitioned(dim_songs_distinct(catalog), paths["songs"], song_partitions, tasks=writer_tasks(spark))
    write_parquet(dim_artists_distinct(catalog), paths["artists"])
    write_parquet(dim_users_distinct(log), paths["users"])
    store_time_lake(log, paths["time"])
    write_partitioned(lake_songplays(log, catalog), paths["songplays"], ["year", "month"], in_ranges=True)
    return paths


#: (name, query, expected) over the tables of a scheduled load.
INCREMENTAL_CHECKS = [
    ("plays without id", "SELECT count(*) FROM {songplays} WHERE songplay_id IS NULL", "0"),
    ("users without id", "SELECT count(*) FROM {users} WHERE user_id IS NULL", "0"),
    ("songs without id", "SELECT count(*) FROM {songs} WHERE song_id IS NULL", "0"),
    ("artists without id", "SELECT count(*) FROM {artists} WHERE artist_id IS NULL", "0"),
    ("times without start", "SELECT count(*) FROM {time} WHERE start_time IS NULL", "0"),
]


def load_incremental_star(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str,
                          checks: Sequence[tuple[str, str, str]] = INCREMENTAL_CHECKS) -> tuple[dict, DataFrame]:
    """One scheduled run: restage, append the run's fact rows, reload four dimensions, check.

    Returns the table paths and the fact rows this run appended (read back from its own
    output folder).  Raises when any of the five tables is empty, or when a check's query,
    which names the tables in braces, gives another value than expected.
    """
    paths = {n: f"{root}/{n}" for n in ("staging_events", "staging_songs", "songplays", "users", "songs",
                                        "artists", "time")}
    events = STAGING_EVENTS.read(spark, restage_table(stage_events(log), paths["staging_events"]))
    songs = STAGING_SONGS.read(spark, restage_table(stage_songs(catalog), paths["staging_songs"]))
    run = _token()
    run_path = f"{paths['songplays']}/run={run}"
    incremental_songplays(events, songs).write.mode("errorifexists").parquet(run_path)
    appended = SONGPLAYS_HASHED.read(spark, run_path)
    p = events.where((F.col("page") == PLAY_PAGE) & F.col("user_id").isNotNull())
    load_dimension(spark, paths["users"], p.select(*USERS.column_names).distinct(), "delete-load")
    load_dimension(spark, paths["songs"], songs.select("song_id", "title", "artist_id", "year", "duration")
                   .distinct(), "delete-load")
    load_dimension(spark, paths["artists"], songs.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        sf.whole_decimal("artist_latitude").cast("double").alias("latitude"),
        sf.whole_decimal("artist_longitude").cast("double").alias("longitude")).distinct(), "delete-load")
    load_dimension(spark, paths["time"], dim_time_from_fact(spark.read.parquet(paths["songplays"])), "delete-load")
    stored = {n: spark.read.parquet(paths[n]) for n in ("songplays", "users", "songs", "artists", "time")}
    q.check_not_empty(list(stored.items()))
    views = {n: f"{n}_{run}" for n in stored}
    for n, view in views.items():
        stored[n].createOrReplaceTempView(view)
    report = q.sql_expectation_report(spark, [(name, query.format(**views), expected) for name, query, expected in checks])
    for view in views.values():
        spark.catalog.dropTempView(view)
    q.assert_passed(report)
    return paths, appended


# Reading raw song and log files -------------------------------------------------------------------

SONG_FILE_SCHEMA = ("num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
                    "artist_location string, artist_name string, song_id string, title string, duration double, "
                    "year bigint")
LOG_FILE_TYPES = [("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
                  ("itemInSession", "bigint"), ("lastName", "string"), ("length", "double"), ("level", "string"),
                  ("location", "string"), ("method", "string"), ("page", "string"), ("registration", "double"),
                  ("sessionId", "bigint"), ("song", "string"), ("status", "bigint"), ("ts", "bigint"),
                  ("userAgent", "string"), ("userId", "string"), ("source_file", "string")]


_LOG_FIELDS = ", ".join(f"{c} {t}" for c, t in LOG_FILE_TYPES if c != "source_file")


def read_song_json_tree(spark: SparkSession, root: str) -> DataFrame:
    """Song JSON files at any depth below ``root``, typed like the songs staging table.

    ``source_file`` is each record's path relative to the root; non-JSON files are ignored.
    """
    from pyspark.sql.types import _parse_datatype_string
    from ..sources.files import read_json_tree
    raw = read_json_tree(spark, root, _parse_datatype_string(SONG_FILE_SCHEMA), "source_file")
    return raw.select("source_file", *[F.col(c).try_cast(t).alias(c) for c, t in STAGING_SONGS.columns])


def read_log_json_glob(spark: SparkSession, root: str, pattern: str = "log_data/*/*/*.json") -> DataFrame:
    """Activity log files at the depth that the pattern gives, with the log's own field names and types."""
    from pyspark.sql.types import _parse_datatype_string
    from ..sources.files import read_json_glob
    return read_json_glob(spark, root, pattern, _parse_datatype_string(_LOG_FIELDS))


def stage_events_by_paths(spark: SparkSession, root: str, paths: Sequence[str], target: str) -> DataFrame:
    """Replace the events staging table at ``target`` by the log files below ``root``; path i fills column i.

    ``user_id`` takes whole numbers only, as in every other load.
    """
    from pyspark.sql.types import StringType, StructField, StructType
    from ..sources.files import stage_json_paths
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").text(root)
    columns = StructType([StructField("user_id", StringType()) if f.name == "user_id" else f for f in STAGING_EVENTS.schema])
    rows = stage_json_paths(lines, columns, paths).withColumn("user_id", sf.whole_number_user("user_id"))
    return STAGING_EVENTS.read(spark, restage_table(rows, target))


def read_log_csv_tree(spark: SparkSession, root: str, header_lines: int = 1) -> DataFrame:
    """Quoted event CSV files at any depth, ``header_lines`` skipped per file, typed by position.

    CSV cannot tell an empty text from NULL, so empty text fields are read as NULL.
    ``source_file`` is each row's file path relative to the root.
    """
    from pyspark.sql.types import StructField, StructType, _parse_datatype_string
    from ..sources.files import read_csv_tree
    fields = [(c, t) for c, t in LOG_FILE_TYPES if c != "source_file"]
    schema = StructType([StructField(c, _parse_datatype_string(t)) for c, t in fields])
    rows = read_csv_tree(spark, root, schema, header_lines, source_column="source_file")
    return rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                         for c, t in fields], "source_file")
