"""Query-first event tables: one keyed table per lookup, built from the event log.

Each table keeps one row per primary key, the last insert winning under an explicit
order, and is stored range-partitioned and sorted on (partition key, clustering key):
a lookup by key reads only the files and row groups whose statistics cover the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import functions as sf
from ..operators.dedup import last_per_key
from ..operators.sinks import write_csv_quoted, write_keyed_table
from ..tables import spec

EVENT_EXTRACT = spec(
    "event_extract",
    "artist string, first_name string, gender string, item_in_session int, last_name string, length float, "
    "level string, location string, session_id int, song string, user_id int")
SONG_BY_SESSION_ITEM = spec(
    "song_by_session_item",
    "session_id int, item_in_session int, artist_name string, song_title string, song_length float",
    primary_key=("session_id", "item_in_session"))
PLAYLIST_BY_USER_SESSION = spec(
    "playlist_by_user_session",
    "user_id int, session_id int, item_in_session int, artist_name string, song_title string, "
    "first_name string, last_name string",
    primary_key=("user_id", "session_id", "item_in_session"))
LISTENERS_BY_SONG = spec(
    "listeners_by_song", "song_title string, user_id int, first_name string, last_name string",
    primary_key=("song_title", "user_id"))

#: The order in which events are inserted; later ones overwrite earlier ones with the same key.
PLAY_ORDER = ["ts", "userId", "song", "artist", "length", "sessionId", "itemInSession", "firstName", "lastName"]

KEYED_LAYOUT = {
    "song_by_session_item": (["session_id"], ["item_in_session"]),
    "playlist_by_user_session": (["user_id", "session_id"], ["item_in_session"]),
    "listeners_by_song": (["song_title"], ["user_id"]),
}


def with_artist(log: DataFrame) -> DataFrame:
    """Event rows that name an artist (neither NULL nor empty)."""
    return log.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def event_extract_rows(log: DataFrame) -> DataFrame:
    """The eleven extract columns of every event row with an artist, repeats kept."""
    return with_artist(log).select(
        "artist", F.col("firstName").alias("first_name"), "gender",
        F.col("itemInSession").cast("int").alias("item_in_session"), F.col("lastName").alias("last_name"),
        F.col("length").cast("float").alias("length"), "level", "location",
        F.col("sessionId").cast("int").alias("session_id"), "song",
        sf.whole_number_user("userId").alias("user_id"))


def write_event_extract(log: DataFrame, path: str) -> str:
    """Write the extract as quoted UTF-8 CSV with a header, in play order over its part files."""
    return write_csv_quoted(event_extract_rows(log.orderBy(*[F.asc_nulls_first(c) for c in PLAY_ORDER])), path)


def read_event_extract(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(EVENT_EXTRACT.schema).option("header", "true").option("multiLine", "true")
            .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_in_play_order(spark: SparkSession, path: str) -> DataFrame:
    """The extract with each row's ``position``: its part file, then its place in it."""
    return read_event_extract(spark, path).withColumn(
        "position", F.struct(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("row")))


# Keyed tables from the raw log -------------------------------------------------------------

def song_by_session_item(log: DataFrame) -> DataFrame:
    """Artist, title and length per (session, item); the greatest (ts, userId, song, artist, length) wins."""
    rows = with_artist(log).select(
        F.col("sessionId").cast("int").alias("session_id"), F.col("itemInSession").cast("int").alias("item_in_session"),
        "ts", "userId", "song", "artist", "length", F.col("length").cast("float").alias("song_length"))
    won = last_per_key(rows, ["session_id", "item_in_session"], ["ts", "userId", "song", "artist", "length"],
                       ["artist", "song", "song_length"])
    return won.select("session_id", "item_in_session", F.col("artist").alias("artist_name"),
                      F.col("song").alias("song_title"), "song_length")


def playlist_by_user_session(log: DataFrame) -> DataFrame:
    """A listener's songs per session and item, in ranges of these; the greatest (ts, song, artist, firstName, lastName) wins."""
    rows = with_artist(log).withColumn("user_id", sf.whole_number_user("userId")).where(F.col("user_id").isNotNull())
    rows = rows.select("user_id", F.col("sessionId").cast("int").alias("session_id"),
                       F.col("itemInSession").cast("int").alias("item_in_session"),
                       "ts", "song", "artist", "firstName", "lastName")
    rows = rows.repartitionByRange(*[F.asc_nulls_first(c) for c in ("user_id", "session_id", "item_in_session")])
    won = last_per_key(rows, ["user_id", "session_id", "item_in_session"],
                       ["ts", "song", "artist", "firstName", "lastName"], ["artist", "song", "firstName", "lastName"])
    return won.select("user_id", "session_id", "item_in_session", F.col("artist").alias("artist_name"),
                      F.col("song").alias("song_title"), F.col("firstName").alias("first_name"),
                      F.col("lastName").alias("last_name"))


def listeners_by_song(log: DataFrame) -> DataFrame:
    """Listeners per exact title; names from the greatest (ts, sessionId, itemInSession) row."""
    rows = (with_artist(log).where(F.col("song").isNotNull())
            .withColumn("user_id", sf.whole_number_user("userId")).where(F.col("user_id").isNotNull())
            .select(F.col("song").alias("song_title"), "user_id", "ts", "sessionId", "itemInSession",
                    "firstName", "lastName"))
    won = last_per_key(rows, ["song_title", "user_id"], ["ts", "sessionId", "itemInSession"],
                       ["firstName", "lastName"])
    return won.select("song_title", "user_id", F.col("firstName").alias("first_name"),
                      F.col("lastName").alias("last_name"))


# Keyed tables from the extract, which has no timestamp: later rows win ------------------------------

def keyed_tables_from_extract(extract: DataFrame) -> dict[str, DataFrame]:
    """The three keyed tables from extract rows with their ``position``; of equal keys the last row wins."""
    e = extract
    song = last_per_key(e.select("session_id", "item_in_session", "position", "artist", "song", "length"),
                        ["session_id", "item_in_session"], ["position"], ["artist", "song", "length"]).select(
        "session_id", "item_in_session", F.col("artist").alias("artist_name"), F.col("song").alias("song_title"),
        F.col("length").alias("song_length"))
    users = e.where(F.col("user_id").isNotNull())
    playlist = last_per_key(users.select("user_id", "session_id", "item_in_session", "position", "artist", "song",
                                         "first_name", "last_name"),
                            ["user_id", "session_id", "item_in_session"], ["position"],
                            ["artist", "song", "first_name", "last_name"]).select(
        "user_id", "session_id", "item_in_session", F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"), "first_name", "last_name")
    listeners = last_per_key(users.where(F.col("song").isNotNull())
                             .select(F.col("song").alias("song_title"), "user_id", "position", "first_name", "last_name"),
                             ["song_title", "user_id"], ["position"],
                             ["first_name", "last_name"]).select("song_title", "user_id", "first_name", "last_name")
    return {"song_by_session_item": song, "playlist_by_user_session": playlist, "listeners_by_song": listeners}


def store_keyed(df: DataFrame, name: str, path: str, in_ranges: bool = False) -> str:
    part, clus = KEYED_LAYOUT[name]
    return write_keyed_table(df, path, part, clus, in_ranges)


# Lookups ----------------------------------------------------------------------------------------

def lookup_song(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    return table.where((F.col("session_id") == session_id) & (F.col("item_in_session") == item_in_session))


def lookup_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    return (table.where((F.col("user_id") == user_id) & (F.col("session_id") == session_id))
            .orderBy("item_in_session"))


def lookup_listeners(table: DataFrame, song_title: str) -> DataFrame:
    return table.where(F.col("song_title") == song_title).orderBy("user_id")


def smallest_key(table: DataFrame, keys: Sequence[str]):
    """The smallest key tuple of a table (one aggregate value to the driver)."""
    row = table.agg(F.min(F.struct(*keys)).alias("k")).first()["k"]
    return None if row is None else tuple(row)
