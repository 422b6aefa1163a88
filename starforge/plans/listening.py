"""Listening analytics over the activity log and the song catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as sf
from ..operators.components import linked_ids
from ..operators.dedup import distinct_rows
from ..operators.keys import sequential_ids
from ..operators.sequence import with_last_before, with_previous
from ..operators.sinks import write_parquet
from ..session import run_folder
from .music import PLAY_PAGE, dim_songs_distinct, listener_plays, plays


def top_songs_by_plays(log: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` catalogue songs with most plays; a play counts for every exactly matching song id.

    Identical repeated log rows count once.  Plays are counted per (song, artist, length)
    before the join, so the join sees one row per distinct played song, not one per play.
    """
    distinct_plays = distinct_rows(plays(log), ["song", "artist", "length"])
    per_key = distinct_plays.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
    songs = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                           F.col("duration").alias("length"), "song_id").distinct()
    counts = per_key.join(songs, ["song", "artist", "length"]).groupBy("song_id").agg(F.sum("n").alias("plays"))
    top = counts.orderBy(F.desc("plays"), F.asc("song_id")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("song_id"))).cast("int").alias("rank"),
                      "song_id", F.col("plays").cast("bigint").alias("plays"))


def plays_by_hour_and_level(log: DataFrame) -> DataFrame:
    """Plays and distinct identified listeners per (UTC hour of day, level); repeats count once."""
    p = distinct_rows(plays(log), ["ts", "level", "userId"])
    return p.groupBy(F.hour(sf.epoch_millis("ts")).cast("int").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"))


def plays_by_weekday_and_level(log: DataFrame) -> DataFrame:
    """Plays and distinct identified listeners per (UTC weekday, level); repeats count once.

    ``weekday_number`` runs 1 (Monday) to 7 (Sunday) and ``weekday`` is its short name.
    """
    p = distinct_rows(plays(log), ["ts", "level", "userId"])
    st = sf.epoch_millis("ts")
    return p.groupBy((F.weekday(st) + 1).cast("int").alias("weekday_number"),
                     F.date_format(st, "EEE").alias("weekday"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"))


def daily_listeners_approx(log: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct listeners per UTC day (HyperLogLog++, ~1% standard error)."""
    rows = log.where(F.col("userId") != "")
    return rows.groupBy(F.to_date(sf.epoch_millis("ts")).alias("day")).agg(
        F.approx_count_distinct("userId", relative_error).cast("double").alias("listeners_estimate"))


def songs_per_artist_year(catalog: DataFrame) -> DataFrame:
    """Songs (distinct song ids) and distinct titles per (artist_id, release year) of the
    songs dimension.  Song records write an unknown year as 0; it stays a group of its own."""
    songs = dim_songs_distinct(catalog)
    return songs.groupBy("artist_id", "year").agg(
        F.count_distinct("song_id").alias("songs"), F.count_distinct("title").alias("titles"))


def sessions_per_user_day(log: DataFrame) -> DataFrame:
    """Listening sessions per identified listener and UTC day of play.

    Identical repeated log rows count once.  A session's span on a day runs from its first
    to its last play of that day, so a session crossing midnight counts on both days.
    Both aggregates are partial-then-final, so a very active listener is combined on the
    map side rather than gathered into one task.
    """
    p = distinct_rows(listener_plays(log), ["user_id", "ts", "sessionId"])
    per_session = p.groupBy("user_id", F.to_date(sf.epoch_millis("ts")).alias("day"), "sessionId").agg(
        F.count(F.lit(1)).alias("_plays"), ((F.max("ts") - F.min("ts")) / F.lit(60000.0)).alias("_minutes"))
    return per_session.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_plays").alias("plays"),
        F.avg("_minutes").alias("avg_session_minutes"), F.max("_minutes").alias("max_session_minutes"))


def level_changes_per_user(log: DataFrame) -> DataFrame:
    """Each listener's moves between subscription levels, in play order.

    Plays are ordered by (ts, sessionId, itemInSession, level); identical repeated rows
    count once.  A change is a play whose level differs from the listener's previous
    play.  One row per (user_id, from_level, to_level) with the number of such changes
    and the first and last time one happened.
    """
    p = distinct_rows(listener_plays(log), ["user_id", "ts", "sessionId", "itemInSession", "level"])
    ordered = with_previous(p, ["user_id"], ["ts", "sessionId", "itemInSession", "level"], ["level"])
    changes = ordered.where(F.col("previous_level").isNotNull() & (F.col("previous_level") != F.col("level")))
    return changes.groupBy("user_id", F.col("previous_level").alias("from_level"),
                           F.col("level").alias("to_level")).agg(
        F.count(F.lit(1)).alias("changes"), F.min(sf.epoch_millis("ts")).alias("first_change_at"),
        F.max(sf.epoch_millis("ts")).alias("last_change_at"))


#: Songs of one session that are paired with each other, or with as many others of that session, at a time.
SESSION_SLICE = 500
#: Pairs of songs that one task counts before it passes them on, so that their counts fit into its memory.
PAIRS_PER_TASK = 4_000_000


def companions(played: DataFrame, session: list[str], k: int, work_path: str) -> DataFrame:
    """(number, rank, companion, sessions): for every song number, the ``k`` others that share most sessions with it.

    ``played`` has a row per play, with the columns of ``session`` and the song's ``number``; ties go to the lower number.
    The songs of a long session are cut into slices, whose pairs are formed in different tasks.
    """
    spark = played.sparkSession
    sets = played.dropna(subset=session).groupBy(*session).agg(F.sort_array(F.collect_set("number")).alias("songs"))
    sets = spark.read.parquet(write_parquet(sets.select("songs").where(F.size("songs") > 1), f"{work_path}/sessions"))
    size = F.size("songs").cast("long")
    pairs = sets.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, int(pairs / PAIRS_PER_TASK) + 1)
    slices = F.transform(F.sequence(F.lit(1), F.size("songs"), F.lit(SESSION_SLICE)), lambda i: F.slice("songs", i, SESSION_SLICE))
    sliced = sets.select(slices.alias("slices")).select("slices", F.posexplode("slices").alias("i", "one"))
    met = sliced.select("one", F.explode(F.slice("slices", F.col("i") + 1, F.size("slices"))).alias("others")).repartition(tasks)
    # Slices are in the order of the numbers, so each pair is formed once, lower number first, and then given to both its songs.
    met = met.select(F.explode("one").alias("a"), "others").select("a", F.explode("others").alias("b")).where("a < b")
    counted = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
    both = counted.select("sessions", F.inline(F.array(F.struct(F.col("a").alias("number"), F.col("b").alias("companion")),
                                                       F.struct(F.col("b").alias("number"), F.col("a").alias("companion")))))
    order = Window.partitionBy("number").orderBy(F.desc("sessions"), "companion")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("number", "rank", "companion", "sessions")


def songs_heard_together(log: DataFrame, k: int = 10) -> DataFrame:
    """For every (artist, song), the ``k`` others that most listening sessions played as well.

    A session is a (userId, sessionId) pair.  Songs are numbered in the order of artist and
    song, so pairs are counted, and ties broken, by two numbers.
    """
    root = run_folder(log.sparkSession, "songs_heard_together")
    session = ["userId", "sessionId"]
    heard = plays(log).where(F.col("artist").isNotNull() & F.col("song").isNotNull()).select(*session, "artist", "song")
    songs = sequential_ids(heard.select("artist", "song").distinct(), ["artist", "song"], "number", work_path=f"{root}/songs")
    top = companions(heard.join(songs, ["artist", "song"]).select(*session, "number"), session, k, root)
    names = songs.select(F.col("number").alias("companion"), F.col("artist").alias("companion_artist"), F.col("song").alias("companion_song"))
    return top.join(names, "companion").join(songs, "number").select(
        "artist", "song", "rank", "companion_artist", "companion_song", "sessions")


def listener_retention_by_week(log: DataFrame) -> DataFrame:
    """Per week of first play and later week: how many of that week's new listeners play songs again.

    Weeks start on Monday, UTC.  Every later week up to the last one with a play has a row,
    also where nobody came back.
    """
    week = F.to_date(F.date_trunc("week", sf.epoch_millis("ts")))
    active = plays(log).where(F.col("userId") != "").select("userId", week.alias("week"))
    last_week = active.agg(F.max("week")).first()[0]
    listeners = active.groupBy("userId").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    since = F.explode(F.transform("weeks", lambda w: (F.datediff(w, "cohort_week") / 7).cast("int")))
    active = listeners.select("cohort_week", since.alias("weeks_since")).groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("active"))
    weeks = F.sequence(F.lit(0), (F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int"))
    grid = listeners.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size")).select("*", F.explode(weeks).alias("weeks_since"))
    found = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_size", found.alias("active"), (found / F.col("cohort_size")).alias("retention"))


def song_match_gaps(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct (song, artist, length) of plays that match no catalogue song, why, and the song probably meant.

    Identical repeated log rows count once.  Each kind of play is compared with the songs of
    like title and artist name (the same but for case and outer spaces) and takes the one of
    nearest duration, then of lowest song_id.  ``reason`` is 'incomplete' where the play lacks a
    value, 'text' where that duration is equal, 'length' where it is not, or else 'absent'.
    """
    def like(c):
        return F.lower(F.trim(c))

    key = ["song", "artist", "length"]
    played = distinct_rows(plays(log), key).groupBy(*key).agg(F.count(F.lit(1)).alias("plays"))
    exact = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    unmatched = played.join(exact, key, "left_anti").withColumns({"like_title": like("song"), "like_artist": like("artist")})
    songs = catalog.groupBy(like("title").alias("like_title"), like("artist_name").alias("like_artist"), "duration").agg(F.min("song_id").alias("song_id"))
    nearest = F.min(F.when(F.col("song_id").isNotNull(), F.struct(F.abs(F.col("length") - F.col("duration")).alias("gap"), "song_id")))
    found = unmatched.join(songs, ["like_title", "like_artist"], "left").groupBy(*key, "plays").agg(nearest.alias("nearest"))
    incomplete = F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull()
    reason = (F.when(incomplete, "incomplete").when(F.col("nearest").isNull(), "absent")
              .when(F.col("nearest.gap") == 0, "text").otherwise("length"))
    return found.select(*key, "plays", reason.alias("reason"), F.when(~incomplete, F.col("nearest.song_id")).alias("song_id"))


FEEDBACK_PAGES = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def song_feedback(log: DataFrame) -> DataFrame:
    """Per (artist, song): plays, and the feedback that followed them, with the share of thumbs that point up.

    Feedback names no song; it belongs to the last play before it in its session, by ts and
    itemInSession.  Identical repeated log rows count once, rows without a user not at all.
    """
    is_play = F.col("page") == PLAY_PAGE
    rows = log.where((F.col("userId") != "") & (is_play | F.col("page").isin(list(FEEDBACK_PAGES))))
    rows = distinct_rows(rows, ["userId", "sessionId", "ts", "itemInSession", "page", "artist", "song"]).select("userId", "sessionId", "ts", "itemInSession", "page", is_play.alias("is_play"), "artist", "song",
                       F.when(is_play, F.struct("artist", "song")).alias("played"))
    placed = with_last_before(rows, ["userId", "sessionId"], ["ts", "itemInSession", "is_play", "artist", "song"], "played", "before")
    about = placed.select("page", F.coalesce("played", "before").alias("about")).where("about is not null")
    counts = about.groupBy("about.artist", "about.song").agg(
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"), *[F.count_if(F.col("page") == page).alias(c) for page, c in FEEDBACK_PAGES.items()])
    return counts.withColumn("approval", F.try_divide("thumbs_up", F.col("thumbs_up") + F.col("thumbs_down")))


def plays_by_recording(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue song ids that stand for one recording, and the plays of each recording.

    Two ids are linked by equal durations, like titles, and equal artist ids or like artist
    names; texts are alike if only case and outer spaces differ.
    """
    songs = catalog.select("song_id", "title", "artist_name", "duration", "artist_id").distinct()
    title, artist = F.lower(F.trim("title")), F.lower(F.trim("artist_name"))
    keys = F.array(F.struct(F.lit("id").alias("by"), "duration", title.alias("title"), F.col("artist_id").alias("artist")),
                   F.struct(F.lit("name").alias("by"), "duration", title.alias("title"), artist.alias("artist")))
    recordings = linked_ids(songs.select("song_id", F.explode(keys).alias("key")), "song_id", "key")
    played = distinct_rows(plays(log), ["song", "artist", "length"]).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
    named = songs.join(recordings, "song_id").select("group", F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).distinct()
    counts = named.join(played, ["song", "artist", "length"]).groupBy("group").agg(F.sum("n").alias("plays"))
    ids = recordings.groupBy("group").agg(F.sort_array(F.collect_list("song_id")).alias("song_ids"))
    return ids.join(counts, "group", "left").select(F.col("group").alias("recording_id"), "song_ids", F.coalesce("plays", F.lit(0)).alias("plays"))
