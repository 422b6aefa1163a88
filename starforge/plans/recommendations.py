"""Recommend songs that listeners have not played yet, and count how many they play later.

A song is an (artist, song) pair.  The more often a song shares sessions with those a
listener knows, the higher it ranks:

    score = sum over known songs h of (together(h, song) + PRIOR * share(song)) / (sessions(h) + PRIOR)

``share`` is the part of all sessions that play the song.  So rarely played songs say little
about their company, and a listener of such songs only gets what most people like.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as sf
from ..operators.keys import sequential_ids
from ..operators.sinks import write_parquet
from ..session import run_folder
from .listening import PAIRS_PER_TASK, companions
from .music import plays, with_user_id

#: Sessions that a song's share in all sessions counts as, against the sessions of one known song.
PRIOR = 20
#: Songs taken from the company of each known song.
COMPANIONS = 30
#: Most played songs whose company and number of sessions are sent to every task.
POPULAR = 20_000
#: Songs, in the order of plays, whose company one task adds up for a listener.
SONG_BLOCK = 500_000


def song_plays(log: DataFrame) -> DataFrame:
    """Plays by identified listeners with artist and song; identical repeated rows count once."""
    p = with_user_id(plays(log).where("artist is not null and song is not null").distinct())
    return p.where("user_id is not null")


def week_before_last_play(log: DataFrame) -> dt.datetime | None:
    """Midnight (UTC) seven days before the day of the latest play; None without plays."""
    last = song_plays(log).agg(F.max("ts")).first()[0]
    day = last and dt.datetime.fromtimestamp(last // 1000, dt.timezone.utc).replace(hour=0, minute=0, second=0)
    return day and day - dt.timedelta(days=7)


def _best(candidates: DataFrame, k: int, *order) -> DataFrame:
    """(user_id, rank, number) of the first k candidates of each listener."""
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("user_id", "rank", "number")


def recommend_songs(log: DataFrame, as_of: dt.datetime, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """(user_id, rank, artist, song): k songs for every listener with a play before ``as_of``, none played before.

    The second table has the same columns and holds the most played songs that each listener
    has not played, as a yardstick.  Fewer than k songs are listed only if no more are left.
    Songs go by their ``number`` in the order of plays; ``name_number`` is the order of artist and song.
    """
    spark, root = log.sparkSession, run_folder(log.sparkSession, "song-recommendations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(df, f"{root}/{name}"))

    before = with_user_id(plays(log).where("artist is not null and song is not null")).where(
        F.col("user_id").isNotNull() & (sf.epoch_millis("ts") < F.lit(as_of)))
    names = sequential_ids(before.select("artist", "song").distinct(), ["artist", "song"], "name_number", work_path=f"{root}/names")
    # Rows of one listener, session and song are told apart by a hash of all their columns.
    played = before.select("user_id", "sessionId", "artist", "song", F.xxhash64(*log.columns).alias("play")).join(names, ["artist", "song"])
    in_session = played.select("user_id", "sessionId", "name_number", "play").repartition("user_id", "sessionId", "name_number").distinct()
    in_session = stored(in_session.groupBy("user_id", "sessionId", "name_number").agg(F.count(F.lit(1)).alias("plays")), "in-session")
    counted = in_session.groupBy("name_number").agg((-F.sum("plays")).alias("fewer_plays"), F.count(F.lit(1)).alias("sessions"))
    songs = stored(sequential_ids(counted, ["fewer_plays", "name_number"], "number", start=0, work_path=f"{root}/numbers").drop("fewer_plays"), "songs")
    heard = stored(in_session.select("user_id", "name_number").distinct().join(songs, "name_number"), "heard")
    listeners = heard.groupBy("user_id").agg(F.count(F.lit(1)).alias("known"), F.sum(PRIOR / (F.col("sessions") + PRIOR)).alias("openness"))

    # Of the first known + k songs in the order of plays, at least k are new to the listener.
    last = F.least(F.col("known") + k, F.lit(songs.count())) - 1
    first = listeners.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("number"))
    most_played = stored(_best(first.join(heard, ["user_id", "number"], "left_anti"), k, F.asc("number")), "most-played")

    together = companions(in_session.withColumnRenamed("name_number", "number"), ["user_id", "sessionId"], COMPANIONS, f"{root}/together")
    company = _company(heard, together.select(F.col("number").alias("name_number"), "companion", F.col("sessions").alias("together")))
    # Most of the company is popular songs, which are looked up where they are.
    by_companion = songs.withColumnRenamed("name_number", "companion")
    found = company.join(F.broadcast(by_companion.where(F.col("number") < POPULAR)), "companion", "left")
    rare = found.where("number is null").select(*company.columns).join(by_companion, "companion")
    found = found.where("number is not null").unionByName(rare).drop("companion")
    candidates = found.unionByName(most_played.join(songs, "number").select("user_id", "number", F.lit(0.0).alias("company"), "sessions"))
    candidates = candidates.groupBy("user_id", "number", "sessions").agg(F.max("company").alias("company"))
    all_sessions = in_session.select("user_id", "sessionId").distinct().count()
    scored = candidates.join(listeners, "user_id").withColumn(
        "score", F.col("company") + F.col("openness") * F.col("sessions") / F.lit(max(all_sessions, 1)))
    best = stored(_best(scored, k, F.desc("score"), F.asc("number")), "best")
    named = songs.join(names, "name_number").select("number", "artist", "song")
    return tuple(chosen.join(named, "number").select("user_id", "rank", "artist", "song") for chosen in (best, most_played))


def _company(heard: DataFrame, together: DataFrame) -> DataFrame:
    """(user_id, companion, company): the songs that share sessions with those a listener knows, without the known ones.

    Each known song brings lists of its company, and itself with no value, to a task that has
    many of the listener's songs, so most values are added up before they are passed on.  The
    lists of popular songs are sent to every task once, not with each of their listeners.
    """
    lists = together.groupBy("name_number").agg(F.collect_list(F.struct("companion", "together")).alias("others"))
    lists = lists.select("name_number", F.col("others.companion").alias("others"), F.col("others.together").alias("together"))
    is_popular = F.col("number") < POPULAR
    popular = heard.where(is_popular).select("name_number").distinct().join(lists, "name_number")
    rare = heard.where(~is_popular).join(lists, "name_number", "left")
    tasks = max(heard.sparkSession.sparkContext.defaultParallelism, int(heard.count() * COMPANIONS / PAIRS_PER_TASK) + 1)
    known = heard.where(is_popular).unionByName(rare, allowMissingColumns=True).repartition(tasks, "user_id", F.floor(F.col("number") / SONG_BLOCK))
    known = known.join(F.broadcast(popular.toDF("name_number", "popular_others", "popular_together")), "name_number", "left")
    others = F.arrays_zip(F.coalesce("others", "popular_others", F.array()).alias("companion"), F.coalesce("together", "popular_together", F.array()).alias("together"))
    itself = F.array(F.struct(F.col("name_number").alias("companion"), F.lit(None).cast("long").alias("together")))
    values = known.select("user_id", "sessions", F.explode(F.concat(itself, others)).alias("other"))
    sums = values.groupBy("user_id", F.col("other.companion").alias("companion")).agg(
        F.sum(F.col("other.together") / (F.col("sessions") + PRIOR)).alias("company"), F.max(F.col("other.together").isNull()).alias("is_known"))
    return sums.where("not is_known").drop("is_known")


def later_hits(log: DataFrame, as_of: dt.datetime, **recommendations: DataFrame) -> DataFrame:
    """(method, recommended, hits) per table of recommendations: its rows, and those that the listener plays from ``as_of`` on."""
    later = song_plays(log).where(sf.epoch_millis("ts") >= F.lit(as_of)).select("user_id", "artist", "song", F.lit(True).alias("hit")).distinct()
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("method"), "user_id", "artist", "song") for name, df in recommendations.items()])
    return rows.join(later, ["user_id", "artist", "song"], "left").groupBy("method").agg(
        F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits"))
