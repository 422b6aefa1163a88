"""Song recommendations on small made-up logs, and on the odd tables."""

import collections
import datetime as dt
import os
import random

from pyspark.sql import functions as F

from starforge.plans import recommendations as rec

DAY = 86_400_000
START = 1_672_531_200_000  # 2023-01-01 00:00 UTC
LOG = "userId string, sessionId long, ts long, page string, artist string, song string"


def scores(heard, sessions):
    """The formula of the module, song by song, for one listener."""
    holding = collections.Counter(s for played in sessions.values() for s in played)
    together = collections.Counter((a, b) for played in sessions.values() for a in played for b in played if a != b)
    return {song: sum((together[h, song] + rec.PRIOR * holding[song] / len(sessions)) / (holding[h] + rec.PRIOR) for h in heard)
            for song in holding if song not in heard}


def test_scores_match_the_formula_on_two_tastes(spark):
    rng = random.Random(5)
    rows = []
    for user in range(40):
        taste = [f"{'rock' if user % 4 else 'folk'} {i}" for i in range(14)]
        for session in range(4):
            rows += [(str(user), session, START + session * DAY + i, "NextSong", "band", song) for i, song in enumerate(rng.sample(taste, 3))]
    odd = [("", 1, START, "NextSong", "band", "guest"), ("7", 1, START, "Home", "band", "none"), ("7", 1, START, "NextSong", None, "x"), ("7", 1, START + 20 * DAY, "NextSong", "band", "later")]
    log = spark.createDataFrame(rows + rows[:5] + odd, LOG)
    as_of = rec.week_before_last_play(log)
    assert as_of == dt.datetime(2023, 1, 14, tzinfo=dt.timezone.utc)
    best, most_played = rec.recommend_songs(log, as_of)
    sessions = collections.defaultdict(set)
    heard = collections.defaultdict(set)
    for user, session, _, _, _, song in rows:
        sessions[user, session].add(song)
        heard[user].add(song)
    got, top = ({str(r.user_id): [s.song for s in r.songs] for r in table.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "song"))).alias("songs")).collect()} for table in (best, most_played))
    plays = collections.Counter(r[5] for r in rows)  # repeated rows count once
    assert {user: [plays[s] for s in songs] for user, songs in top.items()} == {
        user: sorted((n for s, n in plays.items() if s not in heard[user]), reverse=True)[:10] for user in heard}
    assert set(got) == set(heard)
    for user, songs in got.items():
        expected = scores(heard[user], sessions)
        company = {s for played in sessions.values() if played & heard[user] for s in played} - heard[user]
        assert len(songs) == len(set(songs)) == 10 and not set(songs) & heard[user]
        assert [round(expected[s], 9) for s in songs] == sorted((round(expected[s], 9) for s in company | set(top[user])), reverse=True)[:10]


def test_every_listener_gets_new_songs_and_hits_are_counted(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "odd", "activity_log.parquet"))
    as_of = rec.week_before_last_play(log)
    best, most_played = rec.recommend_songs(log, as_of)
    plays = rec.song_plays(log).select("user_id", "ts", "artist", "song").collect()
    limit = as_of.timestamp() * 1000
    before = {(r.user_id, r.artist, r.song) for r in plays if r.ts < limit}
    later = {(r.user_id, r.artist, r.song) for r in plays if r.ts >= limit}
    report = {r.method: r for r in rec.later_hits(log, as_of, best=best, top=most_played).collect()}
    for name, table in (("best", best), ("top", most_played)):
        rows = [(r.user_id, r.artist, r.song) for r in table.collect()]
        assert len(rows) == len(set(rows)) == 10 * len({u for u, _, _ in before})
        assert not set(rows) & before
        assert {r[1:] for r in rows} <= {r[1:] for r in before}
        assert report[name].hits == len(set(rows) & later) and report[name].recommended == len(rows)
    assert 2 * report["best"].hits >= report["top"].hits


def test_company_adds_up_over_popular_and_rare_songs_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(rec, "POPULAR", 4)
    monkeypatch.setattr(rec, "SONG_BLOCK", 3)
    rng = random.Random(6)
    lists = {song: {c: rng.randint(1, 5) for c in rng.sample(range(12), 4) if c != song} for song in range(11)}  # song 11 has no company
    known = {user: rng.sample(range(12), 5) for user in range(8)}
    heard = spark.createDataFrame([(u, s, s, s + 1) for u, songs in known.items() for s in songs], "user_id int, name_number long, number long, sessions long")
    together = spark.createDataFrame([(s, c, n) for s, others in lists.items() for c, n in others.items()], "name_number long, companion long, together long")
    expected = collections.Counter()
    for user, songs in known.items():
        for song in songs:
            for other, n in lists.get(song, {}).items():
                if other not in songs:
                    expected[user, other] += n / (song + 1 + rec.PRIOR)
    got = {(r.user_id, r.companion): round(r.company, 9) for r in rec._company(heard, together).collect()}
    assert got == {pair: round(n, 9) for pair, n in expected.items()}


def test_no_plays_give_no_date(spark):
    assert rec.week_before_last_play(spark.createDataFrame([], LOG)) is None
