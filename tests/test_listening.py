"""Listeners and songs played together, on small made-up logs."""

import collections
import random
import re

from starforge.plans import listening as li
from starforge.plans import music as mu


def test_companions_of_long_sessions_match_a_plain_count(spark, scratch, monkeypatch):
    monkeypatch.setattr(li, "SESSION_SLICE", 4)
    monkeypatch.setattr(li, "PAIRS_PER_TASK", 50)
    rng = random.Random(3)
    rows = [("a", s, rng.randrange(30)) for s in range(12) for _ in range(rng.choice([1, 3, 25]))] + [(None, 1, 1), (None, 1, 2)]
    sessions = collections.defaultdict(set)
    for user, session, number in rows:
        if user:
            sessions[user, session].add(number)
    together = collections.Counter((a, b) for songs in sessions.values() for a in songs for b in songs if a != b)
    expected = {(a, rank, b, n) for song in {a for a, _ in together} for rank, (n, a, b) in enumerate(
        sorted(((n, a, b) for (a, b), n in together.items() if a == song), key=lambda r: (-r[0], r[2]))[:5], 1)}
    got = li.companions(spark.createDataFrame(rows, "user string, session int, number long"), ["user", "session"], 5, scratch)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_current_users_without_sorting_plays(spark):
    """Plays are reduced by hashing; those that share a time are told apart by the rest of their order."""
    columns = "userId string, page string, ts long, sessionId long, itemInSession long, artist string, auth string, firstName string, gender string, lastName string, length double, level string"
    rng = random.Random(4)
    rows = [(str(rng.randrange(40)), "NextSong", rng.choice([None, *range(1, 9)]), rng.randrange(3), rng.randrange(3), rng.choice([None, "x", "y"]), "in",
             rng.choice([None, "Ann", "Bo"]), rng.choice("FM"), rng.choice("PQ"), 1.0, rng.choice([None, "free", "paid"])) for _ in range(400)]
    log = spark.createDataFrame(rows, columns)

    def order(row):
        return [(v is not None, v) if v is not None else (False,) for v in row[2:]]

    expected = {}
    for user in {r[0] for r in rows}:
        played = sorted((r for r in rows if r[0] == user), key=order)
        expected[int(user)] = (played[0][7], played[0][9], played[0][8], played[-1][11])
    users = mu.dim_users_current(log)
    assert {r[0]: tuple(r[1:]) for r in users.collect()} == expected
    clear = mu.dim_users_current(log.where("userId = '1'").limit(1))
    steps = re.findall(r"\w+Aggregate", clear._jdf.queryExecution().executedPlan().toString())
    assert steps[-1] == "HashAggregate"  # the step next to the scan
    assert clear.count() == 1
