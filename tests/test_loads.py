"""Loads keep every row in sight: rejected rows are kept aside, emptied months become empty,
and partitions or insert order that get lost on the way are noticed."""

import os

import pytest
from pyspark.sql import functions as F

from starforge.operators import quality as q
from starforge.operators.deliveries import DeliveredTables
from starforge.operators.sinks import write_parquet
from starforge.plans import erasure as er
from starforge.plans import events as ev
from starforge.plans import immigration as im
from starforge.plans import music as mu
from starforge.plans import music_jobs as mj
from starforge.plans import music_database as mdb
from starforge.streaming import backfill as bf
from starforge.tables import reset_database


def _table(spark, data_root, name, sf="sf0.001"):
    return spark.read.parquet(os.path.join(data_root, sf, f"{name}.parquet"))


def test_a_month_without_rows_left_becomes_empty(spark, data_root, scratch):
    log = _table(spark, data_root, "activity_log")
    first, second = bf.months_in_log(log)[:2]
    target = bf.backfill_months(spark, log, [first, second], os.path.join(scratch, "t"))
    kept = bf.read_backfill(spark, target).where(F.col("load_month") == F.lit(second)).count()
    bf.backfill_months(spark, log.where(~F.col("source_file").startswith(bf.month_prefix(first))), [first], target)
    counts = {r[0]: r[1] for r in bf.read_backfill(spark, target).groupBy("load_month").count().collect()}
    assert counts == {second: kept}


def test_a_state_left_out_of_the_write_is_noticed(spark, data_root, scratch):
    staged = im.stage_arrivals(_table(spark, data_root, "arrivals"))
    state = staged.where("state_code is not null").select("state_code").first()[0]
    im.fact_immigration(staged).where(F.col("state_code") != state).write.partitionBy("state_code").parquet(f"{scratch}/fact_immigration")
    im.dim_traveller(staged).write.partitionBy("country_of_residence").parquet(f"{scratch}/dim_traveller")
    report = im.partition_check(spark, staged, scratch)
    assert {r.table_name: r.matched for r in report.collect()} == {"fact_immigration": False, "dim_traveller": True}
    with pytest.raises(q.DataQualityError):
        q.assert_passed(report, flag="matched", name="table_name")


def test_upsert_load_keeps_rejected_rows_and_adds_nothing_on_a_second_run(spark, data_root, scratch):
    catalog, log = _table(spark, data_root, "song_catalog"), _table(spark, data_root, "activity_log")
    song = catalog.orderBy("song_id").first()
    # Made up for the test: a play without a user, and an earlier record of a song without its title.
    log = log.unionByName(log.where("page = 'NextSong'").limit(1).withColumn("userId", F.lit("")))
    bad = catalog.where(F.col("song_id") == song.song_id).limit(1).withColumn("title", F.lit(None).cast("string"))
    first = mu.load_upsert_star(spark, catalog.unionByName(bad), log, scratch)
    unnamed = mu.with_user_id(mu.plays(log)).where("user_id is null").count()
    assert unnamed > 0
    rejected = mu.rejected_rows(spark, scratch, "songplays")
    assert rejected.count() == unnamed
    assert {tuple(r[0]) for r in rejected.select("failed_columns").distinct().collect()} == {("user_id",)}
    assert mu.rejected_rows(spark, scratch, "songs").where("title is null").count() == 1
    assert mu.SONGS.read(spark, first["songs"]).where(F.col("song_id") == song.song_id).first().title is not None
    second = mu.load_upsert_star(spark, catalog, log, scratch)
    assert mu.rejected_rows(spark, scratch, "songplays").count() == unnamed
    for spec in mu.MUSIC_SPECS:
        assert spec.read(spark, second[spec.name]).exceptAll(spec.read(spark, first[spec.name])).count() == 0
        assert spec.read(spark, second[spec.name]).count() == spec.read(spark, first[spec.name]).count()


def test_keyed_tables_from_the_extract_equal_those_from_the_log(spark, data_root, scratch):
    log = _table(spark, data_root, "activity_log", "sf0.01")
    built = ev.keyed_tables_from_extract(ev.read_in_play_order(spark, ev.write_event_extract(log, f"{scratch}/extract")))
    for name, table in built.items():
        right = getattr(ev, name)(log)
        assert table.count() == right.count()
        assert table.exceptAll(right).count() == 0, name


def test_a_failed_check_of_the_loaded_tables_stops_a_scheduled_load(spark, data_root, scratch):
    catalog, log = _table(spark, data_root, "song_catalog"), _table(spark, data_root, "activity_log")
    paths, appended = mu.load_incremental_star(spark, catalog, log, f"{scratch}/a")
    mu.load_incremental_star(spark, catalog, log, f"{scratch}/a")
    assert spark.read.parquet(paths["time"]).count() == 2 * appended.count()
    with pytest.raises(q.DataQualityError, match="few users"):
        mu.load_incremental_star(spark, catalog, log, f"{scratch}/b", [("few users", "SELECT count(*) FROM {users}", "0")])


def test_a_reloaded_database_has_nothing_of_the_old_one(spark, data_root):
    catalog, log = _table(spark, data_root, "song_catalog"), _table(spark, data_root, "activity_log")
    loads = [*mdb.STAR_LOADS, mdb.TableLoad("users", "SELECT 7, 'made', 'up', NULL, 'free'")]
    mdb.reload_database(spark, "reload_test", catalog, log, loads)
    more = spark.table("reload_test.users").count()
    spark.sql("CREATE TABLE reload_test.left_over (x int) USING parquet")
    mdb.reload_database(spark, "reload_test", catalog, log)
    found = mdb.describe_database(spark, "reload_test")
    assert {r.table_name for r in found.collect()} == {s.name for s in mdb.DATABASE_TABLES}
    assert spark.table("reload_test.users").count() == more - 1
    ids = spark.table("reload_test.songplay").agg(F.min("songplay_id"), F.max("songplay_id"), F.count("*")).first()
    assert (ids[0], ids[1] + 1) == (0, ids[2])
    assert spark.catalog.currentDatabase() == "default"


def test_a_database_made_by_others_is_not_dropped(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS made_by_others")
    with pytest.raises(ValueError):
        reset_database(spark, "made_by_others")
    assert spark.catalog.databaseExists("made_by_others")


def test_a_delivery_replaces_its_month_in_all_three_tables(spark, data_root, scratch):
    arrivals = _table(spark, data_root, "arrivals")
    tables = DeliveredTables(spark, scratch, im.ARRIVAL_SPECS)
    im.refresh_arrivals(tables, arrivals, [(2016, m) for m in range(1, 13)])

    def rows(name):
        return {tuple(r) for r in tables.read(name).collect()}

    first = {s.name: rows(s.name) for s in im.ARRIVAL_SPECS}
    assert first["fact_immigration"] == {tuple(r) for r in im.fact_immigration(arrivals).collect()}
    march = arrivals.where("i94mon = 3")
    im.refresh_arrivals(tables, march, [(2016, 3)])
    assert {s.name: rows(s.name) for s in im.ARRIVAL_SPECS} == first
    im.refresh_arrivals(tables, march.where("i94addr = 'CA'"), [(2016, 3)])
    gone = {int(r[0]) for r in march.where("i94addr is null or i94addr <> 'CA'").select("cicid").collect()}
    assert gone
    for name, before in first.items():
        assert rows(name) == {r for r in before if r[0] not in gone}
    with pytest.raises(q.DataQualityError):
        im.refresh_arrivals(tables, march, [(2016, 4)])
    im.refresh_arrivals(tables, march.limit(0), [(2016, 3)])
    assert tables.read("fact_immigration").where("i94_month = 3").count() == 0


def test_erased_listeners_do_not_come_back(spark, data_root, scratch):
    catalog, log = _table(spark, data_root, "song_catalog"), _table(spark, data_root, "activity_log")
    user = mu.listener_plays(log).agg(F.min("user_id")).first()[0]
    # Made up for the test: this listener closed the account.
    log = log.unionByName(log.where(F.col("userId") == str(user)).limit(1).withColumn("page", F.lit(er.CLOSED_PAGE)))
    er.load_personal_tables(spark, catalog, log, scratch)
    first = {r.table_name: r for r in er.erase_closed_accounts(spark, log, scratch).collect()}
    assert set(first) == set(er.PERSONAL_TABLES) and all(r.erased > 0 and r.rows_after > 0 for r in first.values())
    assert mu.STAGING_EVENTS.read(spark, f"{scratch}/staging_events").where("user_id is null").count() == mu.with_user_id(log).where("user_id is null").count()
    assert {r.erased for r in er.erase_closed_accounts(spark, log, scratch).collect()} == {0}
    er.load_personal_tables(spark, catalog, log, scratch)
    assert {r.table_name: (r.rows_before, r.erased) for r in er.erase_closed_accounts(spark, log, scratch).collect()} == {n: (r.rows_after, 0) for n, r in first.items()}


def _made_up_log(spark, rows):
    """Plays made up for these tests: (ts, sessionId, itemInSession, song, userId, source_file), the rest alike."""
    types = dict(mu.LOG_FILE_TYPES)
    given = ["ts", "sessionId", "itemInSession", "song", "userId", "source_file"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in given))
    rest = {"page": "NextSong", "level": "free", "artist": "A", "length": 1.5, "auth": "in", "method": "PUT", "status": 200}
    return df.select(*[F.col(c) if c in given else F.lit(rest.get(c)).cast(types[c]).alias(c) for c in mu.LOG_COLUMNS])


def test_audit_compares_plays_of_one_moment_as_a_whole(spark, scratch):
    log = _made_up_log(spark, [(1000, 5, 1, "b", "1", "f1"), (1000, 5, 1, "a", "2", "f2"), (1000, 5, 1, "a", "2", "f3"),
                               (2000, 5, 2, "c", "1", "f1"), (2000, 4, 9, "d", "1", "f2"), (3000, 5, 3, "e", "", "f1")])
    catalog = spark.createDataFrame([("S1", 1, "R1", None, None, None, "A", "a", 1.5, 0, "s", 0)],
                                    "song_id string, num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
                                    "artist_location string, artist_name string, title string, duration double, year bigint, source_file string, line_in_file int")
    paths = mu.load_upsert_star(spark, catalog, log, scratch)
    fact = mu.SONGPLAYS.read(spark, paths["songplays"]).orderBy("songplay_id").collect()
    assert [(r.songplay_id, r.user_id, r.session_id, r.song_id) for r in fact] == [(1, 2, 5, "S1"), (2, 1, 4, None)]
    report = {r.source_file: tuple(r)[1:] for r in mu.audit_plays(spark, log, scratch).collect()}
    assert report == {"f1": (3, 3, 1, 0, 0, 2, 0), "f2": (2, 2, 0, 2, 0, 0, 1), "f3": (1, 1, 0, 0, 1, 0, 0)}


def test_audit_compares_no_whole_plays_when_their_places_differ(spark, scratch, monkeypatch):
    log = _made_up_log(spark, [(1000, None, 1, "a", "1", "f1"), (1000, None, 1, "a", "1", "f1"), (1000, None, 1, "a", "1", "f2"), (1000, 3, 1, "b", "2", "f1"),
                               (1000, 3, 1, "c", "2", "f1"), (2000, 5, None, None, "1", "f2"), (2000, 5, 2, None, "1", "f2"), (3000, 5, 3, "d", None, "f3")])
    catalog = spark.createDataFrame([("S1", 1, "R1", None, None, None, "A", "a", 1.5, 0, "s", 0)],
                                    "song_id string, num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
                                    "artist_location string, artist_name string, title string, duration double, year bigint, source_file string, line_in_file int")
    mu.load_upsert_star(spark, catalog, log, scratch)
    monkeypatch.setattr(mu, "first_per_key", None)
    report = {r.source_file: tuple(r)[1:] for r in mu.audit_plays(spark, log, scratch).collect()}
    assert report == {"f1": (4, 4, 0, 1, 1, 2, 0), "f2": (3, 3, 0, 1, 1, 1, 1), "f3": (1, 1, 1, 0, 0, 0, 0)}


def test_no_erased_listener_means_no_shuffle_of_the_log(spark, scratch):
    log = _made_up_log(spark, [(1000, 5, 1, "b", "1", "f1")])
    kept = mu.with_user_id(log).join(er.erased_listeners(spark, scratch), "user_id", "left_anti")
    assert kept.count() == 1
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_tables_without_erased_listeners_are_not_copied(spark, scratch, monkeypatch):
    log = _made_up_log(spark, [(1000, 5, 1, "a", "1", "f1"), (1000, 5, 1, "a", "1", "f1"), (2000, 5, 2, "b", "2", "f1"), (2000, 5, 2, "b", "2", "f1"),
                               (3000, 6, 1, "c", "", "f1"), (4000, 6, 2, None, None, "f1"), (5000, 5, 3, "d", "3", "f1")])
    catalog = spark.createDataFrame([], "song_id string, num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
                                        "artist_location string, artist_name string, title string, duration double, year bigint, source_file string, line_in_file int")
    er.load_personal_tables(spark, catalog, log, scratch)
    # Made up for the test: listener 2 closed the account.
    closing = log.withColumn("page", F.when(F.col("userId") == "2", er.CLOSED_PAGE).otherwise(F.col("page")))
    written = []
    monkeypatch.setattr(er, "write_parquet", lambda df, path: written.append(path) or write_parquet(df, path))
    report = [tuple(r) for r in er.erase_closed_accounts(spark, closing, scratch).collect()]
    assert report == [("staging_events", 7, 2, 5), ("songplays", 0, 0, 0), ("users", 3, 1, 2), ("playlist_by_user_session", 3, 1, 2), ("listeners_by_song", 3, 1, 2)]
    assert [path.rsplit("/", 1)[1] for path in written if not path.startswith(scratch)] == ["staging_events", "users", "playlist_by_user_session", "listeners_by_song"]
    assert {r.user_id for r in mu.STAGING_EVENTS.read(spark, f"{scratch}/staging_events").collect()} == {1, 3, None}


def test_prior_users_take_levels_from_a_log_without_later_columns(spark, scratch):
    log = _made_up_log(spark, [(1000, 5, 1, "b", "1", "f1"), (2000, 5, 2, "c", "2", "f1")])
    log.select(*mu.LOG_ORDER[:mu.LOG_ORDER.index("level") + 1], "page", "userId").write.parquet(f"{scratch}/activity_log.parquet")
    prior = spark.createDataFrame([(1, "Ida", "Old", "F", "paid")], "user_id bigint, first_name string, last_name string, gender string, level string")
    prior.write.parquet(f"{scratch}/prior_users.parquet")
    merged = mj.run_upsert_users_prior(spark, scratch).orderBy("user_id")
    assert [tuple(r) for r in merged.collect()] == [(1, "Ida", "Old", "F", "free"), (2, None, None, None, "free")]
