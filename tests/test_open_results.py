"""Jobs whose results are not fixed row for row: approximate counts, open ids, reports.

Each is checked against a brute-force or structural truth instead.
"""

import os

from pyspark.sql import functions as F

from starforge.plans import immigration as im
from starforge.plans import immigration_jobs as ij
from starforge.plans import music_jobs as mj

from .reference import assert_matches


def test_daily_listener_estimates_within_five_percent(spark, data_root):
    for folder in (os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")):
        approx = mj.run_daily_listeners_approx(spark, folder)
        log = spark.read.parquet(os.path.join(folder, "activity_log.parquet"))
        exact = (log.where(F.col("userId") != "")
                 .groupBy(F.to_date(F.timestamp_millis("ts")).alias("day"))
                 .agg(F.count_distinct("userId").alias("exact")))
        both = exact.join(approx, "day", "full").collect()
        assert both, folder
        for r in both:
            assert r["exact"] is not None and r["listeners_estimate"] is not None, r
            assert abs(r["listeners_estimate"] - r["exact"]) <= 0.05 * r["exact"], r
        assert approx.select("day").distinct().count() == approx.count()


def test_lake_songplays_rows_and_ids(spark, data_root):
    folder = os.path.join(data_root, "odd")
    df = mj.run_music_star_lake(spark, folder)
    assert df.columns == ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                          "location", "user_agent", "year", "month"]
    assert df.where(F.col("songplay_id").isNull()).count() == 0
    assert df.select("songplay_id").distinct().count() == df.count()
    assert_matches(df.drop("songplay_id"), mj.MUSIC_STAR_LAKE_ROWS_SQL, folder)


def test_lake_layout_partitions(spark, data_root, scratch):
    from starforge.plans import music as mu
    folder = os.path.join(data_root, "odd")
    catalog = spark.read.parquet(os.path.join(folder, "song_catalog.parquet"))
    log = spark.read.parquet(os.path.join(folder, "activity_log.parquet"))
    paths = mu.load_lake_star(spark, catalog, log, scratch)
    years = [d for d in os.listdir(paths["songs"]) if d.startswith("year=")]
    assert years and all(any(a.startswith("artist_id=") for a in os.listdir(os.path.join(paths["songs"], y)))
                         for y in years)
    assert all(d.startswith("year=") for d in os.listdir(paths["songplays"]) if not d.startswith(("_", ".")))
    songs = spark.read.parquet(paths["songs"])
    assert songs.count() == mu.dim_songs_distinct(catalog).count()


def test_schema_check_passes_for_every_declared_column(spark, data_root):
    report = ij.run_check_schema(spark, os.path.join(data_root, "odd"))
    rows = report.collect()
    declared = {(s.name, c) for s in im.STAR_SPECS for c, _ in s.columns}
    assert {(r["table_name"], r["column_name"]) for r in rows} == declared
    assert all(r["passed"] for r in rows), [r for r in rows if not r["passed"]]


def test_schema_check_reports_wrong_and_undeclared_columns(spark):
    from starforge.operators.quality import schema_report
    wrong = spark.createDataFrame([("a", 1)], "code string, extra int")
    report = {(r["column_name"]): r for r in schema_report(spark, [(im.STATE_CODE, wrong)]).collect()}
    assert report["state"]["stored_type"] is None and not report["state"]["passed"]
    assert report["extra"]["declared_type"] is None and not report["extra"]["passed"]
    assert report["code"]["passed"]


def test_declared_keys_report(spark, data_root):
    rows = {r["table_name"]: r for r in mj.run_check_key_declared(spark, os.path.join(data_root, "odd")).collect()}
    assert set(rows) == {s.name for s in im.STAR_SPECS}
    for s in im.STAR_SPECS:
        r = rows[s.name]
        if s.primary_key:
            assert r["warning"] is None and r["key_column_count"] == len(s.primary_key)
            assert r["rows"] is not None
        else:
            assert r["warning"] and r["key_column_count"] == 0
