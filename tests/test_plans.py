"""Physical plans of the analyses: JVM-side operators only, filters pushed into the scan,
no cartesian or nested-loop joins, and no window without a partition over table rows."""

import os

import pytest

from starforge.operators import sequence
from starforge.plans import immigration as im
from starforge.plans import immigration_jobs as ij
from starforge.plans import music as mu
from starforge.plans import music_jobs as mj

ANALYSES = {
    "top_songs_by_plays": mj.run_top_songs_by_plays,
    "plays_by_hour_and_level": mj.run_plays_by_hour_and_level,
    "plays_by_weekday_and_level": mj.run_plays_by_weekday_and_level,
    "daily_listeners_approx": mj.run_daily_listeners_approx,
    "song_match_gaps": mj.run_song_match_gaps,
    "listener_retention_by_week": mj.run_listener_retention_by_week,
    "overstays_by_citizenship": ij.run_overstays_by_citizenship,
    "check_foreign_keys": mj.run_check_foreign_keys,
    "dim_users_current": mj.run_dim_users_current,
    "dim_artists_first": mj.run_dim_artists_first,
    "dim_time_from_plays": mj.run_dim_time_from_plays,
    "arrivals_by_mode_and_visa": ij.run_arrivals_by_mode_and_visa,
    "stay_length_by_visa_and_mode": ij.run_stay_length_by_visa_and_mode,
    "arrivals_by_residence_and_airline": ij.run_arrivals_by_residence_and_airline,
    "profile_nulls": ij.run_profile_nulls,
    "temperature_coverage": ij.run_temperature_coverage,
}

PLAY_QUERIES = {"song_match_gaps", "listener_retention_by_week", "top_songs_by_plays", "plays_by_hour_and_level", "plays_by_weekday_and_level",
                "check_foreign_keys", "dim_users_current", "dim_time_from_plays"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bracket_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            depth += 1
            if depth == 1:
                start = i + 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i])
    return groups


def _unpartitioned_windows(plan: str) -> int:
    """Window nodes print [functions], [partition spec], [order spec]; an empty partition
    spec is left out, leaving two groups."""
    count = 0
    for line in plan.splitlines():
        if "Window [" in line:
            groups = _bracket_groups(line[line.index("Window [") + len("Window "):])
            count += len(groups) < 3 or not groups[1].strip()
    return count


def test_window_parser_sees_unpartitioned_windows():
    assert _unpartitioned_windows("+- Window [row_number() AS r#1], [x#2 DESC NULLS LAST]") == 1
    assert _unpartitioned_windows("+- Window [row_number() AS r#1], [k#3], [x#2 ASC NULLS FIRST]") == 0


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_plan_shape(spark, data_root, name):
    plan = _plan(ANALYSES[name](spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, f"{name}: {bad}"
    # A window with no partition spec is allowed only over a top-k result.
    if _unpartitioned_windows(plan):
        assert "TakeOrderedAndProject" in plan, f"{name}: unpartitioned window over table rows"
    if name in PLAY_QUERIES:
        assert "EqualTo(page,NextSong)" in plan, f"{name}: page filter not pushed to the scan"


def test_dimensions_with_a_row_per_arrival_are_not_broadcast(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    arrivals, lines = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("arrivals", "label_file_lines"))
    codes = im.code_tables(lines)
    countries, cities = im.code_table(codes, "country_code"), im.code_table(codes, "city_code")
    fact, traveller, airline = im.fact_immigration(arrivals), im.dim_traveller(arrivals), im.dim_airline(arrivals)
    for df, merges in ((im.visitor_profiles(fact, traveller, countries, cities), 1),
                       (im.arrivals_by_residence_and_airline(fact, traveller, airline, countries), 2)):
        assert _plan(df).count("SortMergeJoin [cic_id") == merges


#: Analyses in which identical repeated log rows count once.
REPEATS_COUNT_ONCE = {
    "plays_by_recording": mj.run_plays_by_recording,
    "top_songs_by_plays": mj.run_top_songs_by_plays,
    "song_feedback": mj.run_song_feedback,
    "sessions_per_user_day": mj.run_sessions_per_user_day,
    "plays_by_hour_and_level": mj.run_plays_by_hour_and_level,
    "plays_by_weekday_and_level": mj.run_plays_by_weekday_and_level,
    "song_match_gaps": mj.run_song_match_gaps,
    "level_changes_per_user": mj.run_level_changes_per_user,
}


@pytest.mark.parametrize("name", sorted(REPEATS_COUNT_ONCE))
def test_repeated_rows_are_found_without_shuffling_whole_rows(spark, data_root, name, monkeypatch):
    plans, in_ranges = [], sequence._in_ranges
    monkeypatch.setattr(sequence, "_in_ranges", lambda df, *rest: plans.append(_plan(df)) or in_ranges(df, *rest))
    plans.append(_plan(REPEATS_COUNT_ONCE[name](spark, os.path.join(data_root, "sf0.001"))))
    keys = [line for plan in plans for line in plan.splitlines() if "Aggregate(keys=[" in line]
    assert any("_row#" in k for k in keys)
    assert not any("userAgent#" in k for k in keys)


def test_current_users_need_only_columns_up_to_the_level(spark):
    # People made up for this test.
    columns = [*mu.LOG_ORDER[:mu.LOG_ORDER.index("level") + 1], "page", "userId"]
    types = ", ".join(f"{c} {t}" for name in columns for c, t in mu.LOG_FILE_TYPES if c == name)
    rows = [(5, 1, 2, "A", "in", "Ida", "F", "Old", 1.0, "free"), (5, 1, 2, "A", "in", "Ida", "F", "New", 1.0, "paid"),
            (9, 1, 0, None, "in", "Eva", "F", "Old", 1.0, "free"), (9, 1, 0, None, "in", "Eva", "F", "Old", 1.0, "paid")]
    log = spark.createDataFrame([(*r, "NextSong", "7") for r in rows], types)
    assert [tuple(r) for r in mu.dim_users_current(log).collect()] == [(7, "Ida", "New", "F", "paid")]


def test_a_month_of_times_is_written_by_several_tasks(spark, data_root, tmp_path):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "activity_log.parquet"))
    mu.store_time_lake(log, str(tmp_path / "time"))
    assert max(len(list(month.glob("*.parquet"))) for month in (tmp_path / "time").glob("year=*/month=*")) > 1
