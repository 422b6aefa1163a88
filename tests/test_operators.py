import glob
import os

import pytest
from pyspark.sql import functions as F

from starforge.operators import quality as q
from starforge.operators.components import linked_ids
from starforge.operators.dedup import duplicates_after_first, first_per_key, last_per_key
from starforge.operators.keys import sequential_ids, unique_ids
from starforge.operators.sequence import with_last_before
from starforge.operators.sinks import (load_dimension, write_csv_quoted, write_keyed_table, write_partitioned,
                                       write_sorted_table)


def test_first_and_last_per_key_null_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 5, "c"), (2, 3, None)], "k int, o int, v string")
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["o"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"], ["o"]).collect()}
    assert first == {1: "a", 2: None}
    assert last == {1: "c", 2: None}


def test_duplicates_after_first(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 9)], "k string, v int")
    rows = duplicates_after_first(df, ["k"]).orderBy("occurrence").collect()
    assert [(r.v, r.occurrence) for r in rows] == [(1, 2), (2, 3)]


def test_duplicates_after_first_with_hot_and_null_keys_matches_brute_force(spark, scratch):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        k = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randrange(300)}")
        rows.append((k, rnd.randrange(50), None if i % 11 == 0 else rnd.choice("xyz")))
    df = spark.createDataFrame(rows, "k string, v int, w string").repartition(9)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = sorted((r.k or "", r.v, r.w or "", r.occurrence)
                     for r in duplicates_after_first(df, ["k"], work_path=os.path.join(scratch, "d")).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    groups = {}
    for k, v, w in rows:
        groups.setdefault(k, []).append((v, w))
    want = []
    for k, members in groups.items():
        members.sort(key=lambda t: (t[0], t[1] is not None, t[1] or ""))
        want += [(k or "", v, w or "", n) for n, (v, w) in enumerate(members, 1) if n >= 2]
    assert got == sorted(want)


def test_with_previous_spreads_a_hot_key_and_matches_brute_force(spark, scratch):
    import random

    from starforge.operators.sequence import with_previous
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        k = 1 if i % 3 == 0 else (None if i % 19 == 0 else rnd.randrange(200))
        rows.append((k, i, rnd.choice(["free", "paid", None])))
    df = spark.createDataFrame(rows, "k int, t int, v string").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        out = with_previous(df, ["k"], ["t"], ["v"], work_path=os.path.join(scratch, "p"))
        got = sorted(((r.k, r.t, r.v, r.previous_v) for r in out.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    last, want = {}, []
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        want.append((k, t, v, last[k][0] if k in last else None))
        last[k] = (v,)
    assert got == sorted(want, key=repr)


def test_sequential_ids_are_consecutive_in_order(spark, scratch):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("x")).repartition(13)
    out = sequential_ids(df, ["x"], "sid", 1, os.path.join(scratch, "seq")).collect()
    pairs = sorted((r.sid, r.x) for r in out)
    assert [p[0] for p in pairs] == list(range(1, 5001))
    assert [p[1] for p in pairs] == sorted(p[1] for p in pairs)


def test_sequential_ids_continue_from_offset(spark, scratch):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    out = sorted((r.x, r.sid) for r in sequential_ids(df, ["x"], "sid", 11, os.path.join(scratch, "s")).collect())
    assert out == [(1, 11), (2, 12), (3, 13)]


def test_unique_ids(spark):
    df = unique_ids(spark.range(100).repartition(7), "uid")
    assert df.select("uid").distinct().count() == 100


def test_load_dimension_modes(spark, scratch):
    src = spark.createDataFrame([(1, "a")], "k int, v string")
    dl, ao = os.path.join(scratch, "dl"), os.path.join(scratch, "ao")
    for _ in range(2):
        load_dimension(spark, dl, src, "delete-load")
        load_dimension(spark, ao, src, "append-only")
    assert spark.read.parquet(dl).count() == 1 and spark.read.parquet(ao).count() == 2
    with pytest.raises(ValueError):
        load_dimension(spark, os.path.join(scratch, "bad"), src, "merge")
    assert not os.path.exists(os.path.join(scratch, "bad"))


def test_partitioned_write_keeps_null_partition_and_text_codes(spark, scratch):
    df = spark.createDataFrame([(1, "01"), (2, None), (3, "ca")], "id int, code string")
    path = write_partitioned(df, os.path.join(scratch, "p"), ["code"])
    back = spark.read.schema("id int, code string").parquet(path)
    assert sorted(back.collect(), key=lambda r: r.id) == [(1, "01"), (2, None), (3, "ca")]


def test_quoted_csv_round_trip(spark, scratch):
    # Made-up text with separators, quotes, a line break and non-Latin characters.
    rows = [("a, b", 'say "hi"', 1), ("line\nbreak", "Ünïcødé 東京", 2), ("trailing ", None, 3)]
    df = spark.createDataFrame(rows, "x string, y string, n int")
    path = write_csv_quoted(df.repartition(2), os.path.join(scratch, "csv"))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path)
                   if f.endswith(".csv"))
    assert '"a, b"' in text and '"say ""hi"""' in text
    back = (spark.read.schema("x string, y string, n int").option("header", "true").option("multiLine", "true")
            .option("escape", '"').csv(path))
    assert sorted(back.collect(), key=lambda r: r.n) == [tuple(r) for r in rows]


def test_sorted_layout_files_hold_disjoint_ranges(spark, scratch):
    df = spark.range(0, 2000).select((F.col("id") * 13 % 2000).alias("t"), F.col("id"))
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = write_sorted_table(df, os.path.join(scratch, "s"), ["t"], ["id"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(path).withColumn("f", F.col("_metadata.file_path"))
    ranges = sorted((r["lo"], r["hi"]) for r in stored.groupBy("f").agg(F.min("t").alias("lo"),
                                                                          F.max("t").alias("hi")).collect())
    assert len(ranges) > 1
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    plan = spark.read.parquet(path).where(F.col("t") < 10)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LessThan(t,10)" in plan


def test_keyed_layout_is_sorted_within_files(spark, scratch):
    df = spark.createDataFrame([(2, 1), (1, 2), (1, 1), (3, 0)], "p int, c int")
    path = write_keyed_table(df, os.path.join(scratch, "k"), ["p"], ["c"])
    rows = spark.read.parquet(path).collect()
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1), (3, 0)]


def test_check_not_empty_names_first_empty(spark):
    a = spark.createDataFrame([(1,)], "x int")
    e = spark.createDataFrame([], "x int")
    with pytest.raises(q.DataQualityError, match="second"):
        q.check_not_empty([("first", a), ("second", e), ("third", e)])
    assert q.check_not_empty([("first", a)]).collect()[0].rows == 1


def test_sql_expectations_fail_gate(spark):
    spark.createDataFrame([(1,), (None,)], "x int").createOrReplaceTempView("qa_t")
    rep = q.sql_expectation_report(spark, [("nulls", "SELECT count(*) FROM qa_t WHERE x IS NULL", "0"),
                                           ("rows", "SELECT count(*) FROM qa_t", 2)])
    got = {r.check_name: (r.actual, r.passed) for r in rep.collect()}
    assert got == {"nulls": ("1", False), "rows": ("2", True)}
    with pytest.raises(q.DataQualityError, match="nulls"):
        q.assert_passed(rep)


def test_unique_key_counts_null_tuples(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, None)], "a int, b int")
    r = q.unique_key_report([("t", df, ["a", "b"])]).first()
    assert (r.rows, r.distinct_keys, r.is_unique) == (3, 2, False)


def test_null_profile_and_required_split(spark):
    df = spark.createDataFrame([(1, None), (None, ""), (3, "x")], "a int, b string")
    prof = {r.column_name: (r.null_rows, r.rows) for r in q.null_profile(df).collect()}
    assert prof == {"a": (1, 3), "b": (1, 3)}
    good, bad = q.split_required(df, ["a", "b"])
    assert good.collect() == [(3, "x")]
    assert sorted(r.failed_columns[0] for r in bad.collect()) == ["a", "b"]


def test_foreign_key_orphans(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert q.foreign_key_orphans(child, "k", parent, "k").collect() == [(2, 2)]


def test_top_frequencies_ties_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "v string")
    got = [(r.rank, r.value, r.rows) for r in q.top_frequencies(df, "v", 3).collect()]
    assert got == [(1, "c", 2), (2, None, 1), (3, "a", 1)]


def test_failed_checks_keep_the_whole_report(spark):
    from starforge.operators import quality
    report = spark.range(60).selectExpr("concat('check', id) check_name", "id = 0 passed")
    with pytest.raises(quality.DataQualityError, match="59 failed checks") as error:
        quality.assert_passed(report)
    assert error.value.report.count() == 60


def test_linked_ids_follow_links_over_many_steps(spark):
    chain = [(f"m{i:03d}", f"k{i // 2 + (i % 2) * 50}") for i in range(40)] + [(f"m{i + 1:03d}", f"k{i // 2 + (i % 2) * 50}") for i in range(39)]
    rows = chain + [("z1", "x"), ("z2", "x"), ("alone", "y"), (None, "x"), ("nothing", None)]
    found = {r.m: r.group for r in linked_ids(spark.createDataFrame(rows, "m string, k string"), "m", "k").collect()}
    assert found == {f"m{i:03d}": "m000" for i in range(40)} | {"z1": "z1", "z2": "z1", "alone": "alone"}
    assert linked_ids(spark.createDataFrame([], "m string, k string"), "m", "k").count() == 0


def test_last_value_before_each_row_crosses_ranges(spark):
    rows = [("hot" if i % 5 else None, i, i if i % 97 == 3 else None) for i in range(3000)]
    got = with_last_before(spark.createDataFrame(rows, "k string, o int, v int").repartition(7), ["k"], ["o"], "v", "before")
    last, want = {}, set()
    for k, o, v in rows:
        want.add((k, o, v, last.get(k)))
        last[k] = v if v is not None else last.get(k)
    assert {tuple(r) for r in got.collect()} == want


def test_distinct_rows_compares_all_columns_and_returns_some(spark):
    from starforge.operators.dedup import distinct_rows
    rows = [("a", "x", 0.0), ("a", "x", -0.0), ("a", "y", 0.0), ("a", None, 0.0), ("a", None, 0.0), ("a", "", 0.0), (None, "a", None),
            ("a", None, None), ("b", 'x","c":1', 1.5), ("b", "x", 1.5), ("b", "x", float("nan")), ("b", "x", float("nan"))]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    for columns in (["a"], ["a", "b"], ["a", "b", "c"]):
        expected = df.distinct().select(*columns)
        found = distinct_rows(df, columns)
        assert found.columns == columns
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_small_partitions_are_written_without_hadoop_files(spark, scratch):
    # Made up for the test: partition values that need escaping, an empty and a missing one.
    rows = [("a/b", 1, "x"), ("c d=%", 1, "y"), ("", 2, "z"), (None, 2, None), ("é", None, "u"), ("é", None, "v")]
    df = spark.createDataFrame(rows, "artist string, year int, title string")
    path = os.path.join(scratch, "songs")
    for _ in range(2):
        write_partitioned(df, path, ["year", "artist"], tasks=3)
    back = spark.read.schema("title string, year int, artist string").parquet(path).select(*df.columns)
    assert sorted(map(str, back.collect())) == sorted(str(r) for r in df.replace("", None, ["artist"]).collect())
    assert os.path.exists(f"{path}/_SUCCESS")
    assert not glob.glob(f"{path}/*/*/.part-*.crc")     # Hadoop leaves one beside each file
    write_partitioned(df, path, ["year", "artist"], mode="append", tasks=3)
    assert spark.read.parquet(path).count() == 2 * len(rows)


def test_distinct_rows_are_numbered_in_one_shuffle(spark, scratch):
    df = spark.createDataFrame([(2, "b"), (1, None), (2, "b"), (1, "a"), (1, None)] * 40, "n int, t string").repartition(5)
    numbered = sequential_ids(df, ["n", "t"], "id", 0, os.path.join(scratch, "ids"), distinct=True)
    assert sorted(map(tuple, numbered.collect())) == [(0, 1, None), (1, 1, "a"), (2, 2, "b")]
    ranged = df.repartitionByRange("n", "t").distinct()
    assert ranged._jdf.queryExecution().executedPlan().toString().count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in ranged._jdf.queryExecution().executedPlan().toString()


def test_sequential_ids_of_the_rows_chosen_in_each_range(spark, scratch):
    df = spark.createDataFrame([(i % 50, i) for i in range(500)], "n int, v int")
    numbered = sequential_ids(df, ["n"], "id", 1, os.path.join(scratch, "ids"), choose=lambda rows: first_per_key(rows, ["n"], ["v"]))
    assert sorted(map(tuple, numbered.collect())) == [(n + 1, n, n) for n in range(50)]
