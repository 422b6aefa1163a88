import datetime as dt
import hashlib

from pyspark.sql import functions as F

from starforge import functions as sf


def test_calendar_parts_and_weekdays(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 13, 5),), (dt.datetime(2018, 11, 4, 0, 0),)], "t timestamp")
    rows = df.select(*[v.alias(k) for k, v in sf.calendar_parts("t").items()],
                     sf.weekday_monday0("t").alias("m0"), sf.weekday_sunday0("t").alias("s0"),
                     sf.weekday_short("t").alias("e")).collect()
    assert (rows[0].hour, rows[0].day, rows[0].week, rows[0].month, rows[0].year) == (13, 31, 1, 12, 2018)
    assert (rows[0].m0, rows[0].s0, rows[0].e) == ("0", 1, "Mon")
    assert (rows[1].week, rows[1].m0, rows[1].s0, rows[1].e) == (44, "6", 0, "Sun")


def test_epoch_conversions(spark):
    r = spark.createDataFrame([(1541290000999,)], "ts long").select(
        sf.epoch_millis("ts").alias("ms"), sf.epoch_seconds("ts").alias("s")).first()
    assert r.ms == dt.datetime(2018, 11, 4, 0, 6, 40, 999000)
    assert r.s == dt.datetime(2018, 11, 4, 0, 6, 40)


def test_sas_date_and_truncation(spark):
    rows = spark.createDataFrame([(20545.0,), (20545.9,), (None,)], "d double").select(
        sf.sas_date("d").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2016, 4, 1), dt.date(2016, 4, 1), None]


def test_user_ids_and_lenient_numbers(spark):
    rows = spark.createDataFrame([("12",), ("",), ("1.5",), ("x",), (" 7 ",)], "u string").select(
        sf.whole_number_user("u").alias("u"), sf.lenient_int("u").alias("i")).collect()
    assert [r.u for r in rows] == [12, None, None, None, 7]
    assert [r.i for r in rows] == [12, None, None, None, 7]


def test_md5_key_matches_text_form(spark):
    r = spark.createDataFrame([(338, dt.datetime(2018, 11, 1, 21, 1, 46))], "s int, t timestamp").select(
        sf.key_md5("s", "t").alias("k")).first()
    assert r.k == hashlib.md5(b"3382018-11-01 21:01:46").hexdigest()


def test_ratio_and_whole_decimal_round_half_up(spark):
    rows = spark.createDataFrame([(1, 8, 2.5), (1, 0, -2.5), (2, 3, 0.4999), (5, None, 1.5)],
                                 "a long, b long, x double").select(
        sf.percent_ratio("a", "b").alias("r"), sf.whole_decimal("x").cast("double").alias("w")).collect()
    assert [r.r for r in rows] == [12.5, None, 66.67, None]
    assert [r.w for r in rows] == [3.0, -3.0, 0.0, 2.0]


def test_value_length_of_numbers_counts_digits(spark):
    r = spark.createDataFrame([(101.0, "ABC")], "n double, s string").select(
        sf.value_length("n", numeric=True).alias("n"), sf.value_length("s").alias("s")).first()
    assert (r.n, r.s) == (3, 3)


def test_functions_stay_in_codegen(spark):
    df = spark.range(10).select(sf.epoch_millis(F.col("id") * 1000).alias("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
