"""Traveller-arrivals warehouse: fact, dimensions, code tables, loads and analyses.

Inputs are the raw arrival records (numbers stored as doubles), monthly city
temperatures, the ';'-separated city demographics and the label-description file.
Transforms take and return DataFrames; ``build_immigration_star`` stores the eight
tables and checks them.  Code tables are fixed code lists (a few hundred rows whatever
the data volume), so they are broadcast.  The traveller and airline dimensions have a row
per arrival, so they are merged with the fact: a few of their columns look small by the size
of their compressed files, and would be sent to the driver whole.  Every other join,
demographics included, is left to the planner.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from .. import functions as sf
from ..operators import quality as q
from ..operators.deliveries import DeliveredTables
from ..operators.sinks import write_parquet, write_partitioned
from ..session import run_folder
from ..sources.files import read_csv_tree
from ..sources.labels import parse_label_blocks
from ..tables import spec

FACT_IMMIGRATION = spec(
    "fact_immigration",
    "cic_id int, i94_year int, i94_month int, city_code string, state_code string, arrival_date date, "
    "departure_date date, i94_mode int, i94_visa int, country string",
    primary_key=("cic_id",), required=("cic_id",), partition_by=("state_code",),
    description="One row per distinct arrival record, partitioned by state")
DIM_TRAVELLER = spec(
    "dim_traveller",
    "cic_id int, citizen_of_country int, country_of_residence int, birth_year int, gender string",
    primary_key=("cic_id",), required=("cic_id",), partition_by=("country_of_residence",),
    foreign_keys=(("cic_id", "fact_immigration", "cic_id"),))
DIM_AIRLINE = spec(
    "dim_airline", "cic_id int, airline string, admin_num bigint, flight_num string, visa_type string",
    primary_key=("cic_id",), required=("cic_id",), foreign_keys=(("cic_id", "fact_immigration", "cic_id"),))
DIM_TEMPERATURE = spec(
    "dim_temperature",
    "date date, avg_temp double, avg_temp_uncertainty double, city string, country string, "
    "latitude string, longitude string, year int")
DIM_DEMOGRAPHICS = spec(
    "dim_demographics",
    "city string, state string, male_population int, female_population int, num_of_veterans int, "
    "foreign_born int, race string, total_population int, median_age double, avg_household_size double")
COUNTRY_CODE = spec("country_code", "code string, country string", primary_key=("code",), required=("code",))
CITY_CODE = spec("city_code", "code string, city string", primary_key=("code",), required=("code",))
STATE_CODE = spec("state_code", "code string, state string", primary_key=("code",), required=("code",))

CODE_TABLE_SPECS = {"country_code": COUNTRY_CODE, "city_code": CITY_CODE, "state_code": STATE_CODE}
STAR_SPECS = [FACT_IMMIGRATION, DIM_TRAVELLER, DIM_AIRLINE, DIM_TEMPERATURE, DIM_DEMOGRAPHICS,
              COUNTRY_CODE, CITY_CODE, STATE_CODE]

# Fixed code lists of the arrival records: travel mode and visa category.
TRAVEL_MODES = {1: "Air", 2: "Sea", 3: "Land", 9: "Not reported"}
VISA_CATEGORIES = {1: "Business", 2: "Pleasure", 3: "Student"}

UNITED_STATES = "United States"


def _map_label(col, mapping: dict[int, str]):
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col == code, F.lit(label)) if expr is None else expr.when(col == code, F.lit(label)))
    return expr


# Arrival tables ---------------------------------------------------------------------

def stage_arrivals(arrivals: DataFrame) -> DataFrame:
    """Typed projection of the raw columns the three arrival tables use."""
    return arrivals.select(
        sf.truncate_int("cicid").alias("cic_id"),
        sf.truncate_int("i94yr").alias("i94_year"),
        sf.truncate_int("i94mon").alias("i94_month"),
        F.col("i94port").alias("city_code"),
        F.col("i94addr").alias("state_code"),
        sf.sas_date("arrdate").alias("arrival_date"),
        sf.sas_date("depdate").alias("departure_date"),
        sf.truncate_int("i94mode").alias("i94_mode"),
        sf.truncate_int("i94visa").alias("i94_visa"),
        sf.truncate_int("i94cit").alias("citizen_of_country"),
        sf.truncate_int("i94res").alias("country_of_residence"),
        sf.truncate_int("biryear").alias("birth_year"),
        F.col("gender"),
        F.col("airline"),
        F.col("admnum").cast("bigint").alias("admin_num"),
        F.col("fltno").alias("flight_num"),
        F.col("visatype").alias("visa_type"),
    )


def _is_raw(df: DataFrame) -> bool:
    return "cicid" in df.columns


def fact_immigration(arrivals: DataFrame) -> DataFrame:
    """Nine typed arrival columns plus a constant country, exact repeats collapsed."""
    staged = stage_arrivals(arrivals) if _is_raw(arrivals) else arrivals
    return (staged.select("cic_id", "i94_year", "i94_month", "city_code", "state_code", "arrival_date",
                          "departure_date", "i94_mode", "i94_visa")
            .distinct()
            .withColumn("country", F.lit(UNITED_STATES)))


def dim_traveller(arrivals: DataFrame) -> DataFrame:
    """Citizenship, residence, birth year and gender per distinct arrival record."""
    staged = stage_arrivals(arrivals) if _is_raw(arrivals) else arrivals
    return staged.select(*DIM_TRAVELLER.column_names).distinct()


def dim_airline(arrivals: DataFrame) -> DataFrame:
    """Airline, 64-bit admission number, flight number and visa type per arrival record."""
    staged = stage_arrivals(arrivals) if _is_raw(arrivals) else arrivals
    return staged.select(*DIM_AIRLINE.column_names).distinct()


# Other sources ------------------------------------------------------------------------

def dim_temperature(temperatures: DataFrame) -> DataFrame:
    """United States monthly city readings (exact, case-sensitive country match), distinct."""
    rows = (temperatures.where(F.col("Country") == UNITED_STATES)
            .select(sf.parse_date("dt").alias("date"),
                    F.col("AverageTemperature").alias("avg_temp"),
                    F.col("AverageTemperatureUncertainty").alias("avg_temp_uncertainty"),
                    F.col("City").alias("city"), F.col("Country").alias("country"),
                    F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"))
            .distinct())
    return rows.withColumn("year", F.year("date").cast("int"))


def dim_demographics(demographics: DataFrame) -> DataFrame:
    """Typed city figures per city, state and race; the race head count is not kept."""
    return demographics.select(
        F.upper("City").alias("city"),
        F.upper("State").alias("state"),
        sf.lenient_int("Male_Population").alias("male_population"),
        sf.lenient_int("Female_Population").alias("female_population"),
        sf.lenient_int("Number_of_Veterans").alias("num_of_veterans"),
        sf.lenient_int("Foreign_born").alias("foreign_born"),
        F.col("Race").alias("race"),
        sf.lenient_int("Total_Population").alias("total_population"),
        sf.lenient_double("Median_Age").alias("median_age"),
        sf.lenient_double("Average_Household_Size").alias("avg_household_size"),
    ).distinct()


def code_tables(label_lines: DataFrame) -> DataFrame:
    """(table_name, code, label) for the country, port-city and state blocks of the label file."""
    return parse_label_blocks(label_lines).select("table_name", "code", "label")


def code_table(codes: DataFrame, table_name: str) -> DataFrame:
    """One stored code table: (code, country|city|state)."""
    label_col = CODE_TABLE_SPECS[table_name].column_names[1]
    return codes.where(F.col("table_name") == table_name).select("code", F.col("label").alias(label_col))


def read_temperature_csv(spark: SparkSession, folder: str) -> DataFrame:
    """City temperature files as published: dates and temperatures typed, places as written; malformed values are NULL."""
    schema = ("dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, Country string, "
              "Latitude string, Longitude string")
    return read_csv_tree(spark, folder, _parse_datatype_string(schema))


def read_demographics_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The ';'-separated city demographics file: figures typed, spaces around them ignored; malformed ones are NULL.

    The file's own column names hold spaces and hyphens, so fields are taken by position.
    """
    schema = ("City string, State string, Median_Age double, Male_Population int, Female_Population int, Total_Population int, "
              "Number_of_Veterans int, Foreign_born int, Average_Household_Size double, State_Code string, Race string, Race_Count int")
    return read_csv_tree(spark, folder, _parse_datatype_string(schema), sep=";")


# The stored star -------------------------------------------------------------------------

def write_immigration_star(spark: SparkSession, arrivals: DataFrame, temperatures: DataFrame,
                           demographics: DataFrame, label_lines: DataFrame, out_root: str) -> DataFrame:
    """Write the eight warehouse tables under ``out_root`` without checks; returns the staged arrivals.

    The raw arrivals are read once into a typed staging table, from which the fact and
    both arrival dimensions are derived.
    """
    out = out_root.rstrip("/")
    staged_path = write_parquet(stage_arrivals(arrivals), f"{out}/_staging/arrivals")
    staged = spark.read.parquet(staged_path)
    paths = {s.name: f"{out}/{s.name}" for s in STAR_SPECS}
    write_partitioned(fact_immigration(staged), paths["fact_immigration"], ["state_code"])
    write_partitioned(dim_traveller(staged), paths["dim_traveller"], ["country_of_residence"])
    write_parquet(dim_airline(staged), paths["dim_airline"])
    write_parquet(dim_temperature(temperatures), paths["dim_temperature"])
    write_parquet(dim_demographics(demographics), paths["dim_demographics"])
    codes_path = write_parquet(code_tables(label_lines), f"{out}/_staging/code_tables")
    codes = spark.read.parquet(codes_path)
    for name in CODE_TABLE_SPECS:
        write_parquet(code_table(codes, name), paths[name])
    return staged


def partition_check(spark: SparkSession, staged: DataFrame, out_root: str) -> DataFrame:
    """Partitions of the stored fact and traveller tables against the keys of the staged arrivals."""
    return q.partition_report(spark, [
        ("fact_immigration", f"{out_root}/fact_immigration", "state_code", staged),
        ("dim_traveller", f"{out_root}/dim_traveller", "country_of_residence", staged),
    ])


def build_immigration_star(spark: SparkSession, arrivals: DataFrame, temperatures: DataFrame,
                           demographics: DataFrame, label_lines: DataFrame, out_root: str) -> DataFrame:
    """Write the eight warehouse tables under ``out_root``, check them, return the load report.

    The report has the row count of every table and the number of non-NULL partition values
    of the two partitioned ones.  The run raises when a table is empty, a stored schema
    differs from its spec, or the written partition folders differ from the distinct keys.
    """
    out = out_root.rstrip("/")
    staged = write_immigration_star(spark, arrivals, temperatures, demographics, label_lines, out)
    paths = {s.name: f"{out}/{s.name}" for s in STAR_SPECS}
    stored = {s.name: spark.read.parquet(paths[s.name]) for s in STAR_SPECS}
    typed = {s.name: s.read(spark, paths[s.name]) for s in STAR_SPECS}
    counts = q.row_count_report([(s.name, typed[s.name]) for s in STAR_SPECS]).cache()
    q.assert_not_empty(counts)
    schema = q.schema_report(spark, [(s, stored[s.name]) for s in STAR_SPECS])
    q.assert_passed(schema.withColumn("check_name", F.concat_ws(".", "table_name", "column_name")))
    partitions = partition_check(spark, staged, out).cache()
    q.assert_passed(partitions, flag="matched", name="table_name")
    report = (counts.join(partitions.select("table_name", F.col("written_partitions").cast("int")
                                            .alias("partitions")), "table_name", "left")
              .select("table_name", "rows", "partitions"))
    return report


# Analyses -------------------------------------------------------------------------------------

def arrivals_vs_foreign_born(fact: DataFrame, demographics: DataFrame, state_codes: DataFrame,
                             per_city: bool = False) -> DataFrame:
    """Per state: arrivals, foreign-born residents and arrivals as a percentage of them.

    ``demographics`` holds dim_demographics rows.  By default a city's figure counts once
    per race row, as the stored rows repeat it; with ``per_city`` each (city, state) counts
    once, with its largest figure.  ``state_codes`` is the (code, state) table; a state
    takes every code whose label equals it exactly.
    """
    arrivals = (fact.where(F.col("state_code").isNotNull()).groupBy("state_code")
                .agg(F.count(F.lit(1)).alias("immigrants_count")))
    demo = demographics.select("city", "state", "foreign_born")
    if per_city:
        demo = demo.groupBy("city", "state").agg(F.max("foreign_born").alias("foreign_born"))
    codes = F.broadcast(state_codes.select(F.col("code").alias("state_code"), F.col("state")))
    foreign = (demo.join(codes, "state").groupBy("state_code")
               .agg(F.sum("foreign_born").cast("bigint").alias("total_foreign_born")))
    joined = arrivals.join(foreign, "state_code")
    return (joined.select("state_code", "immigrants_count", "total_foreign_born",
                          sf.percent_ratio("immigrants_count", "total_foreign_born")
                          .alias("immigrant_to_foreign_born_ratio"))
            .orderBy(F.desc("immigrants_count"), F.asc("state_code")))


def arrivals_by_mode_and_visa(fact: DataFrame) -> DataFrame:
    """Arrivals per (travel mode, visa category), labelled from the fixed code lists."""
    counts = fact.groupBy("i94_mode", "i94_visa").agg(F.count(F.lit(1)).alias("arrivals"))
    return counts.select("i94_mode", _map_label(F.col("i94_mode"), TRAVEL_MODES).alias("mode_label"),
                         "i94_visa", _map_label(F.col("i94_visa"), VISA_CATEGORIES).alias("visa_label"),
                         "arrivals")


def stay_length_by_visa_and_mode(fact: DataFrame) -> DataFrame:
    """Length of stay in days (departure minus arrival date) per (travel mode, visa category).

    ``departed`` counts rows with a departure date; the mean and longest stay use only
    stays of zero days or more, and a departure before its arrival counts as invalid.
    """
    stay = F.datediff("departure_date", "arrival_date")
    valid = F.when(stay >= 0, stay)
    counts = fact.groupBy("i94_mode", "i94_visa").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("departure_date").alias("departed"),
        F.avg(valid).alias("avg_stay_days"), F.max(valid).cast("int").alias("max_stay_days"),
        F.count_if(stay < 0).alias("invalid_stays"))
    return counts.select("i94_mode", _map_label(F.col("i94_mode"), TRAVEL_MODES).alias("mode_label"),
                         "i94_visa", _map_label(F.col("i94_visa"), VISA_CATEGORIES).alias("visa_label"),
                         "arrivals", "departed", "avg_stay_days", "max_stay_days", "invalid_stays")


def arrivals_by_residence_and_airline(fact: DataFrame, traveller: DataFrame, airline: DataFrame,
                                      country_codes: DataFrame) -> DataFrame:
    """Arrivals per (country of residence, airline) over the star joined on cic_id."""
    star = (fact.select("cic_id")
            .join(traveller.select("cic_id", "country_of_residence").hint("merge"), "cic_id")
            .join(airline.select("cic_id", "airline").hint("merge"), "cic_id"))
    counts = star.groupBy("country_of_residence", "airline").agg(F.count(F.lit(1)).alias("arrivals"))
    labels = F.broadcast(country_codes.select(F.col("code").alias("_code"), "country"))
    return (counts.join(labels, sf.whole_number_text(F.col("country_of_residence")) == F.col("_code"), "left")
            .select("country_of_residence", "country", "airline", "arrivals"))


def arrivals_vs_temperature_by_month(fact: DataFrame, temperature: DataFrame) -> DataFrame:
    """Monthly arrivals and departures beside the mean United States temperature of the month.

    Arrivals and departures are counted in one pass: each fact row contributes its arrival
    month and its departure month.  Temperatures are monthly, so the match is by month.
    """
    events = fact.select(F.explode(F.array(
        F.struct(F.trunc("arrival_date", "month").alias("month"), F.lit(1).alias("a"), F.lit(0).alias("d")),
        F.struct(F.trunc("departure_date", "month").alias("month"), F.lit(0).alias("a"), F.lit(1).alias("d")),
    )).alias("e")).where(F.col("e.month").isNotNull())
    monthly = (events.groupBy(F.col("e.month").alias("month"))
               .agg(F.sum("e.a").cast("bigint").alias("arrivals"), F.sum("e.d").cast("bigint").alias("departures"))
               .where(F.col("arrivals") > 0))
    temps = (temperature.groupBy(F.trunc("date", "month").alias("month"))
             .agg(F.avg("avg_temp").alias("avg_us_temp")))
    return monthly.join(temps, "month", "left").select("month", "arrivals", "departures", "avg_us_temp")


def arrivals_by_city_demographics(fact: DataFrame, city_codes: DataFrame, demographics: DataFrame,
                                  state_codes: DataFrame) -> DataFrame:
    """Arrivals per labelled port beside its city's population and foreign-born figures."""
    ports = fact.groupBy("city_code").agg(F.count(F.lit(1)).alias("arrivals"))
    label = F.col("city")
    has_comma = F.instr(label, ",") > 0
    labelled = F.broadcast(city_codes.select(
        F.col("code").alias("city_code"),
        F.upper(F.trim(F.when(has_comma, F.regexp_extract(label, r"^(.*),", 1)).otherwise(label))).alias("city"),
        F.when(has_comma, F.trim(F.substring_index(label, ",", -1))).alias("port_state")))
    demo = (demographics.join(F.broadcast(state_codes.select(F.col("code").alias("port_state"), "state")), "state")
            .groupBy("city", "port_state")
            .agg(F.max("total_population").alias("total_population"), F.max("foreign_born").alias("foreign_born")))
    return (ports.join(labelled, "city_code")
            .join(demo, ["city", "port_state"], "left")
            .select("city_code", "city", "port_state", "arrivals", "total_population", "foreign_born"))


def temperature_by_year(temperature: DataFrame) -> DataFrame:
    """Mean United States temperature and the number of readings per year."""
    return temperature.groupBy("year").agg(F.avg("avg_temp").alias("avg_temp"),
                                            F.count("avg_temp").alias("readings"))


def temperature_coverage(temperatures: DataFrame) -> DataFrame:
    """Per country of the raw readings: first and last month, cities and distinct readings."""
    distinct_rows = temperatures.distinct()
    return distinct_rows.groupBy(F.col("Country").alias("country")).agg(
        F.min(sf.parse_date("dt")).alias("first_date"),
        F.max(sf.parse_date("dt")).alias("last_date"),
        F.count_distinct("City").alias("cities"),
        F.count_if(F.col("AverageTemperature").isNotNull()).alias("readings"))


def top_ports_by_arrivals(fact: DataFrame, city_codes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ports with most arrivals (ties by code, NULL first) with their labels."""
    top = q.top_frequencies(fact, "city_code", k)
    labels = F.broadcast(city_codes.select(F.col("code").alias("value"), "city"))
    return (top.join(labels, "value", "left")
            .select("rank", F.col("value").alias("city_code"), "city", F.col("rows").alias("arrivals")))


def visitors_present_by_day(fact: DataFrame) -> DataFrame:
    """Per state and day, from the first to the last arrival: arrived, departed and present visitors.

    A visitor is present from the day of arrival to the day before departure.  Rows whose
    departure lies before their arrival are left out.  Arrivals and departures are summed per
    state and day first, so the running balance covers one row per day.
    """
    stays = fact.where(F.coalesce(F.col("departure_date") >= F.col("arrival_date"), F.lit(True)))
    events = stays.select("state_code", F.inline(F.array(
        F.struct(F.col("arrival_date").alias("day"), F.lit(1).alias("a"), F.lit(0).alias("d")),
        F.struct(F.col("departure_date").alias("day"), F.lit(0).alias("a"), F.lit(1).alias("d"))))).where("day is not null")
    daily = events.groupBy("state_code", "day").agg(F.sum("a").alias("arrived"), F.sum("d").alias("departed"))
    spark = fact.sparkSession
    daily = spark.read.parquet(write_parquet(daily, f"{run_folder(spark, 'visitors_present')}/daily"))
    first, last = daily.where("arrived > 0").agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    grid = daily.select("state_code").distinct().select(F.col("state_code").alias("state"), days.alias("date"))
    filled = grid.join(daily, grid["state"].eqNullSafe(daily["state_code"]) & (grid["date"] == daily["day"]), "left")
    arrived, departed = (F.coalesce(c, F.lit(0)) for c in ("arrived", "departed"))
    so_far = Window.partitionBy("state").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(F.col("date").alias("day"), F.col("state").alias("state_code"), arrived.alias("arrived"),
                         departed.alias("departed"), F.sum(arrived - departed).over(so_far).alias("present"))


def overstays_by_citizenship(arrivals: DataFrame, country_codes: DataFrame, as_of: dt.date) -> DataFrame:
    """Per country of citizenship: visitors who left after their permitted stay, or are overdue on ``as_of``.

    The raw ``dtaddto`` limits a stay where it is eight digits, mmddyyyy, that form a real date;
    anything else is no limit.  Leaving on the last permitted day is in time.
    """
    limit = F.when(F.col("dtaddto").rlike("^[0-9]{8}$"), F.try_to_date("dtaddto", "MMddyyyy"))
    records = arrivals.select("cicid", sf.truncate_int("i94cit").alias("citizen_of_country"), limit.alias("limit"),
                              sf.sas_date("depdate").alias("departure")).distinct()
    counts = records.groupBy("citizen_of_country").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("limit").alias("limited"),
        F.count_if(F.col("departure") > F.col("limit")).alias("left_late"),
        F.count_if(F.col("departure").isNull() & (F.col("limit") < F.lit(as_of))).alias("overdue"))
    codes = F.broadcast(country_codes)
    return counts.join(codes, F.col("citizen_of_country").cast("string") == codes["code"], "left").select(
        "citizen_of_country", "country", "arrivals", "limited", "left_late", "overdue",
        F.try_divide(F.col("left_late") + F.col("overdue"), F.col("limited")).alias("overstay_share"))


VISITOR_PROFILES = (
    "country_of_residence int, country string, arrivals bigint, by_month array<struct<year: int, month: int, arrivals: bigint>>, "
    "by_visa array<struct<visa: int, arrivals: bigint>>, by_port array<struct<code: string, city: string, arrivals: bigint>>")


def visitor_profiles(fact: DataFrame, traveller: DataFrame, country_codes: DataFrame, city_codes: DataFrame) -> DataFrame:
    """One nested row per country of residence: its arrivals by month, by visa category and by port, busiest ports first."""
    home = "country_of_residence"
    star = fact.select("cic_id", "i94_year", "i94_month", "i94_visa", "city_code").join(traveller.select("cic_id", home).hint("merge"), "cic_id")
    counts = star.groupBy(home, "i94_year", "i94_month", "i94_visa", "city_code").agg(F.count(F.lit(1)).alias("n"))
    # One row for each entry of a list; the lists are told apart by which of the three is filled.
    lists = counts.select(home, "n", F.inline(F.array(*[F.struct(
        F.lit(kind).alias("kind"), *[(F.col(c) if c in own else F.lit(None).cast(t)).alias(c) for c, t in
                                     (("i94_year", "int"), ("i94_month", "int"), ("i94_visa", "int"), ("city_code", "string"))])
        for kind, own in (("month", ("i94_year", "i94_month")), ("visa", ("i94_visa",)), ("port", ("city_code",)))])))
    entries = lists.groupBy(home, "kind", "i94_year", "i94_month", "i94_visa", "city_code").agg(F.sum("n").alias("arrivals"))
    cities = F.broadcast(city_codes.select(F.col("code").alias("city_code"), "city"))
    entries = entries.join(cities, "city_code", "left")

    def collected(kind: str, *columns) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct(*columns))))

    rows = entries.groupBy(home).agg(
        F.sum(F.when(F.col("kind") == "visa", F.col("arrivals"))).alias("arrivals"),
        collected("month", F.col("i94_year").alias("year"), F.col("i94_month").alias("month"), "arrivals").alias("by_month"),
        collected("visa", F.col("i94_visa").alias("visa"), "arrivals").alias("by_visa"),
        collected("port", (-F.col("arrivals")).alias("order"), F.col("city_code").alias("code"), "city", "arrivals").alias("by_port"))
    countries = F.broadcast(country_codes.select(F.col("code").alias("_code"), "country"))
    ports = F.transform("by_port", lambda p: F.struct(p["code"].alias("code"), p["city"].alias("city"), p["arrivals"].alias("arrivals")))
    return rows.join(countries, F.col(home).cast("string") == F.col("_code"), "left").select(
        home, "country", "arrivals", "by_month", "by_visa", ports.alias("by_port"))


def store_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per country, NULL fields included, and read them back."""
    profiles.write.option("ignoreNullFields", "false").json(path)
    return profiles.sparkSession.read.schema(VISITOR_PROFILES).json(path)


def temperature_anomalies(temperatures: DataFrame, first_year: int = 1951, last_year: int = 1980) -> DataFrame:
    """Per country and year: how far readings lie from what their own series has in that month in the normal years.

    A series is a city at one place.  Readings of months without any normal reading are left out,
    so series that start later do not shift the mean.
    """
    series = ["City", "Country", "Latitude", "Longitude"]
    readings = temperatures.distinct().select(*series, F.try_to_date("dt").alias("date"), F.col("AverageTemperature").alias("t")).where("t is not null and date is not null")
    readings = readings.select(*series, F.year("date").alias("year"), F.month("date").alias("month"), "t")
    normals = readings.where(F.col("year").between(first_year, last_year)).groupBy(*series, "month").agg(F.avg("t").alias("normal"))
    return readings.join(normals, [*series, "month"]).groupBy(F.col("Country").alias("country"), "year").agg(
        F.count_distinct("City", "Latitude", "Longitude").alias("series"), F.count(F.lit(1)).alias("readings"), F.avg(F.col("t") - F.col("normal")).alias("anomaly"))


# Profiles of the raw arrivals ----------------------------------------------------------------------

CODE_COLUMNS_TEXT = ("i94port", "i94addr")
CODE_COLUMNS_NUMERIC = ("i94cit", "i94res")


def profile_code_lengths(arrivals: DataFrame) -> DataFrame:
    """Distinct lengths of the code columns with their row counts, from one pass."""
    items = [F.struct(F.lit(c).alias("column_name"), sf.value_length(c).alias("code_length"))
             for c in CODE_COLUMNS_TEXT]
    items += [F.struct(F.lit(c).alias("column_name"), sf.value_length(c, numeric=True).alias("code_length"))
              for c in CODE_COLUMNS_NUMERIC]
    return (arrivals.select(F.explode(F.array(*items)).alias("x"))
            .groupBy("x.column_name", "x.code_length").agg(F.count(F.lit(1)).alias("rows")))


def profile_code_domain(arrivals: DataFrame, codes: DataFrame) -> DataFrame:
    """Arrival code values absent from their code lists, with their row counts.

    Values are counted per (column, value) before the anti-join, so the join sees one row
    per value; the code lists are fixed-size and broadcast.
    """
    spark = arrivals.sparkSession
    columns = {"i94port": ("text", "city_code"), "i94addr": ("text", "state_code"),
               "i94cit": ("num", "country_code"), "i94res": ("num", "country_code"),
               "i94mode": ("num", None), "i94visa": ("num", None)}
    items = [F.struct(F.lit(c).alias("column_name"),
                      (F.col(c) if kind == "text" else sf.whole_number_text(c)).alias("value"))
             for c, (kind, _) in columns.items()]
    counts = (arrivals.select(F.explode(F.array(*items)).alias("x")).where(F.col("x.value").isNotNull())
              .groupBy("x.column_name", "x.value").agg(F.count(F.lit(1)).alias("rows")))
    lists = []
    for c, (_, table) in columns.items():
        if table:
            lists.append(codes.where(F.col("table_name") == table)
                         .select(F.lit(c).alias("column_name"), F.col("code").alias("value")))
    fixed = [("i94mode", str(k)) for k in TRAVEL_MODES] + [("i94visa", str(k)) for k in VISA_CATEGORIES]
    domain = spark.createDataFrame(fixed, "column_name string, value string")
    for part in lists:
        domain = domain.unionByName(part)
    return counts.join(F.broadcast(domain), ["column_name", "value"], "left_anti")


# Monthly deliveries ---------------------------------------------------------------------------------

ARRIVAL_SPECS = [FACT_IMMIGRATION, DIM_TRAVELLER, DIM_AIRLINE]


def refresh_arrivals(tables: DeliveredTables, arrivals: DataFrame, months: Sequence[tuple[int, int]]) -> None:
    """Replace the listed (year, month)s in the fact and both arrival dimensions by a delivery's records.

    The delivery is read once.  It fails, with nothing stored, when it holds records of other months.
    """
    staged = stage_arrivals(arrivals).withColumn("period", F.format_string("%04d-%02d", "i94_year", "i94_month"))
    staged = tables.spark.read.parquet(write_parquet(staged, f"{run_folder(tables.spark, 'delivery')}/arrivals"))
    periods = [f"{year:04d}-{month:02d}" for year, month in months]
    others = staged.where(~F.coalesce(F.col("period").isin(periods), F.lit(False)))
    if others.limit(1).count():
        raise q.DataQualityError(f"the delivery of {', '.join(periods)} holds records of other months", others)
    tables.replace(periods, {
        "fact_immigration": staged.select("period", *FACT_IMMIGRATION.column_names[:-1]).distinct().withColumn("country", F.lit(UNITED_STATES)),
        "dim_traveller": staged.select("period", *DIM_TRAVELLER.column_names).distinct(),
        "dim_airline": staged.select("period", *DIM_AIRLINE.column_names).distinct()})
