"""Runnable arrivals-warehouse jobs: each takes a session and the folder holding the raw
input tables (``<folder>/<table>.parquet``) and returns its result DataFrame.

Jobs that store tables write them to a new folder under the cluster's checkpoint folder
and return what they read back.  The ``*_SQL`` constants state each result in plain SQL
over the raw tables, so tests can compare the job against an independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..operators.sinks import write_parquet, write_partitioned
from ..session import read_input, run_folder
from . import immigration as im


def _inputs(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, source_dir, n) for n in names]


def run_fact_immigration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the arrivals fact partitioned by state (NULL in its own folder); read it back."""
    (arrivals,) = _inputs(spark, source_dir, "arrivals")
    path = write_partitioned(im.fact_immigration(arrivals), f"{run_folder(spark, 'fact_immigration')}/t",
                             ["state_code"])
    return im.FACT_IMMIGRATION.read(spark, path)


def run_dim_traveller(spark: SparkSession, source_dir: str) -> DataFrame:
    (arrivals,) = _inputs(spark, source_dir, "arrivals")
    path = write_partitioned(im.dim_traveller(arrivals), f"{run_folder(spark, 'dim_traveller')}/t",
                             ["country_of_residence"])
    return im.DIM_TRAVELLER.read(spark, path)


def run_dim_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    (arrivals,) = _inputs(spark, source_dir, "arrivals")
    path = write_parquet(im.dim_airline(arrivals), f"{run_folder(spark, 'dim_airline')}/t")
    return im.DIM_AIRLINE.read(spark, path)


def run_dim_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    (temps,) = _inputs(spark, source_dir, "city_temperatures")
    path = write_parquet(im.dim_temperature(temps), f"{run_folder(spark, 'dim_temperature')}/t")
    return im.DIM_TEMPERATURE.read(spark, path)


def run_dim_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    (demo,) = _inputs(spark, source_dir, "us_demographics")
    path = write_parquet(im.dim_demographics(demo), f"{run_folder(spark, 'dim_demographics')}/t")
    return im.DIM_DEMOGRAPHICS.read(spark, path)


def run_code_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the three code blocks; store each code table on its own; return them unioned."""
    (lines,) = _inputs(spark, source_dir, "label_file_lines")
    root = run_folder(spark, "code_tables")
    codes = spark.read.parquet(write_parquet(im.code_tables(lines), f"{root}/_parsed"))
    parts = []
    for name, s in im.CODE_TABLE_SPECS.items():
        path = write_parquet(im.code_table(codes, name), f"{root}/{name}")
        parts.append(s.read(spark, path).select(F.lit(name).alias("table_name"), "code",
                                                 F.col(s.column_names[1]).alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_immigration_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, store and check the eight warehouse tables; return the load report."""
    arrivals, temps, demo, lines = _inputs(spark, source_dir, "arrivals", "city_temperatures",
                                           "us_demographics", "label_file_lines")
    return im.build_immigration_star(spark, arrivals, temps, demo, lines, run_folder(spark, "immigration_star"))


def _stored_state_inputs(spark: SparkSession, source_dir: str):
    arrivals, demo, lines = _inputs(spark, source_dir, "arrivals", "us_demographics", "label_file_lines")
    root = run_folder(spark, "arrivals_vs_foreign_born")
    fact = im.FACT_IMMIGRATION.read(spark, write_partitioned(
        im.fact_immigration(arrivals), f"{root}/fact_immigration", ["state_code"]))
    demographics = im.DIM_DEMOGRAPHICS.read(spark, write_parquet(
        im.dim_demographics(demo), f"{root}/dim_demographics"))
    states = im.STATE_CODE.read(spark, write_parquet(
        im.code_table(im.code_tables(lines), "state_code"), f"{root}/state_code"))
    return fact, demographics, states


def run_arrivals_vs_foreign_born(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-state arrivals against foreign-born residents, over the stored tables read back."""
    return im.arrivals_vs_foreign_born(*_stored_state_inputs(spark, source_dir))


def run_arrivals_vs_foreign_born_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same, counting each city's foreign-born figure once; straight from the inputs."""
    arrivals, demo, lines = _inputs(spark, source_dir, "arrivals", "us_demographics", "label_file_lines")
    records = im.stage_arrivals(arrivals).select("cic_id", "state_code").dropDuplicates(["cic_id"])
    return im.arrivals_vs_foreign_born(records, im.dim_demographics(demo), im.code_table(im.code_tables(lines), "state_code"),
                                       per_city=True)


def run_arrivals_by_mode_and_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    (arrivals,) = _inputs(spark, source_dir, "arrivals")
    return im.arrivals_by_mode_and_visa(im.fact_immigration(arrivals))


def run_stay_length_by_visa_and_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest stay per travel mode and visa category over the arrivals fact."""
    (arrivals,) = _inputs(spark, source_dir, "arrivals")
    return im.stay_length_by_visa_and_mode(im.fact_immigration(arrivals))


def run_arrivals_by_residence_and_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each table of the star gives one row per arrival record, with the columns asked for only."""
    arrivals, lines = _inputs(spark, source_dir, "arrivals", "label_file_lines")
    records = im.stage_arrivals(arrivals)
    countries = im.code_table(im.code_tables(lines), "country_code")
    fact, traveller, airline = (records.select(*columns).dropDuplicates(["cic_id"]) for columns in (
        ["cic_id"], ["cic_id", "country_of_residence"], ["cic_id", "airline"]))
    return im.arrivals_by_residence_and_airline(fact, traveller, airline, countries)


def run_arrivals_vs_temperature_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    arrivals, temps = _inputs(spark, source_dir, "arrivals", "city_temperatures")
    return im.arrivals_vs_temperature_by_month(im.fact_immigration(arrivals), im.dim_temperature(temps))


def run_arrivals_by_city_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    arrivals, demo, lines = _inputs(spark, source_dir, "arrivals", "us_demographics", "label_file_lines")
    codes = im.code_tables(lines)
    return im.arrivals_by_city_demographics(im.fact_immigration(arrivals), im.code_table(codes, "city_code"),
                                            im.dim_demographics(demo), im.code_table(codes, "state_code"))


def run_temperature_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    (temps,) = _inputs(spark, source_dir, "city_temperatures")
    return im.temperature_by_year(im.dim_temperature(temps))


def run_temperature_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    (temps,) = _inputs(spark, source_dir, "city_temperatures")
    return im.temperature_coverage(temps)


def run_top_ports_by_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    arrivals, lines = _inputs(spark, source_dir, "arrivals", "label_file_lines")
    return im.top_ports_by_arrivals(im.fact_immigration(arrivals), im.code_table(im.code_tables(lines), "city_code"))


def run_visitors_present_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    (arrivals,) = _inputs(spark, source_dir, "arrivals")
    return im.visitors_present_by_day(im.fact_immigration(arrivals))


def run_overstays_by_citizenship(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2016, 12, 31)) -> DataFrame:
    arrivals, lines = _inputs(spark, source_dir, "arrivals", "label_file_lines")
    return im.overstays_by_citizenship(arrivals, im.code_table(im.code_tables(lines), "country_code"), as_of)


def run_visitor_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals of each country of residence by month, visa and port, stored as JSON documents."""
    arrivals, lines = _inputs(spark, source_dir, "arrivals", "label_file_lines")
    staged, codes = im.stage_arrivals(arrivals), im.code_tables(lines)
    fact, traveller = im.fact_immigration(staged), im.dim_traveller(staged)
    profiles = im.visitor_profiles(fact, traveller, im.code_table(codes, "country_code"), im.code_table(codes, "city_code"))
    return im.store_profiles(profiles, f"{run_folder(spark, 'visitor_profiles')}/documents")


def run_temperature_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    (temps,) = _inputs(spark, source_dir, "city_temperatures")
    return im.temperature_anomalies(temps)


def run_arrival_value_frequencies(spark: SparkSession, source_dir: str, column: str = "gender") -> DataFrame:
    """Top-20 frequency table of one raw text column of the arrivals (default: gender)."""
    (arrivals,) = _inputs(spark, source_dir, "arrivals")
    return q.top_frequencies(arrivals, column, 20)


def run_profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    (arrivals,) = _inputs(spark, source_dir, "arrivals")
    return q.null_profile(arrivals)


def run_profile_code_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    (arrivals,) = _inputs(spark, source_dir, "arrivals")
    return im.profile_code_lengths(arrivals)


def run_profile_code_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    arrivals, lines = _inputs(spark, source_dir, "arrivals", "label_file_lines")
    return im.profile_code_domain(arrivals, im.code_tables(lines))


def run_check_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the warehouse, read every table back and compare its types with its spec."""
    arrivals, temps, demo, lines = _inputs(spark, source_dir, "arrivals", "city_temperatures",
                                           "us_demographics", "label_file_lines")
    root = run_folder(spark, "check_schema")
    im.write_immigration_star(spark, arrivals, temps, demo, lines, root)
    stored = [(s, spark.read.parquet(f"{root}/{s.name}")) for s in im.STAR_SPECS]
    return q.schema_report(spark, stored)


def run_check_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written partition folders of the fact and traveller tables against their distinct keys."""
    (arrivals,) = _inputs(spark, source_dir, "arrivals")
    root = run_folder(spark, "check_partitions")
    staged = spark.read.parquet(write_parquet(im.stage_arrivals(arrivals), f"{root}/_staging"))
    write_partitioned(im.fact_immigration(staged), f"{root}/fact_immigration", ["state_code"])
    write_partitioned(im.dim_traveller(staged), f"{root}/dim_traveller", ["country_of_residence"])
    return im.partition_check(spark, staged, root)


# Reference SQL (DuckDB dialect) over the raw tables ----------------------------------------

FACT_IMMIGRATION_SQL = """
SELECT DISTINCT CAST(trunc(cicid) AS INTEGER) AS cic_id, CAST(trunc(i94yr) AS INTEGER) AS i94_year,
       CAST(trunc(i94mon) AS INTEGER) AS i94_month, i94port AS city_code, i94addr AS state_code,
       CAST(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrival_date,
       CAST(DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS DATE) AS departure_date,
       CAST(trunc(i94mode) AS INTEGER) AS i94_mode, CAST(trunc(i94visa) AS INTEGER) AS i94_visa,
       'United States' AS country
FROM arrivals
"""

DIM_TRAVELLER_SQL = """
SELECT DISTINCT CAST(trunc(cicid) AS INTEGER) AS cic_id, CAST(trunc(i94cit) AS INTEGER) AS citizen_of_country,
       CAST(trunc(i94res) AS INTEGER) AS country_of_residence, CAST(trunc(biryear) AS INTEGER) AS birth_year,
       gender
FROM arrivals
"""

DIM_AIRLINE_SQL = """
SELECT DISTINCT CAST(trunc(cicid) AS INTEGER) AS cic_id, airline, CAST(trunc(admnum) AS BIGINT) AS admin_num,
       fltno AS flight_num, visatype AS visa_type
FROM arrivals
"""

DIM_TEMPERATURE_SQL = """
SELECT *, CAST(year(date) AS INTEGER) AS year FROM (
  SELECT DISTINCT CAST(dt AS DATE) AS date, AverageTemperature AS avg_temp,
         AverageTemperatureUncertainty AS avg_temp_uncertainty, City AS city, Country AS country,
         Latitude AS latitude, Longitude AS longitude
  FROM city_temperatures WHERE Country = 'United States')
"""

DIM_DEMOGRAPHICS_SQL = """
SELECT DISTINCT upper(City) AS city, upper(State) AS state,
       TRY_CAST(trim(Male_Population) AS INTEGER) AS male_population,
       TRY_CAST(trim(Female_Population) AS INTEGER) AS female_population,
       TRY_CAST(trim(Number_of_Veterans) AS INTEGER) AS num_of_veterans,
       TRY_CAST(trim(Foreign_born) AS INTEGER) AS foreign_born,
       Race AS race,
       TRY_CAST(trim(Total_Population) AS INTEGER) AS total_population,
       TRY_CAST(trim(Median_Age) AS DOUBLE) AS median_age,
       TRY_CAST(trim(Average_Household_Size) AS DOUBLE) AS avg_household_size
FROM us_demographics
"""

CODE_TABLES_SQL = """
WITH txt AS (SELECT replace(string_agg(value, chr(10) ORDER BY line_no), chr(9), '') AS t FROM label_file_lines),
blocks AS (SELECT * FROM (VALUES ('country_code', 'i94cntyl'), ('city_code', 'i94prtl'),
                                 ('state_code', 'i94addrl')) AS v(table_name, block)),
body AS (SELECT table_name, split_part(substr(t, strpos(t, block)), ';', 1) AS b FROM txt, blocks),
parts AS (SELECT table_name, string_split(b, chr(10)) AS p FROM body),
lines AS (SELECT table_name, unnest(p) AS line, generate_subscripts(p, 1) AS pos FROM parts),
clean AS (SELECT table_name, pos, replace(line, '''', '') AS line FROM lines WHERE pos > 1),
pairs AS (SELECT table_name, pos, trim(split_part(line, '=', 1)) AS code, trim(split_part(line, '=', 2)) AS label
          FROM clean WHERE length(line) - length(replace(line, '=', '')) = 1)
SELECT table_name, code, arg_max(label, pos) AS label FROM pairs GROUP BY table_name, code
"""

_STATE_RATIO_SQL = """
WITH fact AS ({fact}),
demo AS ({demo}),
codes AS ({codes}),
states AS (SELECT code AS state_code, label AS state FROM codes WHERE table_name = 'state_code'),
imm AS (SELECT state_code, count(*) AS immigrants_count FROM fact WHERE state_code IS NOT NULL GROUP BY 1),
fb_rows AS ({fb_rows}),
fb AS (SELECT s.state_code, sum(f.foreign_born) AS total_foreign_born FROM fb_rows f JOIN states s ON f.state = s.state
       GROUP BY 1)
SELECT imm.state_code, CAST(immigrants_count AS BIGINT) AS immigrants_count,
       CAST(total_foreign_born AS BIGINT) AS total_foreign_born,
       CASE WHEN total_foreign_born = 0 OR total_foreign_born IS NULL THEN NULL
            ELSE CAST(((20000 * CAST(immigrants_count AS HUGEINT) + total_foreign_born) // (2 * total_foreign_born))
                      AS DOUBLE) / 100 END AS immigrant_to_foreign_born_ratio
FROM imm JOIN fb ON imm.state_code = fb.state_code
ORDER BY immigrants_count DESC, imm.state_code
"""

ARRIVALS_VS_FOREIGN_BORN_SQL = _STATE_RATIO_SQL.format(
    fact=FACT_IMMIGRATION_SQL, demo=DIM_DEMOGRAPHICS_SQL, codes=CODE_TABLES_SQL,
    fb_rows="SELECT city, state, foreign_born FROM demo")

ARRIVALS_VS_FOREIGN_BORN_PER_CITY_SQL = _STATE_RATIO_SQL.format(
    fact=FACT_IMMIGRATION_SQL, demo=DIM_DEMOGRAPHICS_SQL, codes=CODE_TABLES_SQL,
    fb_rows="SELECT city, state, max(foreign_born) AS foreign_born FROM demo GROUP BY city, state")

ARRIVALS_BY_MODE_AND_VISA_SQL = f"""
WITH fact AS ({FACT_IMMIGRATION_SQL})
SELECT i94_mode,
       CASE i94_mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not reported' END
         AS mode_label,
       i94_visa,
       CASE i94_visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa_label,
       CAST(count(*) AS BIGINT) AS arrivals
FROM fact GROUP BY i94_mode, i94_visa
"""

STAY_LENGTH_BY_VISA_AND_MODE_SQL = f"""
WITH fact AS ({FACT_IMMIGRATION_SQL}), s AS (SELECT *, departure_date - arrival_date AS stay FROM fact)
SELECT i94_mode,
       CASE i94_mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not reported' END
         AS mode_label,
       i94_visa,
       CASE i94_visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa_label,
       CAST(count(*) AS BIGINT) AS arrivals, CAST(count(departure_date) AS BIGINT) AS departed,
       avg(CASE WHEN stay >= 0 THEN stay END) AS avg_stay_days,
       CAST(max(CASE WHEN stay >= 0 THEN stay END) AS INTEGER) AS max_stay_days,
       CAST(count(*) FILTER (WHERE stay < 0) AS BIGINT) AS invalid_stays
FROM s GROUP BY i94_mode, i94_visa
"""

ARRIVALS_BY_RESIDENCE_AND_AIRLINE_SQL = f"""
WITH fact AS ({FACT_IMMIGRATION_SQL}), trav AS ({DIM_TRAVELLER_SQL}), air AS ({DIM_AIRLINE_SQL}),
codes AS ({CODE_TABLES_SQL}),
countries AS (SELECT code, label AS country FROM codes WHERE table_name = 'country_code'),
g AS (SELECT t.country_of_residence, a.airline, count(*) AS arrivals
      FROM fact f JOIN trav t ON f.cic_id = t.cic_id JOIN air a ON f.cic_id = a.cic_id
      GROUP BY 1, 2)
SELECT g.country_of_residence, c.country, g.airline, CAST(g.arrivals AS BIGINT) AS arrivals
FROM g LEFT JOIN countries c ON CAST(g.country_of_residence AS VARCHAR) = c.code
"""

ARRIVALS_VS_TEMPERATURE_BY_MONTH_SQL = f"""
WITH fact AS ({FACT_IMMIGRATION_SQL}), temp AS ({DIM_TEMPERATURE_SQL}),
arr AS (SELECT date_trunc('month', arrival_date) AS month, count(*) AS arrivals FROM fact
        WHERE arrival_date IS NOT NULL GROUP BY 1),
dep AS (SELECT date_trunc('month', departure_date) AS month, count(*) AS departures FROM fact
        WHERE departure_date IS NOT NULL GROUP BY 1),
t AS (SELECT date_trunc('month', date) AS month, avg(avg_temp) AS avg_us_temp FROM temp GROUP BY 1)
SELECT CAST(arr.month AS DATE) AS month, CAST(arrivals AS BIGINT) AS arrivals,
       CAST(coalesce(departures, 0) AS BIGINT) AS departures, avg_us_temp
FROM arr LEFT JOIN dep ON arr.month = dep.month LEFT JOIN t ON arr.month = t.month
"""

ARRIVALS_BY_CITY_DEMOGRAPHICS_SQL = f"""
WITH fact AS ({FACT_IMMIGRATION_SQL}), demo AS ({DIM_DEMOGRAPHICS_SQL}), codes AS ({CODE_TABLES_SQL}),
ports AS (SELECT city_code, count(*) AS arrivals FROM fact GROUP BY 1),
cities AS (SELECT code AS city_code,
                  CASE WHEN strpos(label, ',') > 0 THEN upper(trim(regexp_extract(label, '^(.*),', 1)))
                       ELSE upper(trim(label)) END AS city,
                  CASE WHEN strpos(label, ',') > 0 THEN trim(regexp_extract(label, ',([^,]*)$', 1)) END AS port_state
           FROM codes WHERE table_name = 'city_code'),
states AS (SELECT code AS port_state, label AS state FROM codes WHERE table_name = 'state_code'),
d AS (SELECT demo.city, states.port_state, max(total_population) AS total_population,
             max(foreign_born) AS foreign_born
      FROM demo JOIN states ON demo.state = states.state GROUP BY 1, 2)
SELECT p.city_code, c.city, c.port_state, CAST(p.arrivals AS BIGINT) AS arrivals,
       CAST(d.total_population AS INTEGER) AS total_population, CAST(d.foreign_born AS INTEGER) AS foreign_born
FROM ports p JOIN cities c ON p.city_code = c.city_code
LEFT JOIN d ON d.city = c.city AND d.port_state = c.port_state
"""

TEMPERATURE_BY_YEAR_SQL = f"""
WITH temp AS ({DIM_TEMPERATURE_SQL})
SELECT year, avg(avg_temp) AS avg_temp, CAST(count(avg_temp) AS BIGINT) AS readings FROM temp GROUP BY year
"""

TEMPERATURE_COVERAGE_SQL = """
SELECT Country AS country, min(CAST(dt AS DATE)) AS first_date, max(CAST(dt AS DATE)) AS last_date,
       CAST(count(DISTINCT City) AS BIGINT) AS cities,
       CAST(count(*) FILTER (WHERE AverageTemperature IS NOT NULL) AS BIGINT) AS readings
FROM (SELECT DISTINCT * FROM city_temperatures) GROUP BY Country
"""

TOP_PORTS_BY_ARRIVALS_SQL = f"""
WITH fact AS ({FACT_IMMIGRATION_SQL}), codes AS ({CODE_TABLES_SQL}),
g AS (SELECT city_code, count(*) AS arrivals FROM fact GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, city_code ASC NULLS FIRST) AS INTEGER) AS rank,
             city_code, arrivals FROM g)
SELECT r.rank, r.city_code, c.label AS city, CAST(r.arrivals AS BIGINT) AS arrivals
FROM r LEFT JOIN (SELECT code, label FROM codes WHERE table_name = 'city_code') c ON r.city_code = c.code
WHERE r.rank <= 20
"""

VISITORS_PRESENT_BY_DAY_SQL = f"""
WITH s AS (SELECT * FROM ({FACT_IMMIGRATION_SQL}) WHERE departure_date IS NULL OR departure_date >= arrival_date),
days AS (SELECT CAST(unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
grid AS (SELECT day, state_code FROM days CROSS JOIN (SELECT DISTINCT state_code FROM s))
SELECT g.day, g.state_code, CAST(count(*) FILTER (WHERE s.arrival_date = g.day) AS BIGINT) AS arrived,
       CAST(count(*) FILTER (WHERE s.departure_date = g.day) AS BIGINT) AS departed,
       CAST(count(*) FILTER (WHERE s.arrival_date <= g.day AND (s.departure_date IS NULL OR s.departure_date > g.day))
            AS BIGINT) AS present
FROM grid g JOIN s ON g.state_code IS NOT DISTINCT FROM s.state_code
GROUP BY g.day, g.state_code
"""

OVERSTAYS_BY_CITIZENSHIP_SQL = f"""
WITH r AS (SELECT DISTINCT cicid, CAST(trunc(i94cit) AS INTEGER) AS citizen_of_country,
                  CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
                       THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS allowed,
                  CAST(DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS DATE) AS departure
           FROM arrivals),
g AS (SELECT citizen_of_country, count(*) AS arrivals, count(allowed) AS limited,
             count(*) FILTER (WHERE departure > allowed) AS left_late,
             count(*) FILTER (WHERE departure IS NULL AND allowed < DATE '2016-12-31') AS overdue
      FROM r GROUP BY 1)
SELECT g.citizen_of_country, c.label AS country, CAST(arrivals AS BIGINT) AS arrivals, CAST(limited AS BIGINT) AS limited,
       CAST(left_late AS BIGINT) AS left_late, CAST(overdue AS BIGINT) AS overdue,
       CASE WHEN limited > 0 THEN CAST(left_late + overdue AS DOUBLE) / limited END AS overstay_share
FROM g LEFT JOIN ({CODE_TABLES_SQL}) c ON c.table_name = 'country_code' AND c.code = CAST(g.citizen_of_country AS VARCHAR)
"""

VISITOR_PROFILES_SQL = f"""
WITH s AS (SELECT t.country_of_residence AS home, f.* FROM ({FACT_IMMIGRATION_SQL}) f JOIN ({DIM_TRAVELLER_SQL}) t USING (cic_id)),
codes AS ({CODE_TABLES_SQL}),
m AS (SELECT home, i94_year AS year, i94_month AS month, count(*) AS arrivals FROM s GROUP BY ALL),
v AS (SELECT home, i94_visa AS visa, count(*) AS arrivals FROM s GROUP BY ALL),
p AS (SELECT home, city_code AS code, label AS city, count(*) AS arrivals
      FROM s LEFT JOIN codes c ON c.table_name = 'city_code' AND c.code = s.city_code GROUP BY ALL),
ml AS (SELECT home, list({{'year': year, 'month': month, 'arrivals': arrivals}} ORDER BY year NULLS FIRST, month NULLS FIRST) AS by_month FROM m GROUP BY 1),
vl AS (SELECT home, list({{'visa': visa, 'arrivals': arrivals}} ORDER BY visa NULLS FIRST) AS by_visa FROM v GROUP BY 1),
pl AS (SELECT home, list({{'code': code, 'city': city, 'arrivals': arrivals}} ORDER BY arrivals DESC, code NULLS FIRST) AS by_port FROM p GROUP BY 1),
n AS (SELECT home, count(*) AS arrivals FROM s GROUP BY 1)
SELECT n.home AS country_of_residence, c.label AS country, CAST(n.arrivals AS BIGINT) AS arrivals, by_month, by_visa, by_port
FROM n JOIN ml ON n.home IS NOT DISTINCT FROM ml.home JOIN vl ON n.home IS NOT DISTINCT FROM vl.home JOIN pl ON n.home IS NOT DISTINCT FROM pl.home
LEFT JOIN codes c ON c.table_name = 'country_code' AND c.code = CAST(n.home AS VARCHAR)
"""

TEMPERATURE_ANOMALIES_SQL = """
WITH r AS (SELECT City, Country, Latitude, Longitude, year(TRY_CAST(dt AS DATE)) AS year, month(TRY_CAST(dt AS DATE)) AS month, AverageTemperature AS t
           FROM (SELECT DISTINCT * FROM city_temperatures) WHERE AverageTemperature IS NOT NULL AND TRY_CAST(dt AS DATE) IS NOT NULL),
n AS (SELECT City, Country, Latitude, Longitude, month, avg(t) AS normal FROM r WHERE year BETWEEN 1951 AND 1980 GROUP BY ALL)
SELECT r.Country AS country, CAST(r.year AS INTEGER) AS year, CAST(count(DISTINCT (r.City, r.Latitude, r.Longitude)) AS BIGINT) AS series,
       CAST(count(*) AS BIGINT) AS readings, avg(t - normal) AS anomaly
FROM r JOIN n USING (City, Country, Latitude, Longitude, month) GROUP BY r.Country, r.year
"""

ARRIVAL_VALUE_FREQUENCIES_SQL = """
WITH g AS (SELECT gender AS value, count(*) AS rows FROM arrivals GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY rows DESC, value ASC NULLS FIRST) AS INTEGER) AS rank, value, rows
      FROM g)
SELECT rank, value, CAST(rows AS BIGINT) AS rows FROM r WHERE rank <= 20
"""

PROFILE_CODE_LENGTHS_SQL = """
SELECT column_name, code_length, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'i94port' AS column_name, CAST(length(i94port) AS INTEGER) AS code_length FROM arrivals
  UNION ALL SELECT 'i94addr', CAST(length(i94addr) AS INTEGER) FROM arrivals
  UNION ALL SELECT 'i94cit', CAST(length(CAST(CAST(trunc(i94cit) AS BIGINT) AS VARCHAR)) AS INTEGER) FROM arrivals
  UNION ALL SELECT 'i94res', CAST(length(CAST(CAST(trunc(i94res) AS BIGINT) AS VARCHAR)) AS INTEGER) FROM arrivals)
GROUP BY column_name, code_length
"""

PROFILE_CODE_DOMAIN_SQL = f"""
WITH codes AS ({CODE_TABLES_SQL}),
v AS (
  SELECT 'i94port' AS column_name, i94port AS value FROM arrivals
  UNION ALL SELECT 'i94addr', i94addr FROM arrivals
  UNION ALL SELECT 'i94cit', CAST(CAST(trunc(i94cit) AS BIGINT) AS VARCHAR) FROM arrivals
  UNION ALL SELECT 'i94res', CAST(CAST(trunc(i94res) AS BIGINT) AS VARCHAR) FROM arrivals
  UNION ALL SELECT 'i94mode', CAST(CAST(trunc(i94mode) AS BIGINT) AS VARCHAR) FROM arrivals
  UNION ALL SELECT 'i94visa', CAST(CAST(trunc(i94visa) AS BIGINT) AS VARCHAR) FROM arrivals),
dom AS (
  SELECT 'i94port' AS column_name, code AS value FROM codes WHERE table_name = 'city_code'
  UNION ALL SELECT 'i94addr', code FROM codes WHERE table_name = 'state_code'
  UNION ALL SELECT 'i94cit', code FROM codes WHERE table_name = 'country_code'
  UNION ALL SELECT 'i94res', code FROM codes WHERE table_name = 'country_code'
  UNION ALL SELECT * FROM (VALUES ('i94mode', '1'), ('i94mode', '2'), ('i94mode', '3'), ('i94mode', '9'),
                                  ('i94visa', '1'), ('i94visa', '2'), ('i94visa', '3')) AS f(column_name, value))
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM v
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dom WHERE dom.column_name = v.column_name
                                        AND dom.value = v.value)
GROUP BY column_name, value
"""

PROFILE_NULLS_SQL = """
WITH n AS (SELECT count(*) AS rows, {cols} FROM arrivals)
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows, CAST(rows AS BIGINT) AS rows,
       CAST(null_rows AS DOUBLE) / rows AS null_share
FROM n UNPIVOT (null_rows FOR column_name IN ({names}))
""".format(
    cols=", ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS \"{c}\"" for c in (
        "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate",
        "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu",
        "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype")),
    names=", ".join(f"\"{c}\"" for c in (
        "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate",
        "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu",
        "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype")))

CHECK_PARTITIONS_SQL = f"""
SELECT 'fact_immigration' AS table_name, 'state_code' AS partition_column,
       CAST(count(DISTINCT state_code) AS BIGINT) AS source_keys,
       CAST(count(DISTINCT state_code) AS BIGINT) AS written_partitions, true AS matched
FROM ({FACT_IMMIGRATION_SQL})
UNION ALL
SELECT 'dim_traveller', 'country_of_residence', CAST(count(DISTINCT country_of_residence) AS BIGINT),
       CAST(count(DISTINCT country_of_residence) AS BIGINT), true
FROM ({DIM_TRAVELLER_SQL})
"""

_STAR_ROWS = ", ".join(
    f"('{n}', (SELECT count(*) FROM ({sql})), {part})" for n, sql, part in [
        ("fact_immigration", FACT_IMMIGRATION_SQL,
         f"(SELECT count(DISTINCT state_code) FROM ({FACT_IMMIGRATION_SQL}))"),
        ("dim_traveller", DIM_TRAVELLER_SQL,
         f"(SELECT count(DISTINCT country_of_residence) FROM ({DIM_TRAVELLER_SQL}))"),
        ("dim_airline", DIM_AIRLINE_SQL, "NULL"),
        ("dim_temperature", DIM_TEMPERATURE_SQL, "NULL"),
        ("dim_demographics", DIM_DEMOGRAPHICS_SQL, "NULL"),
        ("country_code", f"SELECT * FROM ({CODE_TABLES_SQL}) WHERE table_name = 'country_code'", "NULL"),
        ("city_code", f"SELECT * FROM ({CODE_TABLES_SQL}) WHERE table_name = 'city_code'", "NULL"),
        ("state_code", f"SELECT * FROM ({CODE_TABLES_SQL}) WHERE table_name = 'state_code'", "NULL"),
    ])

IMMIGRATION_STAR_SQL = f"""
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(partitions AS INTEGER) AS partitions
FROM (VALUES {_STAR_ROWS}) AS r(table_name, rows, partitions)
"""
