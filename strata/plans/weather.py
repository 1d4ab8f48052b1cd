"""Yearly and per-station temperature statistics from fixed-width weather lines.

All means are exact: temperatures (tenths of a degree, never divided by ten)
are summed as 64-bit integers and divided once. The plain mean jobs use every
decodable reading, quality codes and the 9999 marker included; the listing,
maximum and summary jobs use valid readings only. Every aggregate is a
two-phase ``groupBy``, so a station holding a large share of the lines is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.operators.relational import group_argmax, merge_partial_means
from strata.operators.sinks import (
    KEEP, avro_record_schema, order_by_avro_schema, write_avro_records, write_delimited,
    write_range_routed, write_single_named, write_text,
)
from strata.operators.sketches import approx_quantiles
from strata.session import fresh_path, read_table
from strata.sources.files import load_lines, read_avro
from strata.sources.weather import decode_weather, valid_readings

ERA_BOUNDARY = 1930


def weather_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The line column of the weather table (fixed-width slicing is too cheap to be worth a shuffle)."""
    return read_table(spark, base_dir, "weather_lines").select("line")


def readings_of(lines: DataFrame) -> DataFrame:
    """Decoded readings of weather lines (short lines dropped)."""
    return decode_weather(lines)[0]


def exact_mean(col: str) -> Column:
    """Exact 64-bit sum divided once by the count, as a double."""
    return (F.sum(F.col(col).cast("bigint")) / F.count(col)).cast("double")


def yearly_means(readings: DataFrame, mode: str = "double") -> DataFrame:
    """``(year, mean_temperature)`` over every non-null temperature of a known year.

    ``mode`` is ``double`` (exact sum over count), ``float`` (the same mean as a
    32-bit float) or ``truncate`` (integer mean truncated toward zero).
    """
    if mode == "truncate":
        return yearly_means_truncated(readings)
    mean = exact_mean("temperature")
    if mode == "float":
        mean = mean.cast("float")
    return (readings.where(F.col("year").isNotNull() & F.col("temperature").isNotNull())
            .groupBy("year").agg(mean.alias("mean_temperature")))


def yearly_means_truncated(readings: DataFrame) -> DataFrame:
    """Integer yearly means, the exact sum divided by the count, truncated toward zero."""
    truncated = F.expr("sum(bigint(temperature)) div count(temperature)")
    return (readings.where(F.col("year").isNotNull() & F.col("temperature").isNotNull())
            .groupBy("year").agg(truncated.cast("int").alias("mean_temperature")))


def with_era(means: DataFrame, boundary: int = ERA_BOUNDARY, inclusive: bool = False) -> DataFrame:
    """Label years ``before_<b>`` (below the boundary) or ``from_<b>``.

    With ``inclusive`` the boundary year itself goes to the earlier era.
    """
    early = (F.col("year") <= boundary) if inclusive else (F.col("year") < boundary)
    return means.withColumn("era", F.when(early, F.lit(f"before_{boundary}"))
                            .otherwise(F.lit(f"from_{boundary}")))


def yearly_maxima(readings: DataFrame) -> DataFrame:
    """``(year, max_temperature, station_id)`` over valid readings; ties to the smallest station."""
    valid = valid_readings(readings).where(F.col("year").isNotNull())
    return group_argmax(valid, ["year"], "temperature", "station_id", "max_temperature")


def quality_report(readings: DataFrame) -> DataFrame:
    """Per year, readings split into valid, missing, malformed and bad quality."""
    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))
    bad_quality = ~F.col("malformed") & ~F.col("missing") & ~F.col("valid")
    return (readings.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_readings"),
        count_if(F.col("valid")).alias("n_valid"),
        count_if(F.col("missing")).alias("n_missing"),
        count_if(F.col("malformed")).alias("n_malformed"),
        count_if(bad_quality).alias("n_bad_quality")))


def station_summary(readings: DataFrame) -> DataFrame:
    """Per station and year: count, min, max and exact mean of valid temperatures."""
    return (valid_readings(readings).where(F.col("year").isNotNull())
            .groupBy("station_id", "year").agg(
                F.count(F.lit(1)).alias("n_readings"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
                exact_mean("temperature").alias("mean_temperature")))


def coverage(readings: DataFrame) -> DataFrame:
    """Per station and year: distinct days with a valid reading, and the first and last such day.

    A station whose yearly figures rest on a handful of days shows up here; the
    distinct count is grouped by (station, year, day) first, so each task
    removes its duplicates before the shuffle.
    """
    days = (valid_readings(readings).where(F.col("year").isNotNull() & F.col("observed_at").isNotNull())
            .select("station_id", "year", F.to_date("observed_at").alias("day")))
    return days.groupBy("station_id", "year").agg(
        F.count_distinct("day").alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def listing_order() -> list[Column]:
    """Station ascending, then temperature descending with nulls last."""
    return [F.col("station_id").asc(), F.col("temperature").desc_nulls_last()]

DISTINCT_READINGS_SCHEMA = avro_record_schema(
    "StationTemperatureYear",
    [("stationId", "string", "ascending"), ("temperature", ["null", "int"], "descending"),
     ("year", ["null", "int"], "ascending")])

YEARLY_MAX_SCHEMA = avro_record_schema(
    "YearlyMaximum",
    [("year", ["null", "int"], "descending"), ("max_temperature", ["null", "int"], "descending"),
     ("station_id", "string", "ascending")])


def write_distinct_valid_readings(spark: SparkSession, readings: DataFrame, out: str,
                                  mode: str = KEEP) -> DataFrame:
    """Distinct valid readings as Avro in schema order; returns the rows read back."""
    distinct = (valid_readings(readings)
                .select(F.col("station_id").alias("stationId"), "temperature", "year").distinct())
    write_avro_records(order_by_avro_schema(distinct, DISTINCT_READINGS_SCHEMA), out,
                       DISTINCT_READINGS_SCHEMA, mode=mode)
    return read_avro(spark, out).select(F.col("stationId").alias("station_id"), "temperature", "year")


def write_yearly_maxima(spark: SparkSession, readings: DataFrame, out: str, mode: str = KEEP) -> DataFrame:
    """Yearly maxima as Avro, latest year first; returns the rows read back."""
    maxima = yearly_maxima(readings).select("year", "max_temperature", "station_id")
    write_avro_records(maxima.orderBy(F.col("year").desc()), out, YEARLY_MAX_SCHEMA, mode=mode)
    return read_avro(spark, out)


def monthly_anomalies(readings: DataFrame) -> DataFrame:
    """Per station and month: the mean of its valid readings, and how far it is from the station's normal for that calendar month.

    The normal is the mean of all the station's readings in the calendar month, over
    all years. It is added up from the months' sums and counts, so readings are
    aggregated once and the rest works on months.
    """
    month = ["station_id", F.year("observed_at").alias("year"), F.month("observed_at").alias("month")]
    months = valid_readings(readings).where(F.col("observed_at").isNotNull()).groupBy(*month).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum(F.col("temperature").cast("bigint")).alias("_sum"))
    normals = merge_partial_means(months.select("station_id", "month", F.col("_sum").alias("sum"), F.col("n_readings").alias("count")),
                                  ["station_id", "month"], alias="normal").select("station_id", "month", "normal")
    mean = F.col("_sum") / F.col("n_readings")
    return months.join(normals, ["station_id", "month"]).select(
        "station_id", "year", "month", "n_readings", mean.alias("mean_temperature"), "normal", (mean - F.col("normal")).alias("anomaly"))


# ---------------------------------------------------------------- queries

def weather_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings with malformed / missing / valid flags."""
    return readings_of(weather_lines(spark, base_dir))


def yearly_mean_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per year over every decodable reading."""
    return yearly_means(weather_decode(spark, base_dir))


def yearly_mean_temperature_truncated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer mean temperature per year, truncated toward zero."""
    return yearly_means_truncated(weather_decode(spark, base_dir))


def yearly_mean_descending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per year, latest year first."""
    return yearly_mean_temperature(spark, base_dir).orderBy(F.col("year").desc())


def yearly_mean_by_era(spark: SparkSession, base_dir: str, boundary: int = ERA_BOUNDARY) -> DataFrame:
    """Mean temperature per year labelled before or from the 1930 boundary."""
    return with_era(yearly_mean_temperature(spark, base_dir), boundary)


def station_temperature_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading as (station, temperature, year), station then temperature order."""
    return (weather_decode(spark, base_dir).select("station_id", "temperature", "year")
            .orderBy(*listing_order()))


def distinct_valid_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid readings round-tripped through Avro files in schema order."""
    return write_distinct_valid_readings(spark, weather_decode(spark, base_dir),
                                         fresh_path(spark, "distinct_valid_readings"))


def yearly_max_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest valid temperature per year with its station, latest year first."""
    return yearly_maxima(weather_decode(spark, base_dir)).orderBy(F.col("year").desc())


def weather_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, readings split into valid, missing, malformed and bad quality."""
    return quality_report(weather_decode(spark, base_dir))


def station_yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and year: count, min, max and mean of valid temperatures."""
    return station_summary(weather_decode(spark, base_dir))


def station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and year: days with a valid reading and the first and last of them."""
    return coverage(weather_decode(spark, base_dir))


def approx_yearly_temperature_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of valid temperatures per year."""
    valid = valid_readings(weather_decode(spark, base_dir)).where(F.col("year").isNotNull())
    return approx_quantiles(valid, ["year"], "temperature", {"p50": 0.5, "p90": 0.9})


def station_monthly_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean temperature of every station and its departure from the long-term normal."""
    return monthly_anomalies(readings_of(weather_lines(spark, base_dir)))


# ---------------------------------------------------------------- jobs

def run_weather_decode(spark: SparkSession, source: str, out: str, mode: str = KEEP) -> None:
    """Readings as Parquet under ``out/readings``, short lines as text under ``out/rejects``."""
    readings, rejects = decode_weather(load_lines(spark, source))
    readings.write.mode(mode).parquet(f"{out}/readings")
    write_text(rejects, f"{out}/rejects", F.col("line"), mode=mode)


def run_yearly_mean(spark: SparkSession, source: str, out: str, descending: bool = False,
                    mode: str = KEEP) -> None:
    """year TAB mean lines; with ``descending`` the latest year comes first."""
    means = yearly_means(readings_of(load_lines(spark, source)))
    if descending:
        means = means.orderBy(F.col("year").desc())
    write_delimited(means, out, single_file=descending, mode=mode)


def run_yearly_mean_by_era(spark: SparkSession, source: str, out: str,
                           boundary: int = ERA_BOUNDARY, mode: str = KEEP) -> None:
    """One output folder per era (``era=before_1930``, ``era=from_1930``), latest year first."""
    means = with_era(yearly_means(readings_of(load_lines(spark, source))), boundary)
    write_range_routed(means, "era", out, F.col("year").desc(), mode=mode)


def run_station_temperature_listing(spark: SparkSession, source: str, out: str,
                                    basename: str = "StationTempRecord", mode: str = KEEP) -> str:
    """Every reading as station TAB temperature TAB year, in one named file."""
    listing = readings_of(load_lines(spark, source)).select("station_id", "temperature", "year")
    return write_single_named(spark, listing, out, basename, listing_order(), mode=mode)


def run_distinct_valid_readings(spark: SparkSession, source: str, out: str, mode: str = KEEP) -> None:
    """Write the distinct valid readings as Avro records in schema order."""
    write_distinct_valid_readings(spark, readings_of(load_lines(spark, source)), out, mode)


def run_yearly_max_temperature(spark: SparkSession, source: str, out: str, mode: str = KEEP) -> None:
    """Write the yearly maxima as Avro records, latest year first."""
    write_yearly_maxima(spark, readings_of(load_lines(spark, source)), out, mode)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

WEATHER_READINGS_SQL = r"""
WITH sliced AS (
  SELECT substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station_id,
         substr(line, 16, 12) AS stamp, substr(line, 16, 4) AS year_text,
         substr(line, 88, 5) AS temp_text, substr(line, 93, 1) AS quality
  FROM weather_lines WHERE length(line) >= 93),
typed AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(stamp, '[0-9]{12}') THEN try_strptime(stamp, '%Y%m%d%H%M') END
           AS observed_at,
         CASE WHEN regexp_full_match(year_text, '[0-9]{4}') THEN CAST(year_text AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(temp_text, '[+-][0-9]{4}') THEN CAST(temp_text AS INTEGER) END
           AS temperature,
         quality
  FROM sliced)
SELECT station_id, observed_at, year, temperature, quality,
       temperature IS NULL AS malformed,
       coalesce(temperature = 9999, false) AS missing,
       coalesce(temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9'), false) AS valid
FROM typed"""
WEATHER_DECODE_SQL = WEATHER_READINGS_SQL
_YEARLY_SUMS_SQL = f"""
SELECT year, count(*) AS n_readings, CAST(sum(temperature) AS BIGINT) AS sum_temperature
FROM ({WEATHER_READINGS_SQL}) WHERE year IS NOT NULL AND temperature IS NOT NULL GROUP BY year"""
YEARLY_MEAN_TEMPERATURE_SQL = f"""
SELECT year, CAST(sum_temperature AS DOUBLE) / n_readings AS mean_temperature FROM ({_YEARLY_SUMS_SQL})"""
YEARLY_MEAN_TEMPERATURE_TRUNCATED_SQL = f"""
SELECT year, CAST(sign(sum_temperature) * (abs(sum_temperature) // n_readings) AS INTEGER)
         AS mean_temperature
FROM ({_YEARLY_SUMS_SQL})"""
YEARLY_MEAN_BY_ERA_SQL = f"""
SELECT year, mean_temperature,
       CASE WHEN year < 1930 THEN 'before_1930' ELSE 'from_1930' END AS era
FROM ({YEARLY_MEAN_TEMPERATURE_SQL})"""
STREAM_YEARLY_MEAN_SQL = f"""
SELECT year, n_readings, sum_temperature, CAST(sum_temperature AS DOUBLE) / n_readings AS mean_temperature
FROM ({_YEARLY_SUMS_SQL})"""
STATION_TEMPERATURE_LISTING_SQL = f"SELECT station_id, temperature, year FROM ({WEATHER_READINGS_SQL})"
DISTINCT_VALID_READINGS_SQL = f"""
SELECT DISTINCT station_id, temperature, year FROM ({WEATHER_READINGS_SQL}) WHERE valid"""
YEARLY_MAX_TEMPERATURE_SQL = f"""
WITH v AS (SELECT * FROM ({WEATHER_READINGS_SQL}) WHERE valid AND year IS NOT NULL),
     m AS (SELECT year, max(temperature) AS max_temperature FROM v GROUP BY year)
SELECT m.year, m.max_temperature, min(v.station_id) AS station_id
FROM m JOIN v ON v.year = m.year AND v.temperature = m.max_temperature
GROUP BY m.year, m.max_temperature"""
WEATHER_QUALITY_REPORT_SQL = f"""
SELECT year, count(*) AS n_readings,
       count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE missing) AS n_missing,
       count(*) FILTER (WHERE malformed) AS n_malformed,
       count(*) FILTER (WHERE NOT malformed AND NOT missing AND NOT valid) AS n_bad_quality
FROM ({WEATHER_READINGS_SQL}) WHERE year IS NOT NULL GROUP BY year"""
STATION_YEARLY_SUMMARY_SQL = f"""
SELECT station_id, year, count(*) AS n_readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       CAST(sum(temperature) AS DOUBLE) / count(*) AS mean_temperature
FROM ({WEATHER_READINGS_SQL}) WHERE valid AND year IS NOT NULL GROUP BY station_id, year"""
STATION_COVERAGE_SQL = f"""
SELECT station_id, year, count(DISTINCT CAST(observed_at AS DATE)) AS n_days,
       min(CAST(observed_at AS DATE)) AS first_day, max(CAST(observed_at AS DATE)) AS last_day
FROM ({WEATHER_READINGS_SQL}) WHERE valid AND year IS NOT NULL AND observed_at IS NOT NULL
GROUP BY station_id, year"""
STATION_MONTHLY_ANOMALIES_SQL = f"""
WITH m AS (SELECT station_id, CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
                  count(*) AS n, sum(temperature) AS total
           FROM ({WEATHER_DECODE_SQL}) WHERE valid AND observed_at IS NOT NULL GROUP BY ALL),
     k AS (SELECT *, sum(total) OVER w / sum(n) OVER w AS normal FROM m WINDOW w AS (PARTITION BY station_id, month))
SELECT station_id, year, month, n, total / n, normal, total / n - normal FROM k"""
