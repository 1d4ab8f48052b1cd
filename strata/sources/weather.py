"""Fixed-width weather observation lines decoded into typed readings.

Layout (zero-based, half-open character slices):

  station    [4,10) and [10,15), joined with '-'
  observed   [15,27) as yyyyMMddHHmm; year [15,19)
  temperature [87,92): a sign and four digits, tenths of a degree; +9999 = missing
  quality    [92,93): valid codes 0, 1, 4, 5, 9
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from strata.functions.fields import digits_int, fixed_field, join_fields, signed_int, wall_clock

MIN_LINE_LENGTH = 93
MISSING_TEMPERATURE = 9999
VALID_QUALITY_CODES = ["0", "1", "4", "5", "9"]

READING_COLUMNS = ["station_id", "observed_at", "year", "temperature", "quality",
                   "malformed", "missing", "valid"]


def _observed_at(line: Column) -> Column:
    stamp = fixed_field(line, 15, 27)

    def part(start: int, end: int) -> Column:
        return F.substring(stamp, start + 1, end - start).cast("int")

    return F.when(stamp.rlike("^[0-9]{12}$"),
                  wall_clock(part(0, 4), part(4, 6), part(6, 8), part(8, 10),
                             part(10, 12), F.lit(0)))


def decode_weather(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Decode lines into readings; lines too short to hold a reading are rejected.

    Returns ``(readings, rejects)``. Readings carry the eight columns of
    ``READING_COLUMNS``; malformed temperatures are null and flagged rather than
    guessed, and ``valid`` marks present, non-missing, good-quality readings.
    Rejects hold the raw ``line``. Both are single-pass projections, so the
    decode fuses into the scan's generated code.
    """
    line = F.col(line_col)
    long_enough = F.length(line) >= MIN_LINE_LENGTH
    temperature = signed_int(fixed_field(line, 87, 92), 4)
    quality = fixed_field(line, 92, 93)
    readings = (
        lines.where(long_enough)
        .select(
            join_fields("-", fixed_field(line, 4, 10), fixed_field(line, 10, 15)).alias("station_id"),
            _observed_at(line).alias("observed_at"),
            digits_int(fixed_field(line, 15, 19), 4).alias("year"),
            temperature.alias("temperature"),
            quality.alias("quality"),
        )
        .withColumn("malformed", F.col("temperature").isNull())
        .withColumn("missing", F.coalesce(F.col("temperature") == MISSING_TEMPERATURE, F.lit(False)))
        .withColumn("valid", ~F.col("malformed") & ~F.col("missing")
                    & F.col("quality").isin(VALID_QUALITY_CODES))
    )
    rejects = lines.where(~long_enough | line.isNull()).select(line.alias("line"))
    return readings, rejects


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with a present, non-missing temperature and a good quality code."""
    return readings.where("valid")
