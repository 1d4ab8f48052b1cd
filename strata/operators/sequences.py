"""Ordered histories: sessions split at pauses, and runs of equal values.

Both work on a key's rows in the order of time, however many there are. The
history is first cut into stretches of time, which are worked out side by side,
and then only one row or a few per stretch are put in order for the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def split_at_pauses(events: DataFrame, keys: list[str], at: str, pause: int, alias: str = "session_start") -> DataFrame:
    """Add the time at which each event's session began.

    An event ``pause`` seconds or more after the same key's previous one begins a
    session. Events without a time belong to no session and are left out.
    """
    time, length = F.col(at), F.make_dt_interval(secs=F.lit(pause))
    hour = F.unix_date(F.to_date(time)) * 24 + F.hour(time)
    inside = Window.partitionBy(*keys, "_hour").orderBy(at)
    along = Window.partitionBy("_key").orderBy("_hour")
    rows = (events.where(time.isNotNull()).withColumn("_hour", hour)
            .withColumn("_opened", F.when(time >= F.lag(at).over(inside) + length, time))
            .withColumn("_newest", F.max("_opened").over(inside)))
    hours = rows.groupBy(F.struct(*keys).alias("_key"), "_hour").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.max("_opened").alias("_opened"))
    previous = F.lag("_last").over(along)
    begun = F.when(previous.isNull() | (F.col("_first") >= previous + length), F.col("_first"))
    hours = hours.withColumn("_begun", begun).withColumn("_latest", F.greatest("_begun", "_opened"))
    earlier = F.max("_latest").over(along.rowsBetween(Window.unboundedPreceding, -1))
    carried = hours.select("_key", "_hour", F.coalesce("_begun", earlier).alias("_carried"))
    # A struct of keys also matches where a key is null.
    return (rows.withColumn("_key", F.struct(*keys)).join(carried, ["_key", "_hour"])
            .select(*events.columns, F.coalesce("_newest", "_carried").alias(alias)))


def _joined_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring runs of equal values as one, numbered from 1."""
    along = Window.partitionBy(*keys).orderBy("_order")
    changed = ~F.col("_values").eqNullSafe(F.lag("_values").over(along))
    numbered = rows.withColumn("_changed", changed.cast("bigint")).withColumn("_run", F.sum("_changed").over(along))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("_order").alias("_order"), F.min("_values").alias("_values"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))


def value_runs(rows: DataFrame, keys: list[str], order: list[str], values: list[str], at: str, stretch: Column) -> DataFrame:
    """The longest runs of successive rows of a key that agree in ``values`` (nulls are equal).

    Rows follow each other by ``order``, which begins with the time ``at``;
    ``stretch`` must not fall along it. Gives the keys, ``run`` from 1, the values,
    ``first_seen`` and ``last_seen``, and ``is_current`` for a key's last run.
    """
    single = rows.select(*keys, F.struct(*order).alias("_order"), F.struct(*values).alias("_values"),
                         F.col(at).alias("_first"), F.col(at).alias("_last"), stretch.alias("_stretch"))
    runs = _joined_runs(_joined_runs(single, [*keys, "_stretch"]).drop("_run"), keys)
    last = F.lead("_run").over(Window.partitionBy(*keys).orderBy("_run")).isNull()
    return runs.select(*keys, F.col("_run").alias("run"), *[F.col(f"_values.{v}").alias(v) for v in values],
                       F.col("_first").alias("first_seen"), F.col("_last").alias("last_seen"), last.alias("is_current"))


def _microseconds(time: Column) -> Column:
    """A wall-clock time as one whole number, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(time)).cast("bigint") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def busiest_spans(events: DataFrame, keys: list[str], at: str, span: int) -> DataFrame:
    """Per key ``n_events``, and ``peak``, the most events within ``span`` seconds, with ``peak_start``, the first time it began.

    A span begins at an event and ends just before ``span`` seconds later. Events
    without a time count nowhere. Histories are cut into stretches of 60 spans that
    also hold the span after them, so a busy key's events spread over many tasks.
    """
    length = span * 1_000_000
    micros = _microseconds(F.col(at))
    own = F.floor(F.col("_at") / (60 * length))
    reaches_back = F.pmod(F.col("_at"), F.lit(60 * length)) < length
    times = events.where(F.col(at).isNotNull()).groupBy(*keys, at).agg(F.count(F.lit(1)).alias("_n")).withColumn("_at", micros)
    stretches = times.withColumn("_stretch", F.explode(F.when(reaches_back, F.array(own, own - 1)).otherwise(F.array(own))))
    # Only what can't be worked out again goes along to the stretches.
    rows = stretches.drop("_at").repartition(*keys, "_stretch").withColumn("_at", micros)
    ahead = Window.partitionBy(*keys, "_stretch").orderBy("_at").rangeBetween(0, length - 1)
    loads = rows.withColumn("_load", F.sum("_n").over(ahead)).where(F.col("_stretch") == own)
    return loads.groupBy(*keys).agg(
        F.sum("_n").alias("n_events"), F.min(F.struct((-F.col("_load")).alias("_less"), at)).alias("_peak")).select(
        *keys, "n_events", (-F.col("_peak._less")).alias("peak"), F.col(f"_peak.{at}").alias("peak_start"))
