"""A key holding a third of all rows: results stay exact and plans combine before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.keyed import resolve_cells
from strata.operators.relational import group_argmax, top_k_per_group


def hot_rows(spark, n=60000):
    # Made-up rows: key "hot" holds a third of them, the rest spread over 1000 keys.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 1000).cast("string"))).alias("key"),
        (F.col("id") * 7919 % 100003).alias("value"),
        F.format_string("p%06d", F.col("id")).alias("payload"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_argmax_and_cells(spark):
    rows = hot_rows(spark).repartition(8)
    best = group_argmax(rows, ["key"], "value", "payload")
    assert "partial_min" in plan_of(best)
    got = {r.key: (r.value, r.payload) for r in best.collect()}
    hot = [(r.value, r.payload) for r in rows.where("key = 'hot'").collect()]
    top = max(v for v, _ in hot)
    assert got["hot"] == (top, min(p for v, p in hot if v == top))

    cells = rows.select(F.col("key").alias("row_key"), F.lit("f").alias("family"), F.lit("q").alias("qualifier"),
                        F.col("payload").alias("value"), F.col("value").alias("version"))
    resolved = resolve_cells(cells)
    assert "partial_max" in plan_of(resolved)
    assert {r.row_key: r.value for r in resolved.collect()}["hot"] == got["hot"][1]


def test_hot_key_grouped_leaders_limit_before_shuffle(spark):
    rows = hot_rows(spark).repartition(8)
    leaders = top_k_per_group(rows, ["key"], 2, F.col("value").desc(), F.col("payload"))
    plan = plan_of(leaders)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    hot = sorted(((r.value, r.payload) for r in rows.where("key = 'hot'").collect()), key=lambda x: (-x[0], x[1]))[:2]
    assert [(r.value, r.payload) for r in leaders.where("key = 'hot'").orderBy("rank").collect()] == hot
