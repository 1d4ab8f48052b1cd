"""URL filtering by stated rules and by mined token combinations.

Stated rules name a host and a path prefix. The urls they settle serve as
labels: frequent-pattern growth finds the token combinations that almost always
go with a block, and those settle the remaining urls.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import saved
from strata.session import read_table

#: (verdict, host, path prefix); the longest fitting rule wins.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.95
#: Tokens in a mined combination: a single token says too little.
COMBINATION = (2, 3)
BLOCKED = "verdict=block"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null if none does."""
    best = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in best]
    return F.coalesce(*[F.when(fit, F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
                        for fit, (v, h, p) in zip(fits, best)])


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct host labels and path words, each marked with where it stands. Numbers are left out."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, parts), lambda x: ~x.rlike(r":\d*$")))


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that go with a block: ``antecedent``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` and ``verdict``. An empty table gives no rules.
    """
    baskets = labelled.select(F.when(F.col("verdict") == "block", F.array_append("tokens", F.lit(BLOCKED)))
                              .otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return model.associationRules.where(
        (F.element_at("consequent", 1) == BLOCKED) & F.size("antecedent").between(*COMBINATION)
    ).select("antecedent", "confidence", "support")


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values whose ``tokens`` hold a whole rule.

    Each rule is filed under its least common token, so a url meets only the
    rules that one of its own tokens leads to.
    """
    common = rules.select(F.explode("antecedent").alias("token")).groupBy("token").count()
    filed = (rules.withColumn("rule_id", F.monotonically_increasing_id())
             .select("rule_id", "antecedent", F.explode("antecedent").alias("token")).join(common, "token")
             .groupBy("rule_id").agg(F.min_by("token", F.struct("count", "token")).alias("token"),
                                     F.first("antecedent").alias("antecedent")).drop("rule_id"))
    held = F.size(F.array_except("antecedent", "tokens")) == 0
    return (urls.withColumn("token", F.explode("tokens")).join(filed, "token").where(held)
            .select("url").distinct())


def judge(pages: DataFrame, key: str = "page_id", url: str = "url",
          rules: list[tuple[str, str, str]] | None = None, min_support: float = MIN_SUPPORT,
          min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Host, path, fitting rule and verdict of every row.

    A null url, or one without ``://``, has an empty host and path, fits no
    rule and is allowed. Repeated rows are each judged.
    """
    parsed = pages.select(F.col(key), F.col(url).alias("url"),
                          host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = saved(parsed.withColumn("stated", stated_rule(F.col("host"), F.col("path"), rules or SITE_RULES))
                   .withColumn("tokens", tokens_of(F.col("host"), F.col("path"))), "urls")
    labelled = judged.where(F.col("stated").isNotNull()).select("tokens", F.col("stated.verdict").alias("verdict"))
    mined = saved(mine(labelled, min_support, min_confidence), "url-rules")
    open_urls = judged.where(F.col("stated").isNull() & F.col("url").isNotNull()).select("url", "tokens").distinct()
    blocked = matched(open_urls, mined).withColumn("mined__", F.lit("block"))
    return judged.join(blocked, "url", "left").select(
        key, "host", "path", F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", "mined__", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow-or-block verdict of every crawled page's url."""
    return judge(read_table(spark, base_dir, "pages"))
