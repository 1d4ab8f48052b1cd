"""Job-posting messages: decoding, top-k reports, term frequencies, CSV/JSON export.

Every message of the posting topic is one JSON object of seven text fields.
Postings are keyed by their source position (topic, partition, offset), so
re-reading a message reproduces the same row and id. Reports count rows as
they are: identical postings and re-sent messages each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from strata.functions.ids import source_row_id
from strata.functions.json import encode_json
from strata.functions.text import word_terms
from strata.operators.relational import top_k
from strata.operators.sinks import KEEP
from strata.session import fresh_path, read_table, spread
from strata.sources.files import read_quoted_csv


POSTING_FIELDS = ["company", "title", "category", "location", "responsibility", "minimum", "prefer"]
POSTING_FIELDS_DDL = ", ".join(f"{f} string" for f in POSTING_FIELDS)
POSITION = ["topic", "partition", "offset"]
POSTING_COLUMNS = ["posting_id", *POSITION, *POSTING_FIELDS]


def decode_postings(messages: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Messages to posting rows; returns ``(postings, rejects)``.

    A value that parses as a JSON object gives one row with the seven fields
    as written (null when missing); anything else goes to ``rejects`` with its
    source position. Nothing is deduplicated. Message columns named in ``carry``
    are passed on with the postings.
    """
    parsed = F.try_parse_json(F.col("value"))
    is_object = parsed.isNotNull() & F.col("value").rlike(r"^[ \t\n\r]*\{")
    tagged = messages.select(*POSITION, *carry, "value", F.when(is_object, parsed).alias("_v"))
    postings = tagged.where(F.col("_v").isNotNull()).select(
        source_row_id(*POSITION).alias("posting_id"), *POSITION, *carry,
        *[F.try_variant_get("_v", f"$.{f}", "string").alias(f) for f in POSTING_FIELDS])
    rejects = tagged.where(F.col("_v").isNull()).select(*POSITION, "value")
    return postings, rejects


def postings_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postings table as the streaming append leaves it (same rows and ids)."""
    return decode_postings(spread(read_table(spark, base_dir, "posting_messages")))[0]


def top_values(postings: DataFrame, col: str, k: int, count_nulls: bool) -> DataFrame:
    """The ``k`` most frequent values of ``col``; ties by value, a null group last."""
    rows = postings if count_nulls else postings.where(F.col(col).isNotNull())
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, F.col("n").desc(), F.col(col).asc_nulls_last())


def top_titles_with_share(postings: DataFrame, category: str, k: int = 10) -> DataFrame:
    """Top titles of a category and each one's share of the returned ``k`` rows."""
    top = top_values(postings.where(F.col("category") == category), "title", k, count_nulls=True)
    share = F.col("n") / F.sum("n").over(Window.partitionBy())  # over at most k rows
    return top.withColumn("share", share.cast("double")).orderBy(
        F.col("n").desc(), F.col("title").asc_nulls_last())


def company_profile(postings: DataFrame) -> DataFrame:
    """Per company: postings and distinct titles, categories and locations."""
    return postings.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count_distinct("title").alias("n_titles"),
        F.count_distinct("category").alias("n_categories"),
        F.count_distinct("location").alias("n_locations"))


def qualification_term_counts(postings: DataFrame) -> DataFrame:
    """Lower-cased letter/digit terms of the minimum and preferred qualification texts.

    Both texts are taken apart in one pass over the postings.
    """
    def terms(col: str, minimum: int, prefer: int) -> Column:
        return F.transform(word_terms(F.coalesce(F.col(col), F.lit(""))), lambda t: F.struct(
            t.alias("term"), F.lit(minimum).alias("in_minimum"), F.lit(prefer).alias("in_prefer")))

    both = postings.select(F.inline(F.concat(terms("minimum", 1, 0), terms("prefer", 0, 1))))
    return both.groupBy("term").agg(
        F.sum("in_minimum").cast("bigint").alias("n_minimum"),
        F.sum("in_prefer").cast("bigint").alias("n_prefer"))


def posting_messages_out(postings: DataFrame) -> DataFrame:
    """Postings as keyless JSON messages in source order, nulls kept as JSON null."""
    return (postings.orderBy("partition", "offset")
            .select(F.col("offset").alias("source_offset"), encode_json(*POSTING_FIELDS).alias("value")))


def publish(postings: DataFrame, out: str, kafka_servers: str | None = None,
            topic: str | None = None, mode: str = "errorifexists") -> None:
    """Write posting messages to a Kafka topic, or to a folder standing in for one."""
    messages = posting_messages_out(postings)
    if kafka_servers:
        (messages.select(F.col("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
    else:
        messages.select(F.lit(None).cast("string").alias("key"), "value", "source_offset") \
            .write.mode(mode).parquet(out)


def csv_to_json(spark: SparkSession, csv_path: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Quoted multi-line CSV with one header line to JSON Lines; returns the JSON rows.

    Null fields are written as JSON null rather than dropped.
    """
    rows = read_quoted_csv(spark, csv_path, POSTING_FIELDS_DDL, header=True, multiline=True)
    rows.write.mode(mode).option("ignoreNullFields", False).json(out)
    return spark.read.schema(POSTING_FIELDS_DDL).json(out)


def catalogue_of(postings: DataFrame) -> DataFrame:
    """Distinct postings with the number of messages that carried each, and its first and last sighting.

    Header messages, whose fields hold the column titles, are left out. Postings are
    grouped by a digest of their seven texts, which also tells null from empty text;
    each task sends the texts of a posting on once, however often it is repeated.
    """
    titles = {"company": "Company", "title": "Title", "category": "Category", "location": "Location"}
    header = F.lit(True)
    for field, title in titles.items():
        header = header & F.col(field).eqNullSafe(F.lit(title))
    texts = F.struct(*POSTING_FIELDS)
    return postings.where(~header).groupBy(F.sha2(F.to_json(texts), 256).alias("_digest")).agg(
        F.any_value(texts).alias("_p"), F.count(F.lit(1)).alias("n_messages"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")).select(
        *[F.col(f"_p.{f}").alias(f) for f in POSTING_FIELDS], "n_messages", "first_seen", "last_seen")


# ---------------------------------------------------------------- queries

def top_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen most frequent job titles."""
    return top_values(postings_table(spark, base_dir), "title", 15, count_nulls=False)


def top_titles_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent Software Engineering titles with their share of the ten."""
    return top_titles_with_share(postings_table(spark, base_dir), "Software Engineering", 10)


def top_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen locations with the most postings (a null location is its own group)."""
    return top_values(postings_table(spark, base_dir), "location", 15, count_nulls=True)


def postings_per_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: postings and distinct titles, categories and locations."""
    return company_profile(postings_table(spark, base_dir))


def qualification_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts over the minimum and preferred qualification texts."""
    return qualification_term_counts(postings_table(spark, base_dir))


def publish_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every posting to a folder topic and return the messages read back."""
    out = fresh_path(spark, "posting_topic")
    publish(postings_table(spark, base_dir), out)
    return read_messages_folder(spark, out)


def read_messages_folder(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by :func:`publish` to a folder, as (source_offset, value)."""
    return spark.read.parquet(path).select("source_offset", "value")


def posting_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct postings of the topic with first and last sighting; undecodable messages are written to a rejects folder."""
    return run_posting_catalogue(spark, base_dir, fresh_path(spark, "posting_catalogue"))


def run_posting_catalogue(spark: SparkSession, base_dir: str, out: str, mode: str = KEEP) -> DataFrame:
    """Write the catalogue under ``out/catalogue`` and undecodable messages under ``out/rejects``; return the catalogue."""
    decoded, rejects = decode_postings(spread(read_table(spark, base_dir, "posting_messages")), carry=("timestamp",))
    rejects.write.mode(mode).parquet(f"{out}/rejects")
    catalogue_of(decoded).write.mode(mode).parquet(f"{out}/catalogue")
    return spark.read.parquet(f"{out}/catalogue")


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

POSTINGS_TABLE_SQL = """
SELECT substr(sha256(concat_ws(chr(1), topic, CAST("partition" AS VARCHAR), CAST("offset" AS VARCHAR))), 1, 32)
         AS posting_id,
       topic, "partition", "offset",
       json_extract_string(value, '$.company') AS company, json_extract_string(value, '$.title') AS title,
       json_extract_string(value, '$.category') AS category, json_extract_string(value, '$.location') AS location,
       json_extract_string(value, '$.responsibility') AS responsibility,
       json_extract_string(value, '$.minimum') AS minimum, json_extract_string(value, '$.prefer') AS prefer
FROM posting_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'"""
POSTING_STREAM_APPEND_SQL = POSTINGS_TABLE_SQL
TOP_TITLES_SQL = f"""
SELECT title, count(*) AS n FROM ({POSTINGS_TABLE_SQL}) WHERE title IS NOT NULL
GROUP BY title ORDER BY n DESC, title LIMIT 15"""
TOP_TITLES_IN_CATEGORY_SQL = f"""
WITH t AS (SELECT title, count(*) AS n FROM ({POSTINGS_TABLE_SQL}) WHERE category = 'Software Engineering'
           GROUP BY title ORDER BY n DESC, title NULLS LAST LIMIT 10)
SELECT title, n, CAST(n AS DOUBLE) / sum(n) OVER () AS share FROM t"""
TOP_LOCATIONS_SQL = f"""
SELECT location, count(*) AS n FROM ({POSTINGS_TABLE_SQL})
GROUP BY location ORDER BY n DESC, location NULLS LAST LIMIT 15"""
POSTINGS_PER_COMPANY_SQL = f"""
SELECT company, count(*) AS n_postings, count(DISTINCT title) AS n_titles,
       count(DISTINCT category) AS n_categories, count(DISTINCT location) AS n_locations
FROM ({POSTINGS_TABLE_SQL}) GROUP BY company"""
QUALIFICATION_TERMS_SQL = rf"""
WITH t AS (
  SELECT unnest(regexp_extract_all(lower(minimum), '[\p{{L}}\p{{Nd}}]+')) AS term, 1 AS m, 0 AS p
  FROM ({POSTINGS_TABLE_SQL}) WHERE minimum IS NOT NULL
  UNION ALL
  SELECT unnest(regexp_extract_all(lower(prefer), '[\p{{L}}\p{{Nd}}]+')), 0, 1
  FROM ({POSTINGS_TABLE_SQL}) WHERE prefer IS NOT NULL)
SELECT term, CAST(sum(m) AS BIGINT) AS n_minimum, CAST(sum(p) AS BIGINT) AS n_prefer FROM t GROUP BY term"""
POSTING_STREAM_CATEGORY_COUNTS_SQL = f"SELECT category, count(*) AS n FROM ({POSTINGS_TABLE_SQL}) GROUP BY category"
POSTINGS_CSV_TO_JSON_SQL = f"""
SELECT company, title, category, location, responsibility, minimum, prefer FROM ({POSTINGS_TABLE_SQL})"""
POSTING_CATALOGUE_SQL = f"""
SELECT company, title, category, location, responsibility, minimum, prefer, count(*) AS n_messages,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM ({POSTINGS_TABLE_SQL.replace("AS prefer", 'AS prefer, "timestamp"')})
WHERE (company, title, category, location) IS DISTINCT FROM ('Company', 'Title', 'Category', 'Location')
GROUP BY company, title, category, location, responsibility, minimum, prefer"""
