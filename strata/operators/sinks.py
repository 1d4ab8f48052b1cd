"""Writers: delimited text, tuples, shards, routed buckets, named files, Avro.

All writes are distributed. A writer refuses to touch an existing output
unless the caller passes ``mode=REPLACE``, which makes a rerun replace the
earlier output. Single-file outputs are opt-in: they sort in parallel and only
the final write runs in one task.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.sources.files import AVRO_FORMAT

# Write modes: fail if the output exists (the default), or replace it on request.
KEEP = "errorifexists"
REPLACE = "overwrite"


def delimited_line(df: DataFrame, sep: str = "\t") -> Column:
    """The row's fields as text joined by ``sep``, written as-is (no quoting)."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])


def write_delimited(df: DataFrame, out: str, sep: str = "\t", single_file: bool = False,
                    mode: str = KEEP) -> None:
    """Headerless delimited lines, one part file per partition, fields unquoted."""
    write_text(df, out, delimited_line(df, sep), single_file, mode)


def write_with_header(df: DataFrame, out: str, sep: str = "\t", single_file: bool = True,
                      mode: str = KEEP) -> None:
    """Delimited text with one header line of column names and Unix line ends.

    Fields holding the separator, a quote or a line break are quoted (quotes
    doubled), so any text survives a round trip through :func:`read_with_header`.
    """
    frame = df.coalesce(1) if single_file else df
    (frame.write.mode(mode).option("sep", sep).option("header", True)
     .option("lineSep", "\n").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out))


def read_with_header(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """Read files written by :func:`write_with_header`."""
    return (spark.read.schema(schema).option("sep", sep).option("header", True)
            .option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def format_tuple(*cols: Column | str) -> Column:
    """``(a,b)`` text for a row, as a tuple prints."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def write_text(df: DataFrame, out: str, text: Column, single_file: bool = False, mode: str = KEEP) -> None:
    """One line of ``text`` per row; optionally a single file."""
    frame = df.select(text.alias("value"))
    if single_file:
        frame = frame.coalesce(1)
    frame.write.mode(mode).text(out)


def write_tuples(df: DataFrame, out: str, single_file: bool = False, mode: str = KEEP) -> None:
    """``(a,b)`` lines, or bare values for a one-column frame."""
    text = format_tuple(*df.columns) if len(df.columns) > 1 else F.col(df.columns[0]).cast("string")
    write_text(df, out, text, single_file, mode)


def write_hash_sharded(df: DataFrame, keys: list[str], out: str, shards: int = 2,
                       sep: str = "\t", mode: str = KEEP) -> None:
    """``shards`` key-disjoint files, each sorted by the keys.

    An explicit partition count is never coalesced by adaptive execution, so
    exactly one file per non-empty shard is written.
    """
    frame = df.repartition(shards, *keys).sortWithinPartitions(*keys)
    frame.select(delimited_line(df, sep).alias("value")).write.mode(mode).text(out)


def split_last(value: Column, sep: str = "\t") -> tuple[Column, Column]:
    """Split a written ``key<sep>value`` line at its last separator."""
    pattern = f"(?s)^(.*){sep}([^{sep}]*)$"
    return F.regexp_extract(value, pattern, 1), F.regexp_extract(value, pattern, 2)


def shard_of_file(path_col: Column) -> Column:
    """Shard number of a part file, read from its ``part-NNNNN`` name."""
    return F.regexp_extract(path_col, r"part-([0-9]+)", 1).cast("int")


def write_range_routed(df: DataFrame, bucket: str, out: str, *order: Column,
                       sep: str = "\t", mode: str = KEEP) -> None:
    """One output folder per bucket value, rows ordered by ``order`` inside.

    The bucket is a column, so the boundary is exact (a sampled range
    partitioner could not promise that).
    """
    rest = df.drop(bucket)
    (df.repartition(bucket).sortWithinPartitions(bucket, *order)
     .select(bucket, delimited_line(rest, sep).alias("value"))
     .write.mode(mode).partitionBy(bucket).text(out))


def write_single_named(spark: SparkSession, df: DataFrame, out: str, basename: str,
                       order: list[Column] | None = None, sep: str = "\t", mode: str = KEEP) -> str:
    """Write ``df`` as one delimited file called ``basename`` inside ``out``.

    One file is one writing task, which also sorts, spilling to disk as needed:
    merging ranges sorted elsewhere could put them out of order. The part file
    this call just committed is renamed; nothing else is touched.
    """
    frame = df.repartition(1).sortWithinPartitions(*order) if order else df.coalesce(1)
    frame.select(delimited_line(df, sep).alias("value")).write.mode(mode).text(out)
    return rename_part_file(spark, out, basename)


def rename_part_file(spark: SparkSession, out: str, basename: str) -> str:
    """Give the single committed part file in ``out`` a chosen name."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(out)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(folder, basename)
    if len(parts) == 1:
        fs.rename(parts[0], target)
    return target.toString()


def avro_record_schema(name: str, fields: list[tuple[str, str, str]]) -> str:
    """Avro record schema JSON from ``(field, avro_type, order)`` triples."""
    return json.dumps({"type": "record", "name": name, "fields": [
        {"name": f, "type": t, "order": o} for f, t, o in fields]})


def write_avro_records(df: DataFrame, out: str, schema_json: str | None = None,
                       single_file: bool = False, mode: str = KEEP) -> None:
    """Avro container files, optionally under a user record schema."""
    frame = df.coalesce(1) if single_file else df
    writer = frame.write.mode(mode).format(AVRO_FORMAT)
    if schema_json:
        writer = writer.option("avroSchema", schema_json)
    writer.save(out)


def write_avro_pairs(df: DataFrame, out: str, key: list[str], value: list[str],
                     schema_json: str | None = None, mode: str = KEEP) -> None:
    """Avro ``{key, value}`` records; each side is a scalar (one column) or a record."""
    def side(cols: list[str]) -> Column:
        return F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)
    write_avro_records(df.select(side(key).alias("key"), side(value).alias("value")), out, schema_json,
                       mode=mode)


def order_by_avro_schema(df: DataFrame, schema_json: str) -> DataFrame:
    """Sort by the record fields in declaration order, honouring each ``order``.

    Fields marked ``ignore`` do not take part in the ordering.
    """
    order = []
    for field in json.loads(schema_json)["fields"]:
        direction = field.get("order", "ascending")
        if direction == "ignore":
            continue
        order.append(F.col(field["name"]).desc() if direction == "descending"
                     else F.col(field["name"]).asc())
    return df.orderBy(*order)
