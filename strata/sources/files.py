"""Line, delimited, quoted-CSV and Avro readers, plus CSV-backed SQL tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The Avro source ships inside Spark SQL; its class name works whether or not
# the short name "avro" is registered in a given deployment.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder, as column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = "\t") -> DataFrame:
    """Typed delimited scan without quoting; a bad value becomes null."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("quote", "\u0000").option("mode", "PERMISSIVE")
            .csv(path))


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType | str,
                    header: bool = False, multiline: bool = False,
                    sep: str = ",") -> DataFrame:
    """CSV with quoted fields (commas, quotes and, opt-in, line breaks inside).

    ``multiline`` must stay off for very large single files: a file with quoted
    line breaks cannot be split between tasks.
    """
    return (spark.read.schema(schema)
            .option("header", header).option("multiLine", multiline)
            .option("sep", sep).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro container files."""
    return spark.read.format(AVRO_FORMAT).load(path)


def register_csv_table(spark: SparkSession, name: str, columns_ddl: str,
                       location: str, header: bool = True) -> None:
    """Register a folder of CSV files as a named SQL table (a session view) with declared columns.

    One header line per file is skipped when ``header`` is set. The name is a
    temporary view, so registering never drops or alters a catalog table.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} ({columns_ddl}) USING csv "
        f"OPTIONS (path '{location}', header '{str(header).lower()}', quote '\"', escape '\"', "
        f"multiLine 'true', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
        f"mode 'PERMISSIVE')")


def load_lines(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """Lines from a Parquet table with a ``line`` column, or from text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(line_col)
    return read_lines(spark, path)
