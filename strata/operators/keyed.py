"""Keyed tables with column families, stored as versioned cells in Parquet.

A keyed table maps a row key to families of ``qualifier -> value`` cells.
It is stored one row per cell, ``(row_key, family, qualifier, value,
version)``, so every mutation is a bulk, order-independent merge: a cell keeps
its write with the greatest version, and equal versions are broken by the
greater value. Each mutation writes a new snapshot folder and readers take the
newest one, so a failed or repeated mutation never corrupts what was there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"
CELL_KEY = ["row_key", "family", "qualifier"]


@dataclass(frozen=True)
class KeyedTable:
    """Location and column families of a keyed table."""

    path: str
    families: tuple[str, ...]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _snapshots(spark: SparkSession, table: KeyedTable, committed: bool = False) -> list[str]:
    """Names of the table's snapshots in order; with ``committed`` only those whose write ended well."""
    folder, fs = _fs(spark, table.path)
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    names = sorted(n for n in names if n.startswith("snapshot-"))
    if committed:
        success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        names = [n for n in names if fs.exists(success(f"{table.path}/{n}/_SUCCESS"))]
    return names


def _next_snapshot(spark: SparkSession, table: KeyedTable) -> str:
    existing = _snapshots(spark, table)
    number = int(existing[-1].split("-")[1]) + 1 if existing else 0
    return f"{table.path}/snapshot-{number:06d}"


def resolve_cells(cells: DataFrame, families: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """One row per cell holding its winning write (greatest version, then value).

    ``max(struct(version, value))`` is an ordinary aggregate, so duplicates and
    a hot row key are combined before the shuffle.
    """
    if families:
        cells = cells.where(F.col("family").isin(list(families)))
    best = F.max(F.struct("version", "value")).alias("_w")
    return (cells.groupBy(*CELL_KEY).agg(best)
            .select(*CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.version").alias("version")))


def keyed_create(spark: SparkSession, path: str, families: list[str] | tuple[str, ...]) -> KeyedTable:
    """Create the table empty, replacing any table previously at ``path``.

    Earlier snapshots are kept on disk as history; the new, empty snapshot is
    simply the newest one.
    """
    table = KeyedTable(path, tuple(families))
    spark.createDataFrame([], CELL_SCHEMA).write.parquet(_next_snapshot(spark, table))
    return table


def read_cells(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The resolved cells of the newest snapshot that was written in full."""
    snapshots = _snapshots(spark, table, committed=True)
    if not snapshots:
        return spark.createDataFrame([], CELL_SCHEMA)
    return spark.read.schema(CELL_SCHEMA).parquet(f"{table.path}/{snapshots[-1]}")


def keyed_put(spark: SparkSession, table: KeyedTable, writes: DataFrame) -> None:
    """Apply cell writes ``(row_key, family, qualifier, value, version)``.

    The result is the same whatever the order of writes and however often a
    batch is applied, and a write to an unknown row key creates the row.
    """
    merged = resolve_cells(read_cells(spark, table).unionByName(writes.select(
        "row_key", "family", "qualifier", "value", F.col("version").cast("bigint"))), table.families)
    merged.write.parquet(_next_snapshot(spark, table))


def keyed_update(spark: SparkSession, table: KeyedTable, changes: DataFrame) -> None:
    """Change only the named cells; a change to an unknown row key creates the row.

    A change wins over the stored cell when its version is greater (equal
    versions go to the greater value), so applying a batch twice changes nothing.
    """
    keyed_put(spark, table, changes)


def cells_from_rows(rows: DataFrame, key: str, mapping: dict[str, tuple[str, str]],
                    version: Column) -> DataFrame:
    """Wide rows to cell writes: ``mapping`` is column -> (family, qualifier)."""
    stacks = [F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"),
                       F.col(c).cast("string").alias("value")) for c, (fam, q) in mapping.items()]
    return (rows.select(F.col(key).cast("string").alias("row_key"), version.cast("bigint").alias("version"),
                        F.explode(F.array(*stacks)).alias("_c"))
            .where(F.col("_c.value").isNotNull())
            .select("row_key", "_c.family", "_c.qualifier", "_c.value", "version"))


def keyed_rows(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """One row per row key with a ``map<string,string>`` column per family."""
    cells = read_cells(spark, table)
    family_maps = [
        F.map_from_entries(F.collect_list(
            F.when(F.col("family") == fam, F.struct("qualifier", "value")))).alias(fam)
        for fam in table.families]
    return cells.groupBy("row_key").agg(*family_maps)


def keyed_cells_wide(spark: SparkSession, table: KeyedTable,
                     columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Chosen ``family:qualifier`` cells as columns, one row per row key.

    Each column is a conditional ``max`` over the row's cells, so the pivot is
    a two-phase aggregate and reads no other cell.
    """
    cells = read_cells(spark, table)
    wanted = F.lit(False)
    for fam, q in columns.values():
        wanted = wanted | ((F.col("family") == fam) & (F.col("qualifier") == q))
    picks = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.col("value"))).alias(name)
             for name, (fam, q) in columns.items()]
    return cells.groupBy("row_key").agg(F.max(wanted).alias("_any"), *picks)


def keyed_scan(spark: SparkSession, table: KeyedTable, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Rows holding at least one chosen cell, in row-key order."""
    return (keyed_cells_wide(spark, table, columns).where("_any").drop("_any")
            .orderBy("row_key"))


def keyed_count(spark: SparkSession, table: KeyedTable, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Number of rows holding at least one chosen cell (one row, ``n``)."""
    cells = read_cells(spark, table)
    wanted = F.lit(False)
    for fam, q in columns.values():
        wanted = wanted | ((F.col("family") == fam) & (F.col("qualifier") == q))
    return cells.where(wanted).agg(F.count_distinct("row_key").alias("n"))


def keyed_view(spark: SparkSession, table: KeyedTable, columns: dict[str, tuple[str, str]],
               types: dict[str, str], view_name: str) -> DataFrame:
    """Register every row with chosen cells as typed columns under a SQL view name."""
    wide = keyed_cells_wide(spark, table, columns).drop("_any")
    typed = wide.select("row_key", *[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                                     for c in columns])
    typed.createOrReplaceTempView(view_name)
    return spark.table(view_name)
