"""Jobs without a SQL statement of their result, checked against brute force on the real tables."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators.keyed import keyed_rows
from strata.plans import postings, profiles, text
from strata.session import fresh_path

FOLDERS = ["sf0.001", "odd"]


def resolved_profiles(puts: pd.DataFrame) -> dict:
    """Latest version per cell (ties to the greater value), then maps per family, in plain Python."""
    best = {}
    for r in puts.itertuples(index=False):
        if r.family not in profiles.FAMILIES:
            continue
        key = (r.row_key, r.family, r.qualifier)
        if key not in best or (r.version, r.value) > best[key]:
            best[key] = (r.version, r.value)
    rows = {}
    for (row_key, family, qualifier), (_, value) in best.items():
        rows.setdefault(row_key, {f: {} for f in profiles.FAMILIES})[family][qualifier] = value
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_load_and_update_match_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    puts = spark.read.parquet(f"{base}/profile_puts.parquet")
    expected = resolved_profiles(puts.toPandas())
    loaded = {r.row_key: {"personal": r.personal, "professional": r.professional}
              for r in profiles.profile_table_load(spark, base).collect()}
    assert loaded == expected
    split = 1485907200000
    table = profiles.load_profiles(spark, puts.where(F.col("version") < split), fresh_path(spark, "p"))
    profiles.apply_changes(spark, table, puts.where(F.col("version") >= split))
    profiles.apply_changes(spark, table, puts.where(F.col("version") >= split))  # twice changes nothing
    updated = {r.row_key: {"personal": r.personal, "professional": r.professional}
               for r in keyed_rows(spark, table).collect()}
    assert updated == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_two_shards_partition_the_word_count(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    shards = text.word_count_two_shards(spark, base).collect()
    counts = {r.word: r.n for r in text.word_count(spark, base).collect()}
    assert {r.word: r.n for r in shards} == counts and len(shards) == len(counts)
    assert {r.shard for r in shards} <= {0, 1}


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_postings_parse_back(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    source = {r.offset: r for r in postings.postings_table(spark, base).collect()}
    published = postings.publish_postings(spark, base).collect()
    assert sorted(m.source_offset for m in published) == sorted(source)
    for m in published:
        assert json.loads(m.value) == {f: source[m.source_offset][f] for f in postings.POSTING_FIELDS}
