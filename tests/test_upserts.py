"""Tests that data movement during an upsert scales with batch size rather than table size."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, input_file_name, lit, nullif

from surveil.operators.dedupe import keep_first
from surveil.operators.sieve import Sieve
from surveil.schemas import LONG, schema_of
from surveil.sources.batches import BUCKETS_SETTING, KeyedTable
from surveil.sources.store import Store
from tests.support import SimulatedCrash, collect_sorted_rows, setting

RANKS_SCHEMA = schema_of(key=LONG, rank=LONG)


def make_ranks_df(spark, keys: range, rank: int):
    return spark.range(keys.start, keys.stop).select(
        col("id").alias("key"), lit(rank).cast("long").alias("rank")
    )


def open_ranks_table(spark, output_dir) -> KeyedTable:
    with setting(spark, BUCKETS_SETTING, "1"):
        return KeyedTable(Store(spark, output_dir), "ranks", RANKS_SCHEMA, ["key"])


def test_new_keys_are_appended_without_rewriting_existing_files(spark, tmp_path):
    table = open_ranks_table(spark, tmp_path)
    table.merge(make_ranks_df(spark, range(10), 1), "rank")
    existing_files = set(table.read().inputFiles())
    table.merge(make_ranks_df(spark, range(5, 15), 2), "rank")
    assert existing_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == [
        (key, 1 if key < 10 else 2) for key in range(15)
    ]


def test_files_are_appended_exactly_once_after_crash(spark, tmp_path):
    open_ranks_table(spark, tmp_path).merge(
        make_ranks_df(spark, range(2), 1), "rank", batch=0
    )
    with patch.object(Store, "move_files", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        open_ranks_table(spark, tmp_path).merge(
            make_ranks_df(spark, range(3), 2), "rank", batch=1
        )
    open_ranks_table(spark, tmp_path).merge(
        make_ranks_df(spark, range(3), 2), "rank", batch=1
    )
    assert collect_sorted_rows(open_ranks_table(spark, tmp_path).read()) == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]


def test_large_bucket_is_rewritten_in_bounded_splits(spark, tmp_path):
    table = open_ranks_table(spark, tmp_path)
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "1000"):
        table.upsert(make_ranks_df(spark, range(4_000), 2))
    max_file_bytes = max(
        file.stat().st_size for file in tmp_path.glob("ranks/*/*.parquet")
    )
    with setting(spark, "spark.sql.files.minPartitionNum", "1"):
        original_conf = spark.conf.getAll
        with patch("surveil.sources.batches.REWRITE_SPLIT_BYTES", max_file_bytes):
            table.upsert(make_ranks_df(spark, range(1), 1))
        assert spark.conf.getAll == original_conf
    assert collect_sorted_rows(table.read().groupBy("rank").count()) == [
        (1, 1),
        (2, 3_999),
    ]
    assert max(
        collect_sorted_rows(table.read().groupBy(input_file_name()).count(), "count")
    ) == (1_000,)


@pytest.mark.parametrize("words", [1, 2**19])
def test_deduplication_keeps_first_rows_even_when_bloom_filter_is_saturated(
    spark, words
):
    df = spark.range(1_000).select(nullif(col("id") % 900, lit(7)).alias("key"), "id")
    with patch("surveil.operators.sieve._WORDS", words):
        assert collect_sorted_rows(
            keep_first(df, ["key"], ["id"], sift=True), "id"
        ) == [(n,) for n in range(900)]


def test_bloom_filter_matches_duplicate_keys_with_few_false_positives(spark):
    df = spark.range(10_000).select((col("id") % 9_900).alias("key"))
    assert 200 <= Sieve.of_repeated(df, ["key"]).caught(df).count() < 220
