"""Test that shards are balanced, cover axis-aligned ranges of the metadata, and have contiguous slot numbers."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, length, lit, md5

from surveil.llm.queries import document_shards
from surveil.llm.sharding import ShardTree, assign_shards
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def bytes_by_shard(rows: list[tuple]) -> Counter:
    """Sum bytes per shard from (id, size, checksum, shard, slot) rows, asserting that slots are contiguous from zero."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, _, shard, slot in rows:
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_splits_at_weighted_median_of_widest_dimension(spark):
    rng = random.Random(1)
    points = list(
        zip(rng.sample(range(300), 300), rng.sample(range(300), 300), strict=True)
    )
    rows = [(x, "x" * rng.randint(0, 40 + x), None, None, y) for x, y in points]

    def build_expected_shards(subset: list[tuple], n_shards: int) -> list[set]:
        if n_shards == 1:
            return [{row[0] for row in subset}]
        axis = max(
            (0, 4),
            key=lambda axis: max(row[axis] for row in subset)
            - min(row[axis] for row in subset),
        )
        subset = sorted(subset, key=lambda row: row[axis])
        sizes = [len(row[1]) + 8 for row in subset]
        split_index = min(
            reversed(range(len(subset))),
            key=lambda i: abs(
                sum(sizes[:i]) - sum(sizes) * (n_shards // 2) // n_shards
            ),
        )
        return build_expected_shards(
            subset[:split_index], n_shards // 2
        ) + build_expected_shards(subset[split_index:], n_shards - n_shards // 2)

    assignments = collect_sorted_rows(
        assign_shards(
            make_documents_df(spark, rows),
            ["doc_id", "n_chars"],
            n_shards=5,
            tolerance=0,
        )
    )
    assert [
        {row[0] for row in assignments if row[3] == shard} for shard in range(5)
    ] == build_expected_shards(rows, 5)
    assert len(bytes_by_shard(assignments)) == 5


def test_duplicate_group_is_split_only_if_it_exceeds_shard_size(spark, no_broadcast):
    rows = [
        (n, "hot text" if n % 3 == 0 else f"text {n // 6:03}", "en", "one source")
        for n in range(3000)
    ]
    dimensions = ["source", length("text")]
    assignments = collect_sorted_rows(
        assign_shards(make_documents_df(spark, rows), dimensions, target_bytes=12_000)
    )
    assert list(bytes_by_shard(assignments).values()) == pytest.approx(
        [12_000] * 4, rel=0.01
    )
    shard_counts = Counter(
        checksum for checksum, _ in {(row[2], row[3]) for row in assignments}
    )
    assert [checksum for checksum, n in shard_counts.items() if n > 1] == [
        zlib.crc32(b"hot text")
    ]
    assert (
        collect_sorted_rows(
            assign_shards(
                make_documents_df(spark, rows, 7), dimensions, target_bytes=12_000
            )
        )
        == assignments
    )


def test_ten_level_tree_produces_balanced_shards(spark):
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"), md5(col("id").cast("string")).alias("text")
    )
    sizes = bytes_by_shard(
        collect_sorted_rows(
            assign_shards(docs, ["doc_id", crc32("text")], target_bytes=1200)
        )
    )
    assert [sizes[shard] for shard in range(1000)] == pytest.approx(
        [1200] * 1000, rel=0.05
    )


def test_every_edge_case_row_is_assigned_a_shard(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assignments = collect_sorted_rows(
        assign_shards(docs, ["doc_id", "lang", lit(float("nan"))], n_shards=3)
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert [row[:3] for row in assignments] == sort_rows(
        [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    )
    assert set(bytes_by_shard(assignments)) <= {0, 1, 2}
    assert assign_shards(make_documents_df(spark, []), ["lang"], n_shards=4).isEmpty()


def test_written_files_match_shard_and_slot_assignments(spark, no_broadcast, tmp_path):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            make_edge_case_rows(300)
            + [(n, generate_text(n % 90, 30)) for n in range(100, 400)],
        )
    )
    tree = ShardTree(docs, [length("text"), "size"], n_shards=2)
    manifest = collect_sorted_rows(tree.write(str(tmp_path)))
    stored, totals = [], []
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        texts = [(row["text"] or "").encode() for row in rows]
        stored += [
            (shard, slot, row["doc_id"], zlib.crc32(texts[slot]))
            for slot, row in enumerate(rows)
        ]
        totals.append(
            (
                shard,
                len(rows),
                sum(map(len, texts)) + 8 * len(rows),
                sum(map(zlib.crc32, texts)),
            )
        )
        assert len(files) > 1
    assert stored == collect_sorted_rows(
        tree.assignments(), "shard", "slot", "doc_id", "text_crc32"
    )
    assert manifest == totals
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard")
    ) == collect_sorted_rows(docs.drop("shard"))


def test_empty_corpus_produces_empty_manifest(spark, tmp_path):
    assert (
        ShardTree(make_documents_df(spark, []), ["lang"], target_bytes=100)
        .write(str(tmp_path))
        .isEmpty()
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 9}]
)
def test_requires_exactly_one_of_target_bytes_or_n_shards(spark, sizes):
    with pytest.raises(ValueError, match="target_bytes or n_shards"):
        assign_shards(make_documents_df(spark, []), ["lang"], **sizes)


def test_corpus_shards_are_balanced(spark, medium):
    assignments = collect_sorted_rows(
        document_shards(spark, medium), "doc_id", "size", "text_crc32", "shard", "slot"
    )
    sizes = bytes_by_shard(assignments)
    assert [row[0] for row in assignments] == [
        doc["doc_id"] for doc in read_parquet_rows(medium)
    ]
    assert [sizes[shard] for shard in range(24)] == pytest.approx(
        [sizes.total() / 24] * 24, rel=0.1
    )
