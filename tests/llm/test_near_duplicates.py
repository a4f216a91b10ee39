"""Test near-duplicate classes against brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surveil.llm.alignment import within_edit_distance
from surveil.llm.key_filter import build_membership_filter
from surveil.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from surveil.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=25)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus of progressively edited copies, exact duplicates (a third of the rows) and partial overlaps."""
    rng, texts = random.Random(7), []
    for seed in range(4):
        variants = [generate_text(seed, 60).split()]
        for _ in range(6 * seed + 2):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 3)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 1)] = [
                    f"new{rng.random()}"
                ] * rng.randint(0, 1)
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text(10, 30)} {generate_text(100 + n, 2 + n)}" for n in range(20)
    ]
    texts += [
        f"{generate_text(20, 40)} {generate_text(21, 40)}",
        f"{generate_text(21, 40)} {generate_text(20, 40)}",
    ]
    texts += ["la " * 50, "la " * 55, "la " * 99]
    texts += [texts[0].upper().replace(" ", "\n ")] * (len(texts) // 2)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def expected_classes(corpus) -> list[tuple]:
    words_by_doc = {doc_id: text.lower().split() for doc_id, text in corpus}
    kmers = {
        doc_id: list(zip(*[words[offset:] for offset in range(5)]))
        for doc_id, words in words_by_doc.items()
    }
    class_by_doc = {doc_id: doc_id for doc_id in kmers}
    for (left_id, left), (right_id, right) in combinations(kmers.items(), 2):
        low, high = sorted((class_by_doc[left_id], class_by_doc[right_id]))
        if (
            low != high
            and set(left) & set(right)
            and 5 * edit_distance(left, right) <= max(len(left), len(right))
        ):
            class_by_doc = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in class_by_doc.items()
            }
    sizes = Counter(class_by_doc.values())
    return [
        (doc_id, class_id, sizes[class_id]) for doc_id, class_id in class_by_doc.items()
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.integers(0, 300))
def test_banded_alignment_matches_full_edit_distance(left, right, n_common):
    distance = edit_distance(left, right)
    common = list(range(n_common))
    left = np.array(common + left + common)
    right = np.array(common + right + common)
    assert within_edit_distance(left, right, distance) and not within_edit_distance(
        left, right, distance - 1
    )


def test_sketches_are_sensitive_to_kmer_order_and_frequency():
    scheme = OrderMinHash(n_sketches=2000)
    kmers = np.random.default_rng(1).integers(0, 2**64, 900, np.uint64)

    def compute_match_rate(left: np.ndarray, right: np.ndarray) -> float:
        return (scheme.sketches(left) == scheme.sketches(right)).mean()

    assert (
        compute_match_rate(kmers, kmers) == 1
        and compute_match_rate(kmers, kmers[::-1]) == 0
    )
    assert compute_match_rate(kmers[:750], kmers[150:]) == pytest.approx(
        (2 / 3) ** 3, abs=0.04
    )
    assert compute_match_rate(kmers, np.tile(kmers, 2)) == pytest.approx(
        (1 / 2) ** 3, abs=0.04
    )


@pytest.mark.parametrize(
    ("max_bytes", "n_passing"), [(10**6, range(1000, 1500)), (8, [10_000])]
)
def test_membership_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, n_passing
):
    passing = collect_sorted_rows(
        spark.range(10_000).filter(
            build_membership_filter(spark.range(1000), ["id"], max_bytes)
        )
    )
    assert passing[:1000] == [(n,) for n in range(1000)] and len(passing) in n_passing


def test_classes_match_brute_force_alignment(spark, corpus, expected_classes):
    assert (
        collect_sorted_rows(near_duplicate_classes(make_documents_df(spark, corpus)))
        == expected_classes
    )


def test_classes_are_unchanged_by_oversized_buckets_and_small_tiles(
    spark, no_broadcast, corpus, expected_classes
):
    assert (
        collect_sorted_rows(
            near_duplicate_classes(make_documents_df(spark, corpus, 7), tile_texts=4)
        )
        == expected_classes
    )


def test_deduplication_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    long_doc_words = rows[10][1].split()
    rows += [
        (60, " ".join(long_doc_words[:9_000] + long_doc_words[10_000:])),
        (61, " ".join(long_doc_words[:15_000])),
        (62, rows[12][1]),
        (63, "A"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    classes = collect_sorted_rows(near_duplicate_classes(docs))
    assert len(classes) == len(rows)
    assert {row[:2] for row in classes if row[0] != row[1]} == {
        (1, 0),
        (2, 0),
        (60, 10),
        (None, 62),
        (63, 3),
    }
    assert [size for doc_id, _, size in classes if doc_id == 50] == [1, 2, 2]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        0,
        *range(3, 12),
        50,
        50,
        61,
        62,
    ]


@pytest.mark.parametrize("n_docs", [0, 2])
def test_distinct_documents_form_singleton_classes(spark, n_docs):
    docs = make_documents_df(spark, [(n, generate_text(n, 30)) for n in range(n_docs)])
    assert collect_sorted_rows(near_duplicate_classes(docs)) == [
        (n, n, 1) for n in range(n_docs)
    ]
