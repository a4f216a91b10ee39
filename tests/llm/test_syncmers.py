"""Test syncmer fingerprints: anchors are context-independent and the gaps between them are bounded."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surveil.llm.syncmers import (
    ANCHOR,
    Syncmers,
    fingerprint_documents,
    find_shared_passages,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

SMALL_SCHEME = Syncmers(k=7, s=2)


def extract_anchors(text: str, scheme: Syncmers = Syncmers()) -> dict[int, int]:
    anchors, _ = scheme.anchors(pa.array([text]))
    return dict(
        zip(np.cumsum(anchors["gap"]).tolist(), anchors["hash"].tolist(), strict=True)
    )


def is_closed_syncmer(kmer: str) -> bool:
    smer_hashes = SMALL_SCHEME.inner_hashes(
        np.array([ord(character) for character in kmer], np.uint32)
    )
    return smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é😀", max_size=60), min_size=1, max_size=5))
def test_anchors_match_brute_force_kmer_scan(texts):
    anchors, offsets = SMALL_SCHEME.anchors(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = [
            position
            for position in range(len(text) - 6)
            if is_closed_syncmer(text[position : position + 7])
        ]
        assert np.cumsum(anchors["gap"][start:end]).tolist() == (
            expected or [0] * bool(text)
        )
        assert anchors["hash"][start:end].tolist() == (
            [
                extract_anchors(text[position : position + 7], SMALL_SCHEME)[0]
                for position in expected
            ]
            or [*extract_anchors(text, SMALL_SCHEME).values()]
        )
        assert (
            max(np.diff([-1, *expected, len(text) - 6]))
            <= SMALL_SCHEME.k - SMALL_SCHEME.s
        )


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000)
    pairs = [
        (text, text),
        (text, text[: len(text) // 2] + other[: len(text) // 2]),
        (text, other),
        (text, None),
    ]
    pairs += [(None, ""), ("short", "short"), ("short", "shirt")]
    rows = [(n, *pair, 7) for n, pair in enumerate(pairs)]
    pairs_df = make_df(spark, "n int, text string, other string, near_other int", *rows)
    similarities = [
        value
        for _, value in collect_sorted_rows(
            fingerprint_documents(pairs_df, ["other"]), "n", "near_other"
        )
    ]
    assert similarities == [1, pytest.approx(1 / 3, abs=0.03), 0, 0, 1, 1, 0]


def test_finds_shared_passage_at_different_offsets(spark):
    passage = generate_text(1, 60)
    prefix = generate_text(2, 100)
    other_prefix = generate_text(3, 7)
    texts = (f"{prefix}#{passage}#{generate_text(4, 50)}", f"{other_prefix}%{passage}")
    fingerprints_df = fingerprint_documents(
        make_df(spark, "text string, other string", texts, (None, passage)), ["other"]
    )
    (null_text_matches,), ((match,),) = collect_sorted_rows(
        find_shared_passages(fingerprints_df, "fingerprint", "other_fingerprint"),
        "passages",
    )
    assert null_text_matches == [] and match["start"] - match["other_start"] == len(
        prefix
    ) - len(other_prefix)
    assert (
        texts[0][match["start"] :][: match["length"]] in passage
        and match["length"] > len(passage) - 40
    )


def test_edge_case_rows_are_fingerprinted_independently(spark):
    rows = make_edge_case_rows()
    fingerprints = collect_sorted_rows(
        fingerprint_documents(with_conflicting_columns(make_documents_df(spark, rows))),
        "doc_id",
        "fingerprint",
    )
    hashes = [
        (doc_id, np.frombuffer(fingerprint, ANCHOR)["hash"].tolist())
        for doc_id, fingerprint in fingerprints
    ]
    assert sort_rows(hashes) == sort_rows(
        [(doc_id, list(extract_anchors(text or "").values())) for doc_id, text in rows]
    )
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
