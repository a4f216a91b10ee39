"""Test trie-based token counts against brute-force segmentation and the tokenizers library's Unigram model."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from surveil.llm.queries import PIECE_MODEL, document_token_counts
from surveil.llm.token_counts import (
    WORD_START,
    ScoreTrie,
    count_tokens,
    read_unigram_scores,
)
from surveil.llm.vocabulary import tokenizer_file
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

UNIGRAM_SCORES = read_unigram_scores(tokenizer_file(PIECE_MODEL))
TOY_SCORES = {
    "a": -2.0,
    "b": -3.0,
    "c": -5.0,
    "ab": -4.0,
    "bc": -4.0,
    "aab": -7.0,
    "cab": -9.0,
    "abca": -5.0,
}


@pytest.fixture(scope="module")
def expected_counts():
    reserved = [("<unk>", 0.0), *[(f"<0x{byte:02X}>", 0.0) for byte in range(256)]]
    model = Unigram([*reserved, *UNIGRAM_SCORES.items()], 0, byte_fallback=True)

    def count_words_and_tokens(text: str | None) -> tuple[int, int]:
        words = (text or "").split()
        return len(words), sum(len(model.tokenize(WORD_START + word)) for word in words)

    return count_words_and_tokens


def enumerate_segmentations(word: str) -> list[list[str]]:
    splits = (
        (piece, word.removeprefix(piece))
        for piece in TOY_SCORES
        if word.startswith(piece)
    )
    return (
        [
            [piece, *suffix_pieces]
            for piece, suffix in splits
            for suffix_pieces in enumerate_segmentations(suffix)
        ]
        if word
        else [[]]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9)), st.sampled_from([5, 1000]))
def test_counts_match_best_segmentation(words, capacity):
    def score_segmentation(pieces: list[str]) -> tuple:
        return sum(TOY_SCORES[piece] for piece in pieces), [
            len(piece) for piece in reversed(pieces)
        ]

    trie = ScoreTrie(TOY_SCORES, capacity)
    assert [trie.insert(word) for word in words] == [
        len(max(enumerate_segmentations(word), key=score_segmentation))
        for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = ScoreTrie(TOY_SCORES)
    assert [trie.insert(word) for word in ("abca", "abcb", "ab", "abé")] == [1, 3, 1, 3]
    assert len(trie) == 6


def test_edge_case_rows_are_counted_independently(spark, expected_counts):
    rows = make_edge_case_rows()
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), UNIGRAM_SCORES
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        [(doc_id, *expected_counts(text)) for doc_id, text in rows]
    )
    assert collect_sorted_rows(
        count_tokens(make_documents_df(spark, [(1, None)]), UNIGRAM_SCORES)
    ) == [(1, 0, 0)]
    assert count_tokens(make_documents_df(spark, []), UNIGRAM_SCORES).isEmpty()


def test_counts_corpus_tokens_without_shuffle(spark, tiny, expected_counts):
    counts_df = document_token_counts(spark, tiny)
    assert collect_sorted_rows(counts_df) == [
        (doc["doc_id"], *expected_counts(doc["text"]))
        for doc in read_parquet_rows(tiny)
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
