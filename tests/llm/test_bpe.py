"""Tests comparing forced-boundary BPE with the reference implementation in the tokenizers library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from surveil.llm.bpe import ByteBpe, decode_documents, encode_documents
from surveil.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from surveil.llm.vocabulary import tokenizer_file
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

TOKENIZER_PATH = tokenizer_file(BYTE_TOKENIZER)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
CODEC = ByteBpe(TOKENIZER_PATH.read_text(encoding="utf-8"))
EDGE_CASE_FRAGMENTS = [
    *" \n\t 　'stremvldA1.é漢😀",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.text() | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14
).map("".join)


def encode_with_reference(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encoding_matches_reference_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_with_reference(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == texts


def test_splits_pre_token_at_byte_boundaries_no_token_spans():
    fragments = CODEC.fragments(pa.array(["größer漢字"]))[0].to_pylist()
    assert len(fragments) > 2 and b"".join(fragments).decode() == "größer漢字"


def test_encodes_and_decodes_edge_case_rows_independently(spark):
    rows = make_edge_case_rows()
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), TOKENIZER_PATH
    )
    assert collect_sorted_rows(encoded_df) == sort_rows(
        [(doc_id, encode_with_reference(text)) for doc_id, text in rows]
    )
    assert collect_sorted_rows(
        decode_documents(encoded_df, TOKENIZER_PATH)
    ) == sort_rows([(doc_id, text or "") for doc_id, text in rows])
    assert encode_documents(make_documents_df(spark, []), TOKENIZER_PATH).isEmpty()


def test_decoding_invalid_ids_matches_reference(spark):
    truncated_ids = encode_with_reference("a😀")[:-1]
    encoded_df = make_df(
        spark,
        "doc_id long, ids array<int>",
        (1, None),
        (2, [64, None, -1, 99_999, 65]),
        (3, truncated_ids),
    )
    assert collect_sorted_rows(decode_documents(encoded_df, TOKENIZER_PATH)) == [
        (1, ""),
        (2, "ab"),
        (3, LIBRARY.decode(truncated_ids)),
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(make_documents_df(spark, []), tokenizer_file(WORD_TOKENIZER))


def test_corpus_round_trip_digests_match_reference(spark, tiny):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    encoded_docs = [
        (doc["doc_id"], encode_with_reference(doc["text"]), doc["text"])
        for doc in read_parquet_rows(tiny)
    ]
    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, ids, text in encoded_docs
    ]
    assert collect_sorted_rows(bpe_round_trip(spark, tiny)) == expected
