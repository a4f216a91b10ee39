"""Test that sequence packing preserves every document's token IDs and fills each sequence."""

import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from surveil.llm.packing import assemble_sequences, pack_documents
from surveil.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, packed_sequences
from surveil.llm.vocabulary import EncodingCache, tokenizer_file
from surveil.llm.word_encoder import WordEncoder
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, setting

TOKENIZER_PATH = tokenizer_file(WORD_TOKENIZER)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = WordEncoder(TOKENIZER_PATH.read_text(encoding="utf-8"))
EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c 'sStJAİΣ1.,-<=|é̸́̌漢",
    "'ll",
    "<|endoftext|>",
    "<|Endoftext|>",
]
TEXT_STRATEGY = st.text() | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12
).map("".join)


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_word_encoder_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    expected = [LIBRARY.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_encoding_cache_is_correct_after_eviction():
    cache = EncodingCache(
        lambda pieces: [piece * 2 for piece in pieces], np.dtype("u1"), capacity=4
    )
    for word in (b"abcdefg", b"gfedcba", b"aaxyz"):
        ids, _ = cache.concatenated(
            pa.array([bytes([byte]) for byte in word]), np.array([0, len(word)])
        )
        assert ids[::2].tobytes() == ids[1::2].tobytes() == word


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 2), (BYTE_TOKENIZER, 70_000)]
)
def test_edge_case_rows_are_packed_contiguously(spark, name, end_id):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    pieces_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows, 5)),
        tokenizer_file(name),
        end_id,
        length=100,
    )
    # The second pass may use different input partitions than the first.
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        packed_rows = collect_sorted_rows(
            pieces_df,
            "sequence_id",
            "offset",
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "ids",
        )
    reassembled, position = [], 0
    for sequence_id, offset, doc_id, start, length, doc_tokens, ids in packed_rows:
        assert (sequence_id, offset) == divmod(position, 100) and 0 < length == len(
            ids
        ) // 4 <= 100 - offset
        reassembled += [(doc_id, doc_tokens, [])] * (start == 0)
        assert (doc_id, start) == (reassembled[-1][0], len(reassembled[-1][2]))
        reassembled[-1][2].extend(unpack_token_ids(ids))
        position += length
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    assert sort_rows(reassembled) == sort_rows(
        [(doc_id, len(ids), ids) for doc_id, ids in encoded]
    )


def test_packing_preserves_sort_order_and_pads_only_last_sequence(spark):
    docs = make_documents_df(spark, [(3, "c"), (1, "a a a a"), (2, None)]).orderBy(
        "doc_id"
    )
    sequences = collect_sorted_rows(
        assemble_sequences(
            pack_documents(docs, TOKENIZER_PATH, 2, length=3), pad_id=9, length=3
        )
    )
    a, c = LIBRARY.encode("a c").ids
    assert [unpack_token_ids(row[3]) for row in sequences] == [
        [a, a, a],
        [a, 2, 2],
        [c, 2, 9],
    ]
    assert [[piece["doc_id"] for piece in row[2]] for row in sequences] == [
        [1],
        [1, 2],
        [3],
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, []), TOKENIZER_PATH, 2).isEmpty()


def test_packed_corpus_has_expected_checksums_and_lengths(spark, tiny):
    ids = {
        doc["doc_id"]: [*LIBRARY.encode(doc["text"], add_special_tokens=False).ids, 2]
        for doc in read_parquet_rows(tiny)
    }
    sequence_lengths = defaultdict(int)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        _,
    ) in collect_sorted_rows(packed_sequences(spark, tiny)):
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        assert doc_tokens == len(ids[doc_id])
        sequence_lengths[sequence_id] += length
    n_full, remainder = divmod(sum(map(len, ids.values())), 4096)
    assert sequence_lengths == dict.fromkeys(range(n_full), 4096) | {n_full: remainder}
