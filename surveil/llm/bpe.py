"""Byte-level BPE encoding and decoding, using forced-boundary splitting to encode.

A merge can never join two bytes that are not adjacent in any vocabulary token. Splitting at those byte pairs and at
pre-token boundaries yields short fragments whose token ids are independent of context. Each distinct fragment is
encoded once, and a text's ids are the concatenation of its fragments' ids.
"""

import heapq
import json
import re
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from surveil.llm.arrays import (
    binary_column,
    code_points,
    flat_bytes,
    lengths_to_offsets,
)
from surveil.llm.pretokens import PreTokenizer
from surveil.llm.tasks import WorkerSingleton, map_slices, sanitize_text
from surveil.llm.vocabulary import EncodingCache, id_type

_SLICE_SIZE = 2 << 20


def encode_documents(
    docs: DataFrame, tokenizer_path: str | Path, round_trip: bool = False
) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids``, matching the tokenizers library with no special tokens added.

    ``tokenizer_path`` points to a byte-level BPE JSON file. Special tokens that appear literally in a text are
    encoded to their ids. With ``round_trip``, a ``decoded`` column holds the decoded text. No shuffle is required.

    Null or empty texts yield no ids, and texts are never truncated. Each input row produces one output row, even
    if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.get().encode(texts)
        return [ids, codec.get().decode(ids)] if round_trip else [ids]

    output_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_slices(
        docs.select("doc_id", sanitize_text()),
        ["text"],
        encode,
        output_schema,
        _SLICE_SIZE,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return each ``doc_id`` with its ``ids`` decoded to ``text``, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Each input row produces one output row, and other columns are ignored.
    """
    codec = _broadcast_codec(encoded_df, tokenizer_path)
    ids_df = encoded_df.select("doc_id", col("ids").try_cast("array<int>").alias("ids"))
    return map_slices(
        ids_df, ["ids"], lambda ids: [codec.get().decode(ids)], "text string"
    )


def _broadcast_codec(df: DataFrame, tokenizer_path: str | Path) -> WorkerSingleton:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(tokenizer_json)):
        raise ValueError(f"{tokenizer_path} isn't a plain byte-level BPE tokenizer")
    return WorkerSingleton(df.sparkSession, ByteBpe, tokenizer_json)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


def _byte_alphabet() -> list[str]:
    """Return each byte's character in a vocabulary file: itself if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, count(0x100))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


class ByteBpe:
    """Byte-level BPE codec built from a vocabulary's merge rules and the byte pairs that occur in its tokens."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        alphabet = _byte_alphabet()
        vocabulary = config["model"]["vocab"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(merges)
        }
        self._id_of_byte = [vocabulary[char] for char in alphabet]
        self._special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        self._forces_cut = np.ones(1 << 16, bool)
        self._forces_cut[
            [
                left << 8 | right
                for token in tokens.values()
                for left, right in pairwise(token)
            ]
        ] = False
        tokens |= {token_id: token for token, token_id in self._special.items()}
        self._n_ids = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(self._n_ids + 1)],
            pa.large_binary(),
        )
        self._dtype = id_type(self._n_ids)
        self._pre_tokenizer = PreTokenizer()
        self._memo = EncodingCache(self._encode_fragments, self._dtype)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._memo.concatenated(*self.fragments(texts))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.astype(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, token_offsets = flat_bytes(
            self._tokens.take(
                np.where((ids >= 0) & (ids < self._n_ids), ids, self._n_ids)
            )
        )
        offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at every guaranteed token boundary and return the fragments and row offsets."""
        data, offsets = flat_bytes(texts)
        find_special = self._special_pattern.finditer
        special_spans = [
            match.span()
            for start, end in pairwise(offsets)
            for match in find_special(data, start, end)
        ]
        segment_bounds = np.concatenate(
            [offsets, np.array(special_spans, np.int64).ravel()]
        )
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._forces_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_start = self._pre_tokenizer.starts(
            code_points(texts)[0], np.searchsorted(char_offsets, segment_bounds)
        )
        is_boundary[char_offsets[is_start]] = True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return binary_column(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        id_lists = (
            [self._special[frag]] if frag in self._special else self._merged(frag)
            for frag in fragments
        )
        return [np.array(ids, self._dtype).tobytes() for ids in id_lists]

    def _merged(self, fragment: bytes) -> list[int]:
        """Apply merges in rank order, leftmost first. A heap avoids quadratic time on long fragments."""
        get_merge = self._merges.get
        # None is the sentinel for both ends of the fragment, and also marks a token merged into its left neighbor.
        ids = [*map(self._id_of_byte.__getitem__, fragment), None]
        prev_pos = list(range(-1, len(fragment)))
        next_pos = list(range(1, len(fragment) + 2))
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(ids)))
            if merge
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            neighbor = next_pos[pos]
            if get_merge((ids[pos], ids[neighbor])) is not merge:
                continue
            left, right = prev_pos[pos], next_pos[neighbor]
            ids[pos], ids[neighbor], next_pos[pos], prev_pos[right] = (
                merge[1],
                None,
                right,
                pos,
            )
            if merge := get_merge((ids[left], ids[pos])):
                heapq.heappush(heap, (merge, left))
            if merge := get_merge((ids[pos], ids[right])):
                heapq.heappush(heap, (merge, pos))
        return [token_id for token_id in ids if token_id is not None]
