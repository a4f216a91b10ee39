"""Language-agnostic text features that distinguish prose from menus, all-caps text, symbol noise and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from surveil.llm.arrays import (
    flat_bytes,
    hash_words,
    splitmix64,
    offsets_to_row_indices,
    row_sums,
    split_words,
)
from surveil.llm.tasks import make_text_udf, sanitize_text

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_breaks": "\n",
}
_WORD_FEATURES = (
    "short_words",
    "long_words",
    "words_said_twice",
    "repeated_words",
    "repeated_triples",
)
FEATURE_NAMES = (*_BYTE_CLASSES, *_WORD_FEATURES, "log_words")
_SHORT_WORD, _LONG_WORD = 3, 20
_HASH_BITS = 44


def extract_text_features(text_col: str = "text") -> Column:
    """Return an array of features for the full text, in ``FEATURE_NAMES`` order, or null if it has no words.

    All features except the last are ratios.
    """
    return make_text_udf(_compute_features, "array<float>")(sanitize_text(text_col))


def _compute_features(texts: pa.Array) -> pa.Array:
    data, byte_offsets = flat_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = offsets_to_row_indices(byte_offsets) * n_classes + byte_to_class.take(
        data
    )
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )[:, 1:]

    words, offsets = split_words(texts)
    hashes = hash_words(words)
    lengths = pc.utf8_length(words).to_numpy()
    row_ids = offsets_to_row_indices(offsets)
    is_trigram = row_ids[:-2] == row_ids[2:]
    trigram_hashes = splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    word_counts = [
        row_sums(lengths <= _SHORT_WORD, offsets),
        row_sums(lengths >= _LONG_WORD, offsets),
        np.bincount(
            row_ids[1:][(hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])],
            minlength=len(texts),
        ),
        _count_repeats(hashes, row_ids, len(texts)),
        _count_repeats(trigram_hashes[is_trigram], row_ids[2:][is_trigram], len(texts)),
    ]
    n_bytes = np.diff(byte_offsets)
    n_words = np.diff(offsets)
    features = np.column_stack(
        [
            *(byte_counts.T / np.maximum(n_bytes, 1)),
            *(word_counts / np.maximum(n_words, 1)),
            np.log1p(n_words),
        ]
    )
    feature_offsets = pa.array(
        np.arange(len(texts) + 1) * len(FEATURE_NAMES), pa.int32()
    )
    return pa.ListArray.from_arrays(
        feature_offsets,
        features.astype(np.float32).ravel(),
        mask=pa.array(n_words == 0),
    )


def _count_repeats(hashes: np.ndarray, row_ids: np.ndarray, n_texts: int) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    keys = np.sort(
        row_ids << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).astype(np.int64)
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> _HASH_BITS, minlength=n_texts)
