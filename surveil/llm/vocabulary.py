"""Locate tokenizer files and cache the encodings of distinct text pieces."""

import os
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from surveil.llm.arrays import flat_bytes

MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_LENGTH = 32


def tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the file's path in ``directory`` (default: ``TOKENIZER_DIR``). The file need not exist on executors."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def id_type(vocabulary_size: int) -> np.dtype:
    """Return the smallest dtype, uint16 or uint32, that fits every token ID."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


class EncodingCache:
    """Cache for ``encode_fn``, which maps each text piece to the raw bytes of its token IDs.

    When the cache is full, the newer half is evicted, since frequent pieces tend to appear early.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[bytes]], list[bytes]],
        dtype: np.dtype,
        capacity: int = MAX_CACHE_ENTRIES,
    ):
        self._encode = encode_fn
        self._dtype = dtype
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def concatenated(
        self, pieces: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all pieces, and ``offsets`` converted from piece to token offsets."""
        dict_array = pieces.dictionary_encode()
        unique_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, unique_pieces))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(cache_misses) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        for index, ids in zip(
            cache_misses,
            self._encode([unique_pieces[index] for index in cache_misses]),
            strict=True,
        ):
            encoded[index] = ids
            if len(unique_pieces[index]) <= _MAX_CACHED_LENGTH:
                self._known[unique_pieces[index]] = ids
        data, byte_offsets = flat_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return data.view(self._dtype), byte_offsets[offsets] // self._dtype.itemsize
