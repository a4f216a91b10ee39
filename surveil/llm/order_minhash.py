"""Order MinHash text sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from surveil.llm.arrays import hash_words, splitmix64, split_words

_MULTIPLIER = 0x9E3779B97F4A7C15


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the lowercased words and the per-text offsets."""
    words, offsets = split_words(pc.utf8_lower(texts))
    return hash_words(words), offsets


@dataclass(frozen=True)
class OrderMinHash:
    """A similarity measure and locality-sensitive hashing scheme for finding near-duplicate texts.

    A text is represented as a sequence of k-mers (shingles of ``k`` words). Two texts are near duplicates if the edit
    similarity of their sequences, ``1 - edit_distance / max_length``, is at least ``threshold``.

    Each of the ``n_sketches`` hash functions selects the ``depth`` k-mers with the lowest hashes, which form a sketch
    in text order. Near duplicates share a given sketch with a probability of about
    ``(threshold / (2 - threshold)) ** depth`` or more. With the defaults, the false negative rate is about 1 in 5,000
    at the threshold and 1 in 200 million at a similarity of 0.9.
    """

    k: int = 5
    threshold: float = 0.8
    depth: int = 3
    n_sketches: int = 24

    def __post_init__(self):
        if min(self.k, self.depth, self.n_sketches) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "k, depth and n_sketches must be positive, and threshold above 0 and at most 1"
            )

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Return a text's k-mer hashes in order. An empty text or one shorter than ``k`` words yields a single k-mer."""
        hashes = np.zeros(max(len(words) - self.k + 1, 1), np.uint64)
        for offset in range(min(self.k, len(words))):
            hashes += words[offset : offset + len(hashes)]
            hashes *= np.uint64(_MULTIPLIER)
        return hashes

    def allowed_edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for near duplicates when the longer text has ``length`` k-mers."""
        return np.floor((1 - self.threshold) * length + 1e-6).astype(np.int64)

    def sketches(self, kmers: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per hash function. Equal sketches produce equal keys."""
        labelled_kmers = label_occurrences(kmers)
        ranks = self._hash_functions * (labelled_kmers >> 32).astype(np.uint32)
        sketch_ids = np.arange(self.n_sketches)
        positions = []
        for _ in range(min(self.depth, len(kmers))):
            positions.append(ranks.argmin(axis=1))
            ranks[sketch_ids, positions[-1]] = np.iinfo(np.uint32).max
        keys = sketch_ids.astype(np.uint64)
        for selected_kmers in labelled_kmers[np.sort(positions, axis=0)]:
            keys = (keys ^ keys >> 29 ^ selected_kmers) * np.uint64(_MULTIPLIER)
        return keys.view(np.int64)

    @cached_property
    def _hash_functions(self) -> np.ndarray:
        return splitmix64(np.arange(self.n_sketches)).astype(np.uint32)[:, None] | 1


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Make a text's k-mers unique by hashing each repeated k-mer with its occurrence index."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return kmers
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[np.argsort(kmers, kind="stable")] = np.arange(
        len(kmers)
    ) - np.searchsorted(sorted_kmers, sorted_kmers)
    return np.where(occurrence > 0, splitmix64(kmers + occurrence), kmers)
