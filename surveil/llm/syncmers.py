"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (a substring of ``k`` characters) is a closed syncmer, or anchor, if its first or last s-mer has the lowest
hash of all its s-mers. This depends only on the k-mer, so a passage has the same anchors in every text containing it.
Any ``k - s`` consecutive positions include an anchor, so every shared passage of at least ``2k - s - 1`` characters
is detected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from surveil.llm.arrays import (
    binary_column,
    code_points,
    splitmix64,
    offsets_to_row_indices,
)
from surveil.llm.tasks import map_slices, sanitize_text

# A fingerprint is an array of anchors with delta-encoded character positions.
ANCHOR = np.dtype([("gap", "u1"), ("hash", "<u4")])

_MULTIPLIER = 0x9E3779B97F4A7C15
_SLICE_SIZE = 1 << 18
_SPANS = pa.list_(
    pa.struct({"start": pa.int64(), "other_start": pa.int64(), "length": pa.int64()})
)


@dataclass(frozen=True)
class Syncmers:
    """A syncmer scheme defined by its k-mer and s-mer lengths. Anchor density is about ``2 / (k - s + 1)``."""

    k: int = 24
    s: int = 4

    def __post_init__(self):
        if not 0 < self.s < self.k <= 255:
            raise ValueError("Syncmers need 0 < s < k <= 255")

    def inner_hashes(self, codepoints: np.ndarray) -> np.ndarray:
        """Hash every s-mer (window of ``s`` code points)."""
        hashes = np.zeros(len(codepoints) - self.s + 1, np.uint64)
        for step in range(self.s):
            hashes += codepoints[step : step + len(hashes)]
            hashes *= np.uint64(_MULTIPLIER)
        return (hashes >> 32).astype(np.uint32)

    def anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the anchors of all texts, and each text's offset into it."""
        chars, offsets = code_points(texts)
        lengths = np.diff(offsets)
        # Pad each text with a non-Unicode sentinel so that no k-mer spans two texts.
        chars = np.insert(chars, np.repeat(offsets[1:], self.k), 0x110000)
        starts = offsets[:-1] + self.k * np.arange(len(lengths))
        smer_hashes = self.inner_hashes(chars)
        minima = _sliding_min(smer_hashes, self.k - self.s + 1)
        is_anchor = (minima == smer_hashes[: len(minima)]) | (
            minima == smer_hashes[self.k - self.s :]
        )
        positions = np.flatnonzero(
            is_anchor
            & (chars[self.k - 1 :] < 0x110000)
            & (chars[: len(minima)] < 0x110000)
        )
        hashes = np.zeros(len(positions), np.uint64)
        for step in range(self.k):
            hashes = hashes * np.uint64(_MULTIPLIER) + chars[step:].take(positions)

        # Fall back to a single full-text hash for non-empty texts that are too short to have an anchor.
        first_anchor = np.searchsorted(positions, starts)
        short_rows = np.flatnonzero(
            (np.diff(first_anchor, append=len(positions)) == 0) & (lengths > 0)
        )
        text_hashes = [
            (
                splitmix64(np.arange(lengths[row]))
                * chars[starts[row] :][: lengths[row]]
            ).sum()
            for row in short_rows
        ]
        positions = np.insert(positions, first_anchor[short_rows], starts[short_rows])
        hashes = np.insert(hashes, first_anchor[short_rows], text_hashes)

        offsets = np.append(np.searchsorted(positions, starts), len(positions))
        anchors = np.empty(len(positions), ANCHOR)
        anchors["hash"] = splitmix64(hashes) >> 32
        anchors["gap"] = positions - np.maximum(
            np.append(0, positions[:-1]), starts[offsets_to_row_indices(offsets)]
        )
        return anchors, offsets


def fingerprint_documents(
    docs: DataFrame, compare_to: Sequence[str] = (), scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``, a binary-encoded array of anchors. Requires no shuffle.

    Each additional text column ``x`` in ``compare_to`` is replaced with ``x_fingerprint`` and ``near_x``, the Jaccard
    similarity of its anchors to those of ``text``. Other columns are preserved unless an output has the same name.

    Null or empty text has an empty fingerprint, and two empty fingerprints have similarity 1. A text too short for an
    anchor matches only identical text. Texts are never truncated. Each input row produces one output row, and
    identical texts produce identical fingerprints.
    """
    text_cols = ["text", *compare_to]
    output_types = {"fingerprint": "binary"}
    for name in compare_to:
        output_types |= {f"{name}_fingerprint": "binary", f"near_{name}": "double"}

    def compute_fingerprints(texts: pa.Array, *other_texts: pa.Array) -> list:
        anchors = scheme.anchors(texts)
        columns = [binary_column(*anchors)]
        for other_anchors in map(scheme.anchors, other_texts):
            columns += [binary_column(*other_anchors), _jaccard(anchors, other_anchors)]
        return columns

    df = docs.drop(*output_types).withColumns(
        {name: sanitize_text(name) for name in text_cols}
    )
    return map_slices(
        df,
        text_cols,
        compute_fingerprints,
        ", ".join(map(" ".join, output_types.items())),
        _SLICE_SIZE,
    )


def find_shared_passages(
    pairs: DataFrame, left_col: str, right_col: str, scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Replace two fingerprint columns with their texts' shared ``passages``: ``start``, ``other_start``, ``length``.

    A passage is a run of matching anchors with the same spacing in both texts. Positions are 0-based character
    offsets. A passage repeated in the right text matches its first occurrence. A null fingerprint has no matches.
    """

    def compute_passages(left: pa.Array, right: pa.Array) -> list[pa.Array]:
        rows = zip(
            left.fill_null(b"").to_pylist(),
            right.fill_null(b"").to_pylist(),
            strict=True,
        )
        return [pa.array([_match_passages(*row, scheme.k) for row in rows], _SPANS)]

    output_ddl = "passages array<struct<start: long, other_start: long, length: long>>"
    return map_slices(
        pairs.drop("passages"), [left_col, right_col], compute_passages, output_ddl
    )


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum, doubling the window width until it reaches ``window_size``."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _jaccard(*fingerprints: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    n_rows = len(fingerprints[0][1]) - 1
    left, right = (
        offsets_to_row_indices(offsets) << 32 | anchors["hash"]
        for anchors, offsets in fingerprints
    )

    def n_distinct(keys: np.ndarray) -> np.ndarray:
        keys = np.sort(keys)
        return np.bincount(keys[np.diff(keys, prepend=-1) > 0] >> 32, minlength=n_rows)

    n_union = n_distinct(np.append(left, right))
    return np.divide(
        n_distinct(left) + n_distinct(right) - n_union,
        n_union,
        out=np.ones(n_rows),
        where=n_union > 0,
    )


def _match_passages(left: bytes, right: bytes, k: int) -> list[tuple[int, int, int]]:
    left_anchors = np.frombuffer(left, ANCHOR)
    right_anchors = np.frombuffer(right, ANCHOR)
    hash_by_position = dict(
        zip(
            np.cumsum(right_anchors["gap"]).tolist(),
            right_anchors["hash"].tolist(),
            strict=True,
        )
    )
    first_position_by_hash = {
        anchor_hash: pos for pos, anchor_hash in reversed(hash_by_position.items())
    }
    passages, shift = [], None
    for pos, anchor_hash in zip(
        np.cumsum(left_anchors["gap"]).tolist(),
        left_anchors["hash"].tolist(),
        strict=True,
    ):
        if shift is not None and hash_by_position.get(pos + shift) == anchor_hash:
            start = passages.pop()[0]
        elif anchor_hash in first_position_by_hash:
            start = pos
            shift = first_position_by_hash[anchor_hash] - pos
        else:
            shift = None
            continue
        passages.append((start, start + shift, pos + k - start))
    return passages
