"""Quantization, score bounds and exact rescoring for one block of a vector-approximation file (VA-file)."""

from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from surveil.llm.arrays import binary_column, flat_bytes

CELL_BITS = 5
_INITIAL_READ_SIZE = 16


class QuantizationCells:
    """Cell boundaries for each dimension (``marks``) and cell indices for each vector (``numbers``)."""

    def __init__(self, marks: np.ndarray, cell_indices: np.ndarray):
        self.marks, self.numbers = marks, cell_indices
        self.width = marks.shape[1]

    @classmethod
    def of(cls, vectors: np.ndarray, cell_bits: int = CELL_BITS) -> Self:
        """Quantize vectors into approximately equal-frequency cells along each dimension."""
        marks = np.sort(vectors, axis=0)[
            np.linspace(0, len(vectors) - 1, 2**cell_bits + 1).astype(int)
        ]
        cell_indices = np.empty(vectors.shape, np.uint8)
        for dim, dim_marks in enumerate(marks.T):
            cell_indices[:, dim] = np.searchsorted(
                dim_marks[1:-1], vectors[:, dim], side="right"
            )
        return cls(marks, cell_indices)

    @classmethod
    def unpacked(cls, table: pa.Table, cell_bits: int) -> Self:
        """Deserialize one block produced by ``packed``. Its rows may be in any order."""
        marks = np.frombuffer(table["marks"].drop_null()[0].as_py(), "<i8").reshape(
            2**cell_bits + 1, -1
        )
        packed = flat_bytes(table["cells"].combine_chunks())[0].reshape(
            table.num_rows, -1
        )
        bits = np.unpackbits(packed, axis=1, count=marks.shape[1] * cell_bits).reshape(
            table.num_rows, -1, cell_bits
        )
        return cls(marks, np.packbits(bits, axis=2, bitorder="little")[:, :, 0])

    def packed(self, cell_bits: int) -> dict[str, pa.Array]:
        """Serialize to two columns: ``cells`` (``cell_bits`` bits per component) and ``marks`` (first row only)."""
        n_rows = len(self.numbers)
        bits = np.unpackbits(
            self.numbers[:, :, None], axis=2, count=cell_bits, bitorder="little"
        )
        packed = np.packbits(bits.reshape(n_rows, -1), axis=1)
        return {
            "cells": binary_column(
                packed.ravel(), np.arange(n_rows + 1) * packed.shape[1]
            ).cast(pa.binary()),
            "marks": pa.array(
                [self.marks.astype("<i8").tobytes(), *[None] * (n_rows - 1)],
                pa.binary(),
            ),
        }

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query-vector pair."""
        centers, radii = self._boxes
        center = queries @ centers.T
        radius = np.abs(queries) @ radii.T
        return center - radius, center + radius

    @cached_property
    def _boxes(self) -> list[np.ndarray]:
        centers, radii = (self.marks[1:] + self.marks[:-1]) / 2, np.diff(
            self.marks, axis=0
        ) / 2
        # Pad the cells so the bounds hold despite floating-point rounding error.
        radii += 1e-9 * np.abs(self.marks).max(axis=0)
        return [
            np.take_along_axis(values, self.numbers, axis=0)
            for values in (centers, radii)
        ]


class ApproximationFile:
    """A block's exact vectors and quantization cells. ``n_read`` counts the exact scores computed across searches."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        cells: QuantizationCells | None = None,
    ):
        self._ids, self._vectors = ids, vectors
        self.bounds = (cells or QuantizationCells.of(vectors)).bounds
        self.n_read = 0

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
        threshold: float = -np.inf,
    ) -> list[tuple]:
        """Return the query's top ``k`` (id, score) pairs among vectors whose upper bound is at least ``threshold``."""
        candidates = np.flatnonzero((upper >= threshold) & (self._ids != query_id))
        if len(candidates) > k:
            candidates = candidates[
                upper[candidates] >= np.partition(lower[candidates], -k)[-k]
            ]
        candidates = candidates[np.argsort(-upper[candidates])]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = max(k, _INITIAL_READ_SIZE)
        while len(candidates) and (
            len(scores) < k or upper[candidates[0]] >= scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            self.n_read += len(batch)
            ids = np.append(ids, self._ids[batch])
            scores = np.append(scores, self._vectors[batch] @ query)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return list(zip(ids.tolist(), scores.tolist(), strict=True))
