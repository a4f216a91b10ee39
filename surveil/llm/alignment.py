"""Edit distance threshold check using banded alignment (Ukkonen, 1985)."""

import numpy as np

_COMPARISON_BATCH_SIZE = 1 << 18


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Check whether two sequences differ by at most ``max_edits`` insertions, deletions and substitutions.

    For each diagonal in the band allowed by ``max_edits``, only the furthest row reachable at the current edit count
    is tracked. Time therefore scales with the distance rather than the product of the lengths, and memory with the
    band width.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return False
    min_length = min(len(left), len(right))
    if (
        np.count_nonzero(left[:min_length] != right[:min_length]) + abs(target_diagonal)
        <= max_edits
    ):
        return True
    center = max_edits + 1
    furthest_rows = np.full(2 * center + 1, -2 * center)
    furthest_rows[center] = -1
    for edits in range(max_edits + 1):
        # Restrict to reachable diagonals that can still reach the target with the remaining edits.
        low = max(-edits, -len(left), target_diagonal - (max_edits - edits))
        high = min(edits, len(right), target_diagonal + (max_edits - edits))
        diagonals = np.arange(low, high + 1)
        band = furthest_rows[center + low - 1 : center + high + 2]
        ends = np.minimum(len(left), len(right) - diagonals)
        rows = np.minimum(
            np.maximum(band[:-2], np.maximum(band[1:-1], band[2:]) + 1), ends
        )
        band[1:-1] = _extend_diagonals(left, right, rows, diagonals, ends)
        if furthest_rows[center + target_diagonal] == len(left):
            return True
    return False


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Advance each row index along its diagonal while the sequences match."""
    is_match = left.take(rows, mode="clip") == right.take(rows + diagonals, mode="clip")
    active = np.flatnonzero(is_match & (rows < ends))
    stride = 32
    while len(active):
        stride = max(1, min(4 * stride, _COMPARISON_BATCH_SIZE // len(active)))
        lookahead = rows[active, None] + np.arange(stride)
        stop_mask = left.take(lookahead, mode="clip") != right.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        stop_mask |= lookahead >= ends[active, None]
        has_stopped = stop_mask.any(axis=1)
        rows[active] += np.where(has_stopped, stop_mask.argmax(axis=1), stride)
        active = active[~has_stopped]
    return rows
