"""Count tokens under a unigram model without materializing them.

The best segmentation of a prefix is independent of the rest of the word. Distinct words are therefore inserted into
a trie whose nodes store the Viterbi forward score of their prefix. Each score is computed once for all words that
share the prefix, and a word's token count is read from its last node.
"""

import math
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from surveil.llm.arrays import row_sums, split_words
from surveil.llm.tasks import WorkerSingleton, map_slices, sanitize_text

WORD_START = "▁"
TRIE_NODES = 1_200_000
# SentencePiece's log-probability penalty for an unknown character, relative to the rarest piece, in nats.
_UNKNOWN_PENALTY = 10.0
_SLICE_SIZE = 8 << 20


def read_unigram_scores(model_path: str | Path) -> dict[str, float]:
    """Return the log-probability of each non-special piece in a SentencePiece model.

    Unigram models store these directly. BPE models store only integer ranks, which are converted to probabilities
    using Zipf's law. The resulting counts reflect a unigram tokenizer with the same vocabulary, not the BPE model.
    """
    processor = SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in piece_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(docs_df: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return ``n_pre_tokens`` and ``n_tokens`` for each ``doc_id``, using the most probable segmentation.

    A pre-token is a whitespace-delimited word prefixed with ``WORD_START``. ``scores`` maps pieces to
    log-probabilities. Out-of-vocabulary characters fall back to one token per UTF-8 byte, and ties between
    segmentations go to the one with the longer last piece. No shuffle is required.

    Null, empty and blank texts have a count of 0. Texts and words are never truncated. Each input row produces
    one output row, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    trie = WorkerSingleton(docs_df.sparkSession, ScoreTrie, dict(scores))

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        words, offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        insert = trie.get().insert
        counts = [
            insert(WORD_START + word)
            for word in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        return [
            np.diff(offsets),
            row_sums(
                np.array(counts, np.int64)[dict_array.indices.to_numpy()], offsets
            ),
        ]

    texts_df = docs_df.select("doc_id", sanitize_text())
    return map_slices(
        texts_df,
        ["text"],
        count_batch_tokens,
        "n_pre_tokens long, n_tokens long",
        _SLICE_SIZE,
    )


class ScoreTrie:
    """Trie that caches the score and token count of the best segmentation of each pre-token prefix.

    The trie is cleared once it reaches ``capacity`` nodes. This affects performance but not the counts.
    """

    def __init__(self, scores: Mapping[str, float], capacity: int = TRIE_NODES):
        # Include every suffix of every piece so that the backward scan can stop at the first lookup miss.
        self._endings = {
            piece[start:]: -math.inf
            for piece in scores
            for start in range(1, len(piece))
        } | dict(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._capacity = capacity
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pre_token: str) -> int:
        """Insert the pre-token, scoring only its new prefixes, and return its token count."""
        if len(self._children) >= self._capacity:
            self._clear()
        children = self._children
        forward_scores = self._forward
        counts = self._counts
        get_score = self._endings.get
        node, path = 0, [0]
        for end, character in enumerate(pre_token, 1):
            parent = node
            edge_key = node * 0x110001 + ord(character)
            node = children.get(edge_key)
            if node is None:
                best_score = forward_scores[parent] + self._unknown
                n_tokens = counts[parent] + len(character.encode())
                start = end - 1
                while (
                    start >= 0
                    and (piece_score := get_score(pre_token[start:end])) is not None
                ):
                    if (
                        total_score := forward_scores[path[start]] + piece_score
                    ) >= best_score:
                        best_score = total_score
                        n_tokens = counts[path[start]] + 1
                    start -= 1
                node = children[edge_key] = len(counts)
                forward_scores.append(best_score)
                counts.append(n_tokens)
            path.append(node)
        return counts[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._forward, self._counts = array("d", [0.0]), array("q", [0])
