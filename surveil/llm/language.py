"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar vector. A trigram vector binds its letters: each letter vector is rotated by its
distance from the end, and the three are multiplied element-wise. A text profile bundles (sums) its trigram vectors, and
a language prototype bundles its text profiles. Each text is assigned the language with the highest cosine similarity.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from surveil.llm.arrays import code_points, splitmix64, offsets_to_row_indices
from surveil.llm.tasks import iter_slices, make_text_udf, sanitize_text

DIMENSIONS = 2048
UNDETERMINED = "und"
# Limit the number of prototypes because they are collected to the driver and sent to every task.
MAX_LANGUAGES = 1000

_SLICE_SIZE = 1 << 19
_TRIGRAM_BATCH_SIZE = 512


class Prototypes(NamedTuple):
    """The learned languages in alphabetical order, with one unit-length row vector per language."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Fit one prototype per ``lang`` from the ``text`` column. Rows with a null language or no letters are ignored.

    Each task emits one partial sum per language. The sums are integers, so the result is independent of partitioning.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(dimensions))
        for batch in batches:
            for row_slice in iter_slices([batch["text"]], _SLICE_SIZE):
                labels = batch["lang"][row_slice].dictionary_encode()
                bundles = bundle_texts(
                    batch["text"][row_slice], labels.indices.to_numpy(), dimensions
                )
                for language, bundle in zip(
                    labels.dictionary.to_pylist(), bundles, strict=True
                ):
                    totals[language] += bundle
                _check_number_of_languages(totals)
        if totals:
            yield pa.record_batch(
                {"lang": list(totals), "bundle": list(totals.values())}
            )

    labelled_docs = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"), sanitize_text()
    )
    bundles = labelled_docs.mapInArrow(
        bundle_partition, "lang string, bundle array<double>"
    )
    sums = bundles.groupBy("lang").agg(Summarizer.sum(array_to_vector(col("bundle"))))
    vectors = {
        language: total.toArray().round()
        for language, total in sums.orderBy("lang").take(MAX_LANGUAGES + 1)
    }
    _check_number_of_languages(vectors)
    unit_vectors = {
        language: total / np.linalg.norm(total)
        for language, total in vectors.items()
        if total.any()
    }
    return Prototypes(
        list(unit_vectors),
        np.array(list(unit_vectors.values())).reshape(-1, dimensions),
    )


def predict_language(prototypes: Prototypes, text_col: str = "text") -> Column:
    """Return a struct of the predicted language ``lang_pred`` and its cosine similarity ``score``, clipped to [0, 1].

    The prediction uses the full text and no other columns. Ties are broken alphabetically. Texts that are null or have
    no letters get ``und`` with score 0, as do all texts if there are no prototypes.
    """
    labels = np.array([UNDETERMINED, *prototypes.languages])
    vectors = prototypes.vectors

    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if len(vectors):
            profiles = bundle_texts(texts, np.arange(len(texts)), vectors.shape[1])
            norms = np.linalg.norm(profiles, axis=1)
            similarities = (profiles @ vectors.T / np.maximum(norms, 1)[:, None]).round(
                9
            )
            label_indices = np.where(norms > 0, similarities.argmax(axis=1) + 1, 0)
            scores = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [labels[label_indices], scores], ["lang_pred", "score"]
        )

    return make_text_udf(
        predict, "struct<lang_pred: string, score: double>", _SLICE_SIZE
    )(sanitize_text(text_col))


def filter_by_language(
    docs: DataFrame,
    prototypes: Prototypes,
    languages: Collection[str] | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: any learned language), preserving all columns.

    The score must reach ``min_score``, which defaults to 2.5 standard deviations of the cosine similarity of unrelated
    vectors. Texts that are null or have no letters are dropped. If there are no prototypes, all other rows are kept.
    """
    if not prototypes.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    if min_score is None:
        min_score = 2.5 / prototypes.vectors.shape[1] ** 0.5
    prediction = predict_language(prototypes)
    allowed_languages = set(
        prototypes.languages if languages is None else languages
    ) - {UNDETERMINED}
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def letter_bits(points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's fixed random bipolar vector as bits, with 0 for +1 and 1 for -1."""
    words = splitmix64(
        points.astype(np.int64)[:, None] * dimensions + np.arange(dimensions // 64)
    )
    return np.unpackbits(words.astype("<u8").view(np.uint8), axis=1)


def bundle_texts(
    texts: pa.Array, text_to_bundle: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum text profiles by bundle, returning one row per bundle.

    A trigram that occurs ``n`` times in a text has weight ``1 + floor(log2(n))``, so repeated words don't dominate.
    """
    alphabet, trigrams, trigram_ids, text_ids, counts = _count_trigrams(texts)
    letter_vectors = letter_bits(alphabet, dimensions)
    # Multiplying bipolar vectors is equivalent to XOR on their packed bits.
    first, second, third = (
        np.packbits(np.roll(letter_vectors, shift, axis=1), axis=1)
        for shift in (2, 1, 0)
    )
    bundles = np.zeros((text_to_bundle.max() + 1, dimensions), np.float32)
    bundle_ids = text_to_bundle[text_ids]
    weights = np.frexp(counts)[1]
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch = trigrams[start : start + _TRIGRAM_BATCH_SIZE]
        bits = np.unpackbits(
            first[batch[:, 0]] ^ second[batch[:, 1]] ^ third[batch[:, 2]], axis=1
        )
        rows = slice(*np.searchsorted(trigram_ids, [start, start + len(batch)]))
        batch_weights = np.bincount(
            bundle_ids[rows] * len(batch) + trigram_ids[rows] - start,
            weights[rows],
            len(bundles) * len(batch),
        )
        bundles += batch_weights.reshape(len(bundles), -1).astype(
            np.float32
        ) @ bits.astype(np.float32)
    return np.bincount(bundle_ids, weights, len(bundles))[:, None] - 2.0 * bundles


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the alphabet, distinct trigrams as alphabet indices, and parallel arrays of trigram id, text id and count.

    The parallel arrays are sorted by trigram, then by text. Texts are lowercased and padded with a space at each end,
    and each run of characters other than letters and marks collapses to a single space.
    """
    points, offsets = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    unique_points = np.flatnonzero(np.bincount(points))
    categories = np.array(
        [unicodedata.category(chr(point))[0] for point in unique_points]
    )
    # Put the space first and letters last, so a text's maximum symbol indicates whether it contains a letter.
    alphabet = np.concatenate(
        [[ord(" ")], unique_points[categories == "M"], unique_points[categories == "L"]]
    )
    point_to_symbol = np.zeros(unique_points[-1] + 1, np.int32)
    point_to_symbol[alphabet] = np.arange(len(alphabet))
    symbols = point_to_symbol.take(points)
    has_letter = np.maximum.reduceat(symbols, offsets[:-1]) > (categories == "M").sum()

    keep_mask = np.append(True, (symbols[1:] | symbols[:-1]) > 0)
    keep_mask[offsets[:-1]] = True
    symbols, text_ids = symbols[keep_mask], offsets_to_row_indices(offsets)[keep_mask]
    base = np.int64(len(alphabet))
    keys = ((symbols[:-2] * base + symbols[1:-1]) * base + symbols[2:]) * len(
        texts
    ) + text_ids[2:]
    keys, counts = np.unique(keys[text_ids[:-2] == text_ids[2:]], return_counts=True)
    codes, text_ids = np.divmod(keys, len(texts))
    codes, text_ids, counts = (
        values[has_letter[text_ids]] for values in (codes, text_ids, counts)
    )
    is_new_trigram = np.diff(codes, prepend=-1) > 0
    trigrams = np.column_stack(np.unravel_index(codes[is_new_trigram], (base,) * 3))
    return alphabet, trigrams, np.cumsum(is_new_trigram) - 1, text_ids, counts


def _check_number_of_languages(languages: Collection[str]) -> None:
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
