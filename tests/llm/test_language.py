"""Test language profiles against a naive bind-and-bundle implementation, and accuracy on held-out documents."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from surveil.llm.language import (
    bundle_texts,
    filter_by_language,
    fit_prototypes,
    letter_bits,
    predict_language,
)
from surveil.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TRAINING_ROWS = [
    (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(10)
]


@pytest.fixture(scope="module")
def prototypes(spark):
    return fit_prototypes(
        make_documents_df(
            spark,
            [
                *TRAINING_ROWS,
                (1, None, "xx"),
                (2, "123", "yy"),
                (3, "unlabelled", None),
            ],
        )
    )


def collect_predictions(spark, prototypes, rows: list[tuple]) -> list[tuple]:
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    return collect_sorted_rows(
        docs.select("doc_id", predict_language(prototypes).alias("found")).select(
            "doc_id", "found.*"
        )
    )


def test_profile_equals_sum_of_bound_trigrams():
    def compute_reference_profile(text: str) -> np.ndarray:
        letters = f" {' '.join(re.findall(r'[^\W\d]+', text.lower()))} "
        total = np.zeros(128)
        for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
            first, second, third = 1 - 2.0 * letter_bits(
                np.array([ord(letter) for letter in trigram]), 128
            )
            total += count.bit_length() * np.roll(first, 2) * np.roll(second, 1) * third
        return total

    texts = [
        "The cat, the hat; THE end",
        "",
        "a",
        "12 !",
        generate_text(1, 900, "de"),
        "漢字 ß",
        "́",
    ]
    assert np.array_equal(
        bundle_texts(pa.array(texts), np.arange(7), 128),
        [compute_reference_profile(text) for text in texts],
    )


def test_prototypes_are_independent_of_partitioning_and_unusable_rows(
    spark, prototypes
):
    refitted = fit_prototypes(
        with_conflicting_columns(make_documents_df(spark, TRAINING_ROWS, 1))
    )
    assert prototypes.languages == ["de", "en", "ru"] and np.array_equal(
        prototypes.vectors, refitted.vectors
    )


def test_prediction_uses_full_text_and_ignores_label(spark, prototypes):
    rows = [
        (1, generate_text(50, 6, "ru"), "en"),
        (2, generate_text(51, 100, "en") + generate_text(52, 30_000, "de"), "en"),
    ]
    assert [row[1] for row in collect_predictions(spark, prototypes, rows)] == [
        "ru",
        "de",
    ]


def test_prediction_handles_edge_case_rows(spark, prototypes):
    predictions = collect_predictions(spark, prototypes, make_edge_case_rows())
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ] == [(0, 0), (1, 0), (2, 0), (4, 0)]
    assert collect_predictions(spark, prototypes, []) == []


def test_language_ties_break_alphabetically(spark):
    tied_prototypes = fit_prototypes(
        make_documents_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert collect_predictions(spark, tied_prototypes, [(1, "same text")]) == [
        (1, "a", 1.0)
    ]


def test_filter_drops_documents_outside_target_languages(spark, prototypes):
    rows = [
        (1, generate_text(60, 30)),
        (1, generate_text(60, 30)),
        (2, generate_text(61, 30, "de")),
    ]
    rows += [(3, "ψυχή και σώμα"), (4, None), (5, "1")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_sorted_rows(
        filter_by_language(docs, prototypes)
    ) == collect_sorted_rows(docs.filter("doc_id <= 2"))
    assert collect_sorted_rows(
        filter_by_language(docs, prototypes, ["de"]), "doc_id"
    ) == [(2,)]
    untrained = fit_prototypes(docs)
    assert collect_sorted_rows(filter_by_language(docs, untrained), "doc_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_predictions(spark, untrained, rows[:1]) == [(1, "und", 0.0)]


def test_held_out_accuracy(spark, small):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(small)}
    predictions = collect_sorted_rows(document_languages(spark, small))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.97
    )
