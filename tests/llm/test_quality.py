"""Test quality scores against held-out labels, and the effect of host and path priors."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from surveil.llm.quality import QualityModel
from surveil.llm.queries import build_quality_model, read_corpus
from surveil.llm.text_shape import FEATURE_NAMES, extract_text_features
from surveil.llm.urls import url_host, url_section
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int, n_words: int = 60) -> str:
    """Generate synthetic all-caps text with exclamation marks between words."""
    return generate_text(seed, n_words).upper().replace(" ", "!! ")


def test_extracts_text_features(spark):
    ((features,),) = collect_sorted_rows(
        make_documents_df(spark, [(1, "Go go go go go|\n12!.")]).select(
            extract_text_features()
        )
    )
    assert dict(zip(FEATURE_NAMES, features, strict=True)) == pytest.approx(
        dict.fromkeys(
            ["capitals", "stops", "exclamations", "symbols", "line_breaks"], 1 / 20
        )
        | {
            "digits": 2 / 20,
            "short_words": 5 / 6,
            "long_words": 0,
            "words_said_twice": 2 / 6,
        }
        | {"repeated_words": 2 / 6, "repeated_triples": 0, "log_words": np.log(7)}
    )


def test_parses_url_host_and_section(spark):
    urls = make_df(
        spark,
        "url string",
        "https://u@A.example:80/en/1?x=/y/",
        "a.example/1",
        "src0",
        None,
    )
    actual = collect_sorted_rows(urls.select(url_host("url"), url_section("url")))
    assert actual == [
        (None, None),
        ("a.example", ""),
        ("a.example", "en"),
        ("src0", ""),
    ]


def test_prior_effect_on_borderline_text_grows_with_label_count(spark, no_broadcast):
    # Source -> (good document count, bad document count).
    label_counts = {
        "good/a/": (60, 0),
        "good/b/": (55, 5),
        "good/spam/": (10, 50),
        "bad/a/": (0, 60),
        "bad/b/": (3, 57),
    }
    label_counts |= {
        "fine/a/": (58, 2),
        "fine/b/": (60, 0),
        "poor/a/": (1, 59),
        "poor/b/": (2, 58),
    }
    label_counts |= {
        "bad/new/": (0, 0),
        "fine/new/": (0, 0),
        "small/a/": (0, 1),
        "unseen/a/": (0, 0),
    }
    examples = [
        (source, n < n_good)
        for source, (n_good, n_bad) in label_counts.items()
        for n in range(n_good + n_bad)
    ]
    rows = [
        (
            n,
            generate_text(n, 60) if is_good else generate_low_quality_text(n),
            "en",
            source,
        )
        for n, (source, is_good) in enumerate(examples)
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        *[(n, int(is_good)) for n, (_, is_good) in enumerate(examples)]
    )
    borderline_text = " ".join(
        generate_text(1, 60).split()[:30] + generate_low_quality_text(2).split()[:30]
    )
    probe_sources = {-n: source for n, source in enumerate(label_counts, 1)}
    docs = make_documents_df(
        spark,
        rows
        + [
            (doc_id, borderline_text, "en", source)
            for doc_id, source in probe_sources.items()
        ],
    )

    scores = {
        probe_sources[row.doc_id]: row
        for row in build_quality_model(docs, labels)
        .scores()
        .filter("doc_id < 0")
        .collect()
    }
    prior = {source: row.path_prior for source, row in scores.items()}
    assert (
        prior["bad/a/"]
        < prior["bad/new/"]
        < prior["unseen/a/"]
        < prior["fine/new/"]
        < prior["fine/b/"]
    )
    assert (
        prior["bad/a/"]
        < 0.05
        < prior["small/a/"]
        < prior["unseen/a/"]
        == pytest.approx(0.46, abs=0.03)
    )
    assert [scores[source].keep for source in ("good/a/", "good/spam/", "bad/a/")] == [
        True,
        False,
        False,
    ]


def test_scoring_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows() + [
        (
            n,
            generate_low_quality_text(n, n - 80) if n % 2 else generate_text(n, n - 80),
            "en",
            "site",
        )
        for n in range(100, 160)
    ]
    labels = [(n, 1 - n % 2) for n in range(100, 160)] + [
        (None, 1),
        (100, None),
        (100, 7),
        (102, 1),
        (0, 1),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    model = QualityModel(
        docs, make_df(spark, LABELS_SCHEMA, *labels), "source", "lang", max_labelled=40
    )
    scores = collect_sorted_rows(model.scores(), "doc_id", "score", "keep")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score, _ in scores)
    assert [row[1:] for row in scores if row[0] in (0, 1, 2)] == [(0, False)] * 3
    assert [keep for doc_id, _, keep in scores if doc_id in (None, 50, 100, 101)] == [
        True
    ] * 5 + [False]
    assert model.kept().dtypes == docs.dtypes
    assert collect_sorted_rows(model.kept(), "doc_id") == [
        (doc_id,) for doc_id, _, keep in scores if keep
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_keeps_all_non_empty_texts_without_negative_labels(spark, labels):
    docs = make_documents_df(
        spark, [(1, generate_text(1, 50)), (2, generate_low_quality_text(2)), (3, None)]
    )
    assert collect_sorted_rows(
        build_quality_model(docs, make_df(spark, LABELS_SCHEMA, *labels)).kept(),
        "doc_id",
    ) == [(1,), (2,)]


def test_empty_input_returns_no_scores(spark):
    assert (
        build_quality_model(
            make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, (1, 1))
        )
        .scores()
        .isEmpty()
    )


def test_held_out_accuracy(spark, small):
    labels = read_corpus(spark, small, "labels").filter(col("doc_id") % 3 > 0)
    predictions = dict(
        collect_sorted_rows(
            build_quality_model(read_corpus(spark, small), labels).scores(),
            "doc_id",
            "keep",
        )
    )
    held_out = [
        label
        for label in read_parquet_rows(small, "labels")
        if label["doc_id"] % 3 == 0
    ]
    assert (
        np.mean(
            [predictions[label["doc_id"]] == label["quality"] for label in held_out]
        )
        >= 0.98
    )
