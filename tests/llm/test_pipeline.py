"""Test the four pipeline stages end to end on a corpus with a known outcome for every document."""

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, main, run
from surveil.sources.scratch import checkpoint
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = [
        (n, generate_text(n, 20 + 9 * n, lang), lang, f"site{n % 3}")
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    clean += [(None, generate_text(99, 80)), (40, generate_text(40, 20_000), "en")]
    # Synthetic data: all-caps text with exclamation marks, and well-formed prose in a script with no labelled examples.
    low_quality = [
        (n, generate_text(n, 80).upper().replace(" ", "!! "), "en", "site0")
        for n in range(100, 120)
    ] + [(120, None)]
    unknown_language = [
        (
            200,
            generate_text(200, 80).translate(
                {code_point: code_point + 0x350 for code_point in range(97, 123)}
            ),
        )
    ]
    duplicates = [
        clean[5],
        (300, clean[6][1], "en"),
        (301, clean[30][1].replace(" ", " added ", 2), "en"),
    ]
    labels = [
        {"doc_id": row[0], "quality": int(row in clean)} for row in clean + low_quality
    ]
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )

    docs = with_conflicting_columns(
        make_documents_df(spark, clean + low_quality + unknown_language + duplicates)
    )
    for (_, stage), expected_rows in zip(
        STAGES[:-1],
        (clean + unknown_language + duplicates, clean + duplicates, clean),
        strict=True,
    ):
        docs = checkpoint(stage(spark, docs, str(tmp_path)))
        assert collect_sorted_rows(docs) == collect_sorted_rows(
            with_conflicting_columns(make_documents_df(spark, expected_rows))
        )
    pieces_df = STAGES[-1][1](spark, docs, str(tmp_path))
    assert collect_sorted_rows(
        pieces_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(LABELS_SCHEMA.empty_table(), tmp_path / "labels.parquet")
    assert run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_output_and_prints_row_count_per_stage(spark, tmp_path, capsys):
    texts = [
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        "12 34",
        "",
        None,
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(LABELS_SCHEMA.empty_table(), tmp_path / "labels.parquet")
    main([str(tmp_path), str(tmp_path / "out")])
    assert capsys.readouterr().out.splitlines() == [
        "quality 4",
        "language 3",
        "near_duplicates 2",
        "packing 2",
    ]
    assert sorted(
        pq.read_table(tmp_path / "out" / "packing")["doc_id"].to_pylist()
    ) == [0, 2]
