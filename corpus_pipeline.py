"""Turn raw documents into packed training sequences: quality filter, language filter, deduplication, packing.

Each stage takes the session, the previous stage's output and the corpus directory. The filters return rows
unchanged and preserve extra columns regardless of name. Texts are never truncated, rows with a null ``doc_id`` are
processed like any other, and all four stages accept an empty DataFrame.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from surveil.llm.language import filter_by_language, fit_prototypes
from surveil.llm.near_duplicates import drop_near_duplicates
from surveil.llm.queries import build_packed_pieces, build_quality_model, read_corpus
from surveil.session import get_session
from surveil.sources.scratch import temporary_checkpoints
from surveil.sources.store import Store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using a classifier trained on the corpus's ``labels`` table.

    A text that is equally likely to be good or bad is kept. A null ``source`` or ``lang`` is treated as a separate
    site, and duplicate rows are either all kept or all dropped.
    """
    return build_quality_model(docs, read_corpus(spark, sf_dir, "labels")).kept()


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in ``lang``.

    Rows with a null ``lang`` are excluded from training but still classified by their text. Texts tied between
    languages are kept, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, fit_prototypes(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and exact or near-duplicate texts, keeping one row with the lowest ``doc_id``.

    Null ids sort last, and ties are broken by text hash. Null, empty and blank texts are duplicates of each other.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of 4,096 and return each document segment with its position and token ids.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed. Other columns are dropped.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a Parquet table named after the stage.

    If ``output_dir`` is omitted, the tables are written to a new directory under the shared checkpoint directory.
    """
    store = Store(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_checkpoints():
            docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder that gets one Parquet table per stage"
    )
    args = parser.parse_args(argv)
    spark = get_session()
    run(spark, args.corpus, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(Store(spark, args.output).path(name)).count())


if __name__ == "__main__":
    main()
