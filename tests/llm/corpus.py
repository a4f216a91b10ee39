"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly wh".split(),
    "de": "sch ein ung keit ver ge ach tz pf ü ö ä ß zu".split(),
    "ru": "ст но то на ен ов ни ра во ко щи ый".split(),
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "ids tokens part place base offset length start size shard slot tie block x0 key row node head bucket component "
    "class_id id_key row_key words shape host path good n score keep lang_pred n_tokens rank winners count"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n 　",
    "a",
    "12 345 !!! ???",
    "It's  we'LL they've\n\n 'tis ''s !'re don't' '",
    "<|endoftext|> x<|endoftext|><|startoftext|>y <|ENDOFTEXT|> <|endof",
    "Ünï é J̌ ́ İstanbul ΟΔΟΣ ﬁ Straße, Word.Next (Yes)",
    "漢字かな 한국어 😀👩‍👩‍👧 ٣٤ ½ \x00\x1c\x85﻿\U0010ffff",
    "trailing space ",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from tuples, filling omitted trailing columns with null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with edge-case and very long texts, a null ID, a duplicate row and a duplicate ID."""
    texts = [*EDGE_CASE_TEXTS, generate_text(1, long_text_words), "ab" * 3_000]
    return [
        *enumerate(texts),
        (None, generate_text(2, 40)),
        (50, generate_text(3, 40)),
        (50, generate_text(3, 40)),
        (50, generate_text(4, 40)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def read_parquet_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
