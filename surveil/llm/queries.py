"""Queries that run the operators on a corpus directory with production parameters.

The directory contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    log1p,
    nullif,
    octet_length,
    replace,
    sha2,
    size,
)

from surveil.llm.bpe import encode_documents
from surveil.llm.html_extraction import extract_articles
from surveil.llm.language import fit_prototypes, predict_language
from surveil.llm.near_duplicates import near_duplicate_classes
from surveil.llm.packing import pack_documents
from surveil.llm.quality import QualityModel
from surveil.llm.sharding import assign_shards
from surveil.llm.token_counts import count_tokens, read_unigram_scores
from surveil.llm.urls import url_host, url_section
from surveil.llm.vector_search import to_fixed_point, top_inner_products
from surveil.llm.vocabulary import tokenizer_file

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

# Brute-force DuckDB SQL equivalent of nearest_embeddings.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score,
        row_number() OVER (PARTITION BY q.vec_id, q.vector ORDER BY score DESC, c.vec_id)::INTEGER AS rank
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) AS q
    JOIN vectors AS c ON c.vec_id <> q.vec_id
)
SELECT query_id, rank, vec_id, score FROM scores WHERE rank <= 5
"""


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def build_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Build a quality model keyed on the host and top-level directory of ``source``, or ``lang`` if it has none."""
    path = coalesce(nullif(url_section("source"), lit("")), "lang")
    return QualityModel(docs, labels, url_host("source"), path)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 4,096 word-level BPE tokens and add a checksum of each piece's ids."""
    pieces = pack_documents(
        docs, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its lowest document id."""
    return near_duplicate_classes(read_corpus(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article using the most common article location for its host."""
    return extract_articles(read_corpus(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training to measure accuracy."""
    docs = read_corpus(spark, data_dir)
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    predicted = predict_language(fit_prototypes(docs.filter(~is_held_out))).alias(
        "predicted"
    )
    return docs.select("doc_id", is_held_out.alias("held_out"), predicted).select(
        "doc_id", "held_out", "predicted.*"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document from its text and its site's prior, and flag whether to keep it."""
    return build_quality_model(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    ).scores()


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign documents to size-balanced shards by length, line count and checksum, which exact duplicates share."""
    text = coalesce("text", lit(""))
    n_line_breaks = octet_length(text) - octet_length(replace(text, lit("\n")))
    dimensions = [log1p(octet_length(text)), log1p(n_line_breaks), crc32(text)]
    shards = assign_shards(read_corpus(spark, data_dir), dimensions, n_shards=n_shards)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th ``vec_id``, in fixed point with 8 fractional bits."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    return encode_documents(
        read_corpus(spark, data_dir), tokenizer, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model of the SentencePiece vocabulary."""
    return count_tokens(
        read_corpus(spark, data_dir),
        read_unigram_scores(tokenizer_file(PIECE_MODEL, tokenizer_dir)),
    )
