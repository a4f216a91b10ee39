"""Near-duplicate detection.

Order MinHash generates candidates, banded alignment verifies them, and connected components form the duplicate classes.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, xxhash64
from xxhash import xxh3_128_digest

from surveil.llm.arrays import binary_column
from surveil.llm.key_filter import build_membership_filter
from surveil.llm.near_links import TEXTS_PER_TILE, find_verified_components
from surveil.llm.order_minhash import OrderMinHash, word_hashes
from surveil.llm.tasks import map_slices, sanitize_text
from surveil.operators.skew import Lookup
from surveil.sources.scratch import checkpoint, temporary_checkpoints

_ROW_KEY_COLUMNS = ["id_key", "row_key"]


def near_duplicate_classes(
    docs: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the lowest id in its near-duplicate class) and ``class_size``.

    A class is a connected component of near-duplicate texts, with similarity defined by ``scheme``. Case and the amount
    of whitespace are ignored. Exact duplicates are collapsed before comparison. Each task compares at most about
    ``tile_texts`` texts against as many others; this limit doesn't affect the result.

    Null, empty and blank texts are exact duplicates of each other. Texts with fewer than ``scheme.k`` words match only
    exact duplicates, and long texts are never truncated. Every input row produces one output row and is classified by
    its own text, even if its ``doc_id`` is duplicated or null. ``class_id`` is null only if all ids in the class are
    null. Other columns are ignored, and empty input yields an empty result.
    """
    return _assign_duplicate_classes(docs, scheme, tile_texts).select(
        "doc_id", col("head.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each class of ``near_duplicate_classes``, preserving all columns.

    Exactly one row per class is kept, even if rows are duplicated or share that id; ties are broken by text hash. Rows
    known to have no duplicates bypass the shuffle.
    """
    classified = _assign_duplicate_classes(docs, scheme, tile_texts)
    is_representative = (col("id_key") == col("head.id_key")) & (
        col("row_key") == col("head.row_key")
    )
    representative_keys = (
        classified.filter(is_representative).select(*_ROW_KEY_COLUMNS).distinct()
    )
    rows = docs.select(struct("*").alias("row"), *_row_keys())
    may_have_duplicates = build_membership_filter(
        classified.filter(col("class_size") > 1), _ROW_KEY_COLUMNS
    )
    deduplicated = (
        rows.filter(may_have_duplicates)
        .dropDuplicates(_ROW_KEY_COLUMNS)
        .join(representative_keys, _ROW_KEY_COLUMNS)
    )
    return rows.filter(~may_have_duplicates).unionByName(deduplicated).select("row.*")


def _row_keys() -> list[Column]:
    """Return two non-null hash columns that identify a row by its id and text."""
    return [xxhash64("doc_id").alias("id_key"), xxhash64("text").alias("row_key")]


@temporary_checkpoints()
def _assign_duplicate_classes(
    docs: DataFrame, scheme: OrderMinHash, tile_texts: int
) -> DataFrame:
    """Return each row's id and keys, those of its class representative (``head``), and its ``class_size``."""
    sketched = checkpoint(
        _compute_sketches(docs.select("doc_id", *_row_keys(), sanitize_text()), scheme)
    )
    row_identity = struct(
        col("doc_id").isNull().alias("lacks_id"), "doc_id", *_ROW_KEY_COLUMNS
    )
    rows_by_text = sketched.groupBy("node", "n_words", "sketches")
    unique_texts = checkpoint(
        rows_by_text.agg(
            F.min(row_identity).alias("head"), count("*").alias("n_copies")
        )
    )

    bucketed = unique_texts.select(
        explode("sketches").alias("bucket"), "node", "n_words"
    )
    shared_buckets = (
        bucketed.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )
    members = checkpoint(
        Lookup(shared_buckets, ["bucket"]).join(
            bucketed, spread_by="node", how="inner", counts="n_members"
        )
    )
    candidates = unique_texts.join(members, "node", "left_semi").select(
        "node", "head.id_key", "head.row_key"
    )
    components = find_verified_components(
        members, _words(docs, checkpoint(candidates)), scheme, tile_texts
    )

    duplicates = unique_texts.select("node", "head", "n_copies").join(
        components, "node", "left"
    )
    duplicates = duplicates.filter(col("component").isNotNull() | (col("n_copies") > 1))
    duplicates = checkpoint(
        duplicates.withColumn("component", coalesce("component", "node"))
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("head").alias("head"), F.sum("n_copies").alias("class_size")
    )
    node_classes = Lookup(representatives, ["component"]).join(
        duplicates.drop("head"), spread_by="node", counts="class_size"
    )
    rows = sketched.select("doc_id", *_ROW_KEY_COLUMNS, "node")
    rows = Lookup(node_classes.drop("component"), ["node"]).join(
        rows, spread_by="id_key", counts="n_copies"
    )
    rows = rows.withColumns(
        {
            "head": coalesce("head", row_identity),
            "class_size": coalesce("class_size", lit(1)),
        }
    )
    return checkpoint(
        rows.select("doc_id", *_ROW_KEY_COLUMNS, "head", "class_size"), lasting=True
    )


def _compute_sketches(docs: DataFrame, scheme: OrderMinHash) -> DataFrame:
    """Replace ``text`` with ``node`` (a digest of its words), ``n_words`` and ``sketches``."""

    def sketch_batch(texts: pa.Array) -> list:
        hashes, offsets = word_hashes(texts)
        words_per_text = [hashes[start:end] for start, end in pairwise(offsets)]
        sketches = [
            scheme.sketches(scheme.kmers(words.astype("<u4")))
            for words in words_per_text
        ]
        return [
            [xxh3_128_digest(words) for words in words_per_text],
            np.diff(offsets),
            sketches,
        ]

    return map_slices(
        docs, ["text"], sketch_batch, "node binary, n_words long, sketches array<long>"
    )


def _words(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate nodes' ``words`` as 32-bit hashes, checkpointed so the corpus is rescanned only once."""

    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = word_hashes(texts)
        return [binary_column(hashes.astype("<u4"), offsets)]

    # The candidate set grows with the corpus, so broadcast only its membership bitmap.
    prefiltered = docs.select(*_row_keys(), sanitize_text()).filter(
        build_membership_filter(candidates, _ROW_KEY_COLUMNS)
    )
    texts = prefiltered.join(candidates.hint("merge"), _ROW_KEY_COLUMNS).select(
        "node", "text"
    )
    return checkpoint(
        map_slices(texts, ["text"], hash_batch, "words binary").dropDuplicates(["node"])
    )
