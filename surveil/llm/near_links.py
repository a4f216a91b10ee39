"""Find verified near-duplicate links in candidate buckets without materializing all pairs.

Texts are compared in tiles of bounded size, which emit only the links that merge different components. The first pass
compares each text with its bucket's pivot, resolving most buckets in linear time. The second pass compares only texts
outside the pivot's component with the rest of the bucket. The resulting components match those of all-pairs alignment.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from surveil.llm.alignment import within_edit_distance
from surveil.llm.arrays import flat_bytes, lengths_to_offsets, row_sums
from surveil.llm.order_minhash import OrderMinHash, label_occurrences
from surveil.operators.graph import connected_components
from surveil.operators.skew import Lookup
from surveil.sources.scratch import checkpoint, checkpoint_with_metrics

TEXTS_PER_TILE = 1000
# When sizing tiles, this many words count as one additional text.
_WORDS_PER_TEXT = 1000


def find_verified_components(
    members: DataFrame, words: DataFrame, scheme: OrderMinHash, tile_texts: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a verified near duplicate in one of its buckets.

    ``members`` has the columns ``bucket``, ``n_members``, ``node`` and ``n_words``. ``words`` holds each node's
    ``words`` as 32-bit hashes.
    """
    is_oversized = col("n_members") > tile_texts
    buckets = members.filter(~is_oversized).select(
        "bucket", "node", "n_words", lit(0.0).alias("oddness")
    )
    if not members.filter(is_oversized).isEmpty():
        chunked_texts = checkpoint(
            _assign_chunks(members.filter(is_oversized), tile_texts).join(words, "node")
        )
        buckets = checkpoint(
            buckets.unionByName(_rare_kmer_buckets(chunked_texts, scheme))
        )
    non_pivots = _with_pivots(buckets, tile_texts)

    block = pmod(F.hash("node"), col("n_blocks"))
    pivot_pair = array(
        _tile_assignment(block, "pivot", probes=True, waits=False),
        _tile_assignment(block, "node", probes=False, waits=True),
    )
    pivot_tiles = non_pivots.select(
        xxhash64("pivot").alias("bucket"), inline(pivot_pair)
    ).distinct()
    components = connected_components(
        _find_links(pivot_tiles.withColumn("component", col("node")), words, scheme)
    )

    remaining_links = _find_links(
        _assign_remaining_tiles(non_pivots, components, tile_texts), words, scheme
    )
    remaining_links, metrics = checkpoint_with_metrics(
        remaining_links, n_links=count("*")
    )
    if not metrics["n_links"]:
        return components
    merged = connected_components(remaining_links)
    remapped = Lookup(merged.toDF("component", "merged"), ["component"]).join(
        components, spread_by="node"
    )
    return (
        remapped.select("node", coalesce("merged", "component").alias("component"))
        .union(merged)
        .distinct()
    )


def _text_weight() -> Column:
    return 1 + col("n_words") / _WORDS_PER_TEXT


def _assign_chunks(members: DataFrame, tile_texts: int) -> DataFrame:
    """Assign each ``node`` to one ``chunk`` of bounded size by hash-partitioning its largest bucket."""
    chunk = xxhash64(
        "bucket",
        pmod(F.hash("node"), ceil(col("n_members") * _text_weight() / tile_texts)),
    )
    return members.groupBy("node").agg(
        max_by(chunk, struct("n_members", "bucket")).alias("chunk")
    )


def _rare_kmer_buckets(chunked_texts: DataFrame, scheme: OrderMinHash) -> DataFrame:
    """Rebucket texts from oversized buckets by their rarest k-mers (prefix filtering), preserving all matching pairs.

    Near duplicates share all but at most ``allowed_edits`` of their k-mers, so their rarest shared k-mer is among the
    ``allowed_edits + 1`` rarest of each text. This separates texts that share only boilerplate.
    K-mers are counted and looked up once per chunk, since the texts in a chunk share most of them.
    """

    def count_kmers(texts: pa.Table) -> pa.Table:
        kmers, n_texts = np.unique(
            np.concatenate(get_labelled_kmers(texts)), return_counts=True
        )
        return pa.table(
            {
                "chunk": pa.repeat(texts["chunk"][0], len(kmers)),
                "kmer": kmers,
                "n_texts": n_texts,
            }
        )

    def rebucket(texts: pa.Table, shared_kmers: pa.Table) -> pa.Table:
        shared_kmers = shared_kmers.sort_by("kmer")
        sorted_kmers = np.append(
            shared_kmers["kmer"].to_numpy(), np.iinfo(np.int64).max
        )
        n_texts = np.append(shared_kmers["n_texts"].to_numpy(), 1)
        rows = []
        for kmers in get_labelled_kmers(texts):
            indices = np.searchsorted(sorted_kmers, kmers)
            frequency = np.where(sorted_kmers[indices] == kmers, n_texts[indices], 1)
            prefix_indices = np.lexsort((kmers, frequency))[
                : scheme.allowed_edits(len(kmers)) + 1
            ]
            # The text with the highest mean k-mer frequency is the most typical, so it makes the best pivot.
            rows.append(
                (
                    kmers[prefix_indices[frequency[prefix_indices] > 1]],
                    len(kmers),
                    -frequency.mean(),
                )
            )
        return pa.table(
            [texts["node"], *map(list, zip(*rows, strict=True))],
            ["node", "buckets", "n_words", "oddness"],
        )

    def get_labelled_kmers(texts: pa.Table) -> list[np.ndarray]:
        return [
            label_occurrences(text_kmers).view(np.int64)
            for text_kmers in _kmers(texts["words"].combine_chunks(), scheme)
        ]

    counts = checkpoint(
        chunked_texts.groupBy("chunk").applyInArrow(
            count_kmers, "chunk long, kmer long, n_texts long"
        )
    )
    totals = counts.groupBy("kmer").agg(
        F.sum("n_texts").alias("n_texts"), count("*").alias("n_chunks")
    )
    shared_kmers = Lookup(totals.filter(col("n_texts") > 1), ["kmer"])
    chunk_kmers = shared_kmers.join(
        counts.drop("n_texts"), spread_by="chunk", how="inner", counts="n_chunks"
    )
    texts = chunked_texts.groupBy("chunk").cogroup(chunk_kmers.groupBy("chunk"))
    texts = texts.applyInArrow(
        rebucket, "node binary, buckets array<long>, n_words long, oddness double"
    )
    return texts.select(
        explode("buckets").alias("bucket"), "node", "n_words", "oddness"
    )


def _n_blocks(tile_texts: int, condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks needed by the texts matching ``condition`` (default: all texts).

    The count is rounded up to a power of two so that similar buckets can share tiles.
    """
    total_weight = F.sum(
        _text_weight() if condition is None else when(condition, _text_weight())
    )
    return F.pow(2, ceil(log2(ceil(total_weight / tile_texts)))).cast("int")


def _with_pivots(buckets: DataFrame, tile_texts: int) -> DataFrame:
    """Return non-pivot members with their bucket's ``pivot``, deduplicating buckets with identical members."""
    bucket_stats = buckets.groupBy("bucket").agg(
        bit_xor(xxhash64("node")).alias("roster"),
        count("*").alias("n_members"),
        F.min(struct("oddness", "node"))["node"].alias("pivot"),
        _n_blocks(tile_texts).alias("n_blocks"),
    )
    unique_buckets = bucket_stats.filter(col("n_members") > 1).groupBy(
        "roster", "n_members", "pivot"
    )
    unique_buckets = unique_buckets.agg(
        F.min("bucket").alias("bucket"), F.max("n_blocks").alias("n_blocks")
    ).drop("roster")
    members = Lookup(unique_buckets, ["bucket"]).join(
        buckets, spread_by="node", how="inner", counts="n_members"
    )
    return checkpoint(members.filter(col("node") != col("pivot")).drop("oddness"))


def _tile_assignment(
    tile: Column, node_col: str, probes: Column | bool, waits: Column | bool
) -> Column:
    """Build a struct assigning a text to a tile, where each probe (``probes``) is compared with each target (``waits``)."""
    fields = {
        "tile": tile,
        "node": col(node_col),
        "probes": lit(probes),
        "waits": lit(waits),
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _assign_remaining_tiles(
    non_pivots: DataFrame, components: DataFrame, tile_texts: int
) -> DataFrame:
    """Assign tiles that compare each block of unmatched texts with every block in the same bucket.

    A text is unmatched (``is_stray``) if it is outside its pivot's component.
    """
    component_lookup = Lookup(components, ["node"])
    rows = component_lookup.join(
        non_pivots.filter(col("n_members") > 2), spread_by="bucket"
    )
    rows = component_lookup.renamed(node="pivot", component="pivot_component").join(
        rows, spread_by="node"
    )
    rows = rows.withColumn("component", coalesce("component", "node"))
    rows = checkpoint(
        rows.withColumn(
            "is_stray", col("component") != coalesce("pivot_component", "pivot")
        )
    )
    bucket_stats = rows.groupBy("bucket").agg(
        _n_blocks(tile_texts, col("is_stray")).alias("n_stray_blocks"), count("*")
    )
    unresolved_buckets = Lookup(
        bucket_stats.toDF("bucket", "n_stray_blocks", "n_rows").dropna(), ["bucket"]
    )
    rows = unresolved_buckets.join(rows, spread_by="node", how="inner", counts="n_rows")

    n_rows = col("n_stray_blocks").cast("long")
    n_columns = col("n_blocks").cast("long")
    grid_row = pmod(F.hash("node"), n_rows)
    grid_column = pmod(xxhash64("node"), n_columns)
    target_tiles = transform(
        sequence(lit(0), n_rows - 1), lambda row: row * n_columns + grid_column
    )
    probe_tiles = when(
        col("is_stray"), sequence(grid_row * n_columns, (grid_row + 1) * n_columns - 1)
    )
    assignments = transform(
        coalesce(array_union(target_tiles, probe_tiles), target_tiles),
        lambda tile: _tile_assignment(
            tile,
            "node",
            col("is_stray") & (floor(tile / n_columns) == grid_row),
            tile % n_columns == grid_column,
        ),
    )
    return rows.select("bucket", "component", inline(assignments))


def _find_links(
    assignments: DataFrame, words: DataFrame, scheme: OrderMinHash
) -> DataFrame:
    tiles = assignments.join(words, "node").drop("node").groupBy("bucket", "tile")
    return tiles.applyInArrow(
        lambda tile: _link_tile(tile, scheme), "a binary, b binary"
    )


def _kmers(words: pa.Array, scheme: OrderMinHash) -> list[np.ndarray]:
    data, offsets = flat_bytes(words)
    return [
        scheme.kmers(data[start:end].view("<u4")) for start, end in pairwise(offsets)
    ]


def _link_tile(tile: pa.Table, scheme: OrderMinHash) -> pa.Table:
    """Return the component pairs linked by alignment, skipping pairs already connected or sharing too few k-mers."""
    kmers = _kmers(tile["words"].combine_chunks(), scheme)
    lengths = np.array([len(text_kmers) for text_kmers in kmers])
    labelled_kmers = np.concatenate(
        [label_occurrences(text_kmers) for text_kmers in kmers]
    )
    kmer_ids = pa.array(labelled_kmers).dictionary_encode().indices.to_numpy()
    kmer_counts = np.bincount(kmer_ids)
    is_shared = kmer_counts[kmer_ids] > 1
    n_shared = row_sums(is_shared, lengths_to_offsets(lengths))
    can_match = n_shared >= lengths - scheme.allowed_edits(lengths)
    kmer_ids = kmer_ids[is_shared & np.repeat(can_match, lengths)]
    offsets = lengths_to_offsets(n_shared * can_match)

    components = tile["component"].combine_chunks()
    component_ids = components.dictionary_encode().indices.to_numpy().copy()
    is_target = tile["waits"].to_numpy() & can_match
    links = []
    for probe in np.flatnonzero(tile["probes"].to_numpy() & can_match):
        in_probe = np.zeros(len(kmer_counts), bool)
        in_probe[kmer_ids[offsets[probe] : offsets[probe + 1]]] = True
        max_lengths = np.maximum(lengths, lengths[probe])
        min_edits = max_lengths - row_sums(in_probe.take(kmer_ids), offsets)
        max_edits = scheme.allowed_edits(max_lengths)
        candidates = np.flatnonzero(
            is_target
            & (min_edits <= max_edits)
            & (component_ids != component_ids[probe])
        )
        for target in candidates[np.argsort(min_edits[candidates])]:
            if component_ids[target] != component_ids[probe] and within_edit_distance(
                kmers[probe], kmers[target], max_edits[target]
            ):
                component_ids[component_ids == component_ids[target]] = component_ids[
                    probe
                ]
                links.append((probe, target))
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table(
        {"a": components.take(endpoints[:, 0]), "b": components.take(endpoints[:, 1])}
    )
