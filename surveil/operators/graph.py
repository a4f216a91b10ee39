"""Graph algorithms that resolve paths of any length in a logarithmic number of iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from surveil.operators.skew import Lookup
from surveil.schemas import LONG, schema_of
from surveil.sources.scratch import checkpoint_with_metrics


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by one of its nodes.

    Nodes can be strings or numbers. Edge direction and duplicates have no effect. Self-loops and edges with a
    null endpoint are ignored, so nodes that have only such edges are omitted.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration labels every node with the
    lowest-hash node it is known to reach, and the remaining edges between different labels form the next,
    smaller graph. Each iteration is expected to eliminate a constant fraction of the nodes regardless of
    topology. The edges of high-degree nodes only go through aggregations and salted joins.
    """
    edges_df, _ = _simplify_edges(raw_edges_df.toDF("a", "b"))
    label_history: list[Lookup] = []
    while True:
        labels = Lookup(
            _label_local_components(edges_df, seed=len(label_history)), ["node"]
        )
        label_history.append(labels)
        relabeled_df = labels.renamed(node="a", component="new_a").join(
            edges_df, spread_by="b"
        )
        relabeled_df = labels.renamed(node="b", component="new_b").join(
            relabeled_df, spread_by="a"
        )
        edges_df, n_edges = _simplify_edges(
            relabeled_df.select("new_a", "new_b").toDF("a", "b")
        )
        if not n_edges:
            break
    final_labels = label_history.pop()
    for labels in reversed(label_history):
        joined_df = final_labels.renamed(node="component", component="later").join(
            labels.table, spread_by="node"
        )
        final_labels = Lookup(
            joined_df.select("node", coalesce("later", "component").alias("component")),
            ["node"],
        )
    return final_labels.table


def _simplify_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    valid_df = edges_df.filter(col("a") != col("b"))
    deduped_df = valid_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    checkpointed_df, metrics = checkpoint_with_metrics(deduped_df, n_edges=count("*"))
    return checkpointed_df, metrics["n_edges"]


def _label_local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node reachable within any single Arrow batch of edges.

    This always covers direct neighbors. Traversing further while the batch is already in memory collapses stars
    and the last few chains in one step; they would otherwise account for most of the iterations.
    """

    # Both functions are nested so that they are pickled by value and executors don't need the package installed.
    def find_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
        roots = np.arange(n_nodes)
        while (roots[edges[0]] != roots[edges[1]]).any():
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
        return roots

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns[:2])
            hashes = np.concatenate(batch.columns[2:])
            # Index the batch's nodes in hash order.
            hash_order = np.argsort(hashes)
            dict_array = endpoints.take(hash_order).dictionary_encode()
            nodes = dict_array.dictionary
            node_indices = np.asarray(dict_array.indices)
            node_hashes = hashes[hash_order][
                np.unique(node_indices, return_index=True)[1]
            ]
            roots = find_roots(
                node_indices[np.argsort(hash_order)].reshape(2, -1), len(nodes)
            )
            yield pa.record_batch(
                {"node": nodes, "name": nodes.take(roots), "hash": node_hashes[roots]}
            )

    node_type = edges_df.schema["a"].dataType
    hashed_df = edges_df.select(
        "a", "b", *[xxhash64(lit(seed), name).alias(f"{name}_hash") for name in "ab"]
    )
    candidates_df = hashed_df.mapInArrow(
        label_batches, schema_of(node=node_type, name=node_type, hash=LONG)
    )
    return candidates_df.groupBy("node").agg(min_by("name", "hash").alias("component"))


def resolve_successor_chains(successors_df: DataFrame) -> DataFrame:
    """Resolve each code to the end of its successor chain, returning ``code``, ``final`` and ``loops``.

    The input has two columns: a unique code and its successor. If a chain leads into a cycle, ``loops`` is true
    and ``final`` is the code itself.

    Uses pointer jumping: each iteration replaces a code's target with the target's target, doubling the distance
    covered. While unresolved acyclic chains remain, each iteration resolves at least one, so an iteration without
    progress means only cyclic chains are left.
    """
    chains = Lookup(
        successors_df.toDF("code", "final").withColumn("loops", lit(True)), ["code"]
    )
    n_unresolved = None
    while True:
        targets = chains.renamed(code="final", final="next", loops="next_loops")
        advanced_df = targets.join(chains.table, spread_by="code").select(
            "code",
            coalesce("next", "final").alias("final"),
            coalesce("next_loops", lit(False)).alias("loops"),
        )
        chains = Lookup(advanced_df, ["code"], n_open=count_if("loops"))
        n_unresolved, prev_n_unresolved = chains.measured["n_open"], n_unresolved
        if n_unresolved in (0, prev_n_unresolved):
            return chains.table.withColumn(
                "final", when(col("loops"), col("code")).otherwise(col("final"))
            )
