"""Test vector approximation file (VA-file) search against brute-force search."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from surveil.llm.approximation import ApproximationFile, QuantizationCells
from surveil.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from surveil.llm.vector_search import VectorIndex, to_fixed_point, top_inner_products
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns
from tests.support import (
    assert_same_table,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("spread", "cell_bits", "block_size"),
    [(2, 1, 10**6), (100, 4, 150), (10**9, 8, 900)],
)
def test_results_are_exact_for_any_cell_bits_and_block_size(
    spark, spread, cell_bits, block_size
):
    matrix = np.random.default_rng(3).integers(-spread, spread, (300, 6))
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    queries = vectors[::7]
    input_dfs = make_df(spark, VECTORS_SCHEMA, *queries), make_df(
        spark, VECTORS_SCHEMA, *vectors
    )
    result_df = top_inner_products(*input_dfs, 5, cell_bits, block_size)
    assert collect_sorted_rows(result_df) == brute_force_search(queries, vectors, 5)


def test_bounds_are_valid_and_prune_most_vector_reads():
    matrix = np.random.default_rng(4).normal(0, 32, (5000, 64)).astype(np.int64)
    va_file = ApproximationFile(np.arange(5000), matrix)
    (lower_bounds,), (upper_bounds,) = va_file.bounds(matrix[:1])
    assert (lower_bounds <= matrix @ matrix[0]).all() and (
        matrix @ matrix[0] <= upper_bounds
    ).all()
    top_k = va_file.best(0, matrix[0], lower_bounds, upper_bounds, 5)
    assert [score for _, score in top_k] == sorted(
        matrix[1:] @ matrix[0], reverse=True
    )[:5]
    assert va_file.n_read < 500


@pytest.mark.parametrize("cell_bits", range(1, 9))
def test_packed_cells_have_expected_size_and_round_trip_in_any_order(cell_bits):
    cells = QuantizationCells.of(
        np.random.default_rng(5).integers(-999, 999, (400, 7)), cell_bits
    )
    packed = pa.table(cells.packed(cell_bits))
    assert {len(cell_bytes) for cell_bytes in packed["cells"].to_pylist()} == {
        math.ceil(7 * cell_bits / 8)
    }
    unpacked = QuantizationCells.unpacked(packed.take(np.arange(400)[::-1]), cell_bits)
    assert (unpacked.marks == cells.marks).all() and (
        unpacked.numbers == cells.numbers[::-1]
    ).all()


def test_scan_skips_exact_vectors_and_prunes_most_blocks(spark, no_broadcast):
    vectors = list(
        enumerate(np.random.default_rng(6).integers(-99, 99, (2000, 8)).tolist())
    )
    index = VectorIndex(make_df(spark, VECTORS_SCHEMA, *vectors), block_size=400)
    candidate_blocks_df = index.visits(make_df(spark, VECTORS_SCHEMA, *vectors[:10]), 2)
    plan = get_physical_plan(candidate_blocks_df)
    assert "struct<block:int,vec_id:bigint,cells:binary,marks:binary>" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert candidate_blocks_df.count() < 10 * 40 / 4
    for queries in (vectors[:10], [(-1, [0] * 8), (-2, [3] * 20)]):
        assert collect_sorted_rows(
            index.search(make_df(spark, VECTORS_SCHEMA, *queries), 2)
        ) == brute_force_search(queries, vectors, 2)


@pytest.mark.parametrize("k", [1, 3, 9])
def test_search_handles_blocks_smaller_than_k_and_mixed_dimensions(spark, k):
    vectors = [
        (1, [90, 2]),
        (2, [3]),
        (3, []),
        (4, [-1, 0, 9]),
        (5, [1, 1]),
        (6, [1, 1]),
        (7, [-4, -4]),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, *vectors)
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, k, block_size=4)
    ) == brute_force_search(vectors, vectors, k)


def test_search_handles_edge_case_vectors(spark):
    valid = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1, 0, 9]),
        (5, [1, 1]),
        (5, [1, 1]),
        (5, [0, 4]),
    ]
    invalid = [(None, [9, 9]), (6, None), (7, [1, None]), (8, [2**40, 0])]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, *valid, *invalid)
    )
    empty_df = make_df(spark, VECTORS_SCHEMA)
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 9)
    ) == brute_force_search(valid[:5] + valid[6:], valid, 9)
    assert (
        top_inner_products(vectors_df, empty_df, 3).isEmpty()
        and top_inner_products(empty_df, vectors_df, 3).isEmpty()
    )


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings_df = make_df(
        spark, "embedding array<float>", [0.5, -0.001, None, math.nan, -math.inf, 1e30]
    )
    assert collect_sorted_rows(
        embeddings_df.select(to_fixed_point("embedding", 256))
    ) == [([128, -1, None, None, None, None],)]


def test_nearest_embeddings_match_brute_force_without_join(spark, small):
    stored = read_parquet_rows(small, "embeddings")
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in stored
    ]
    result_df = nearest_embeddings(spark, small)
    assert collect_sorted_rows(result_df) == brute_force_search(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_nearest_embeddings_match_reference_sql_on_edge_case_rows(
    spark, small, tmp_path
):
    stored = pq.read_table(f"{small}/embeddings.parquet")
    edge_cases = [None, [], [0.5], [0.5, None], [math.nan], [math.inf], [0.0] * 64]
    extra_rows = [
        {"vec_id": 10_000 + 50 * n, "embedding": vector}
        for n, vector in enumerate(edge_cases)
    ] + [{"embedding": [9.0]}]
    embeddings = pa.concat_tables(
        [stored, stored[:3], pa.Table.from_pylist(extra_rows, stored.schema)]
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    with duckdb.connect() as connection:
        expected = (
            connection.register("embeddings", embeddings)
            .sql(NEAREST_EMBEDDINGS_SQL)
            .to_arrow_table()
        )
    assert_same_table(nearest_embeddings(spark, str(tmp_path)), expected)
