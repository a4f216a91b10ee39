"""Compare DataFrame operators with brute-force results, covering skewed keys, null keys and small block sizes."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, count_if, desc, expr, spark_partition_id, when
from surveil.operators.dedupe import (
    flag_duplicates,
    keep_first,
    keep_first_with_count,
    top_per_group,
)
from surveil.operators.graph import connected_components, resolve_successor_chains
from surveil.operators.grid import cross_join_levels
from surveil.operators.intervals import with_spell_start
from surveil.operators.nulls import nullify_missing_tokens, drop_null_keys
from surveil.operators.ordered import previous_value, running_total, trailing_sums
from surveil.operators.profile import (
    describe_by,
    distinct_counts,
    frequency_table,
    missing_counts,
    value_counts,
)
from surveil.operators.quality import Check, quality_report
from surveil.operators.skew import Lookup
from tests.support import make_df, get_physical_plan, collect_sorted_rows, setting

DUPLICATE_ROWS = [
    ("a", 3, "late"),
    ("a", 1, None),
    ("a", 2, "mid"),
    (None, 5, "y"),
    (None, 4, "x"),
    ("", 7, "e"),
    ("b", 6, "z"),
]
EXPECTED_FIRST_ROWS = [(None, 4, "x"), ("", 7, "e"), ("a", 1, None), ("b", 6, "z")]


@pytest.fixture
def copies(spark):
    return make_df(spark, "key string, row_no long, value string", *DUPLICATE_ROWS)


@pytest.mark.parametrize("partitions", [1, 7])
def test_keep_first_ignores_partitioning_and_is_idempotent(copies, partitions):
    deduplicated = keep_first(copies.repartition(partitions), ["key"], ["row_no"])
    assert (
        collect_sorted_rows(deduplicated)
        == collect_sorted_rows(keep_first(deduplicated, ["key"], ["row_no"]))
        == EXPECTED_FIRST_ROWS
    )
    with_counts = keep_first_with_count(
        copies.repartition(partitions), ["key"], "row_no"
    )
    assert collect_sorted_rows(with_counts) == [
        (*row, n) for row, n in zip(EXPECTED_FIRST_ROWS, [2, 1, 3, 1], strict=True)
    ]


def test_top_per_group(copies):
    top = top_per_group(
        copies.filter("key = 'a'"), ["key"], [desc("row_no")], 2, "position"
    )
    assert collect_sorted_rows(top, "position", "row_no") == [(1, 3), (2, 2)]


def test_flag_duplicates(copies):
    flagged = collect_sorted_rows(
        flag_duplicates(copies, ["key"], "row_no"),
        "row_no",
        "is_duplicate",
        "kept_row_no",
        "n_copies",
    )
    assert flagged == [
        (1, 0, 1, 3),
        (2, 1, 1, 3),
        (3, 1, 1, 3),
        (4, 0, 4, 2),
        (5, 1, 4, 2),
        (6, 0, 6, 1),
        (7, 0, 7, 1),
    ]


def test_null_tokens_match_whole_fields_exactly(spark):
    df = make_df(spark, "text string", "NA", "na", " NA", "", "it's", "a\\b", None)
    assert collect_sorted_rows(nullify_missing_tokens(df, ["text"]).dropna()) == [
        (" NA",),
        ("a\\b",),
        ("it's",),
        ("na",),
    ]
    assert collect_sorted_rows(
        nullify_missing_tokens(df, ["text"], ["it's", "a\\b"]).dropna()
    ) == [("",), (" NA",), ("NA",), ("na",)]


def test_drop_null_keys(copies):
    assert collect_sorted_rows(
        drop_null_keys(copies, ["key", "value"], "row_no"), "row_no"
    ) == [(2,), (3,), (6,), (7,)]


def _make_skewed_inputs(spark):
    df = spark.range(6000).withColumn("key", when(col("id") % 10 == 0, col("id")))
    return df, Lookup(df.groupBy("key").count(), ["key"])


def test_small_lookup_join_avoids_shuffle(spark):
    df, lookup = _make_skewed_inputs(spark)
    assert lookup.fits_broadcast
    assert "hashpartitioning" not in get_physical_plan(lookup.join(df, spread_by="id"))


@pytest.mark.parametrize("counts", [None, "count"])
def test_large_lookup_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, counts
):
    df, lookup = _make_skewed_inputs(spark)
    joined = lookup.join(df, spread_by="id", counts=counts).withColumn(
        "task", spark_partition_id()
    )
    assert "Broadcast" not in get_physical_plan(joined)
    result = collect_sorted_rows(joined, "id", "count", "task")
    assert [row[:2] for row in result] == [
        (n, 5400 if n % 10 else 1) for n in range(6000)
    ]
    assert max(Counter(partition_id for *_, partition_id in result).values()) < 3000


@pytest.mark.parametrize("max_inline", [2, 100])
def test_cross_join_levels(spark, max_inline):
    counties = make_df(spark, "county string", "a", "b", None)
    years = make_df(spark, "year int", 1, 2, 2, 3)
    assert collect_sorted_rows(cross_join_levels(counties, years, max_inline)) == list(
        product([None, "a", "b"], [1, 2, 3])
    )
    assert cross_join_levels(counties, years.limit(0), max_inline).count() == 0


def test_running_total_accumulates_across_range_partitions(spark, no_broadcast):
    df = spark.range(500).withColumn("key", when(col("id") % 5 == 0, "rare"))
    totals = running_total(df, ["key"], [desc("id")], col("id"), "total")
    for key in ("rare", None):
        ids = [n for n in reversed(range(500)) if (n % 5 == 0) == (key == "rare")]
        expected = sorted(
            (n, total, sum(ids)) for n, total in zip(ids, accumulate(ids), strict=True)
        )
        assert (
            collect_sorted_rows(
                totals.filter(col("key").eqNullSafe(key)), "id", "total", "group_total"
            )
            == expected
        )


@pytest.fixture
def sparse_series():
    rng = random.Random(1)
    positions = {"dense": range(1, 150), "sparse": sorted(rng.sample(range(1000), 40))}
    return {
        key: [(n, rng.choice([None] * 5 + [n])) for n in indices]
        for key, indices in positions.items()
    }


def _make_series_df(spark, series):
    return make_df(
        spark,
        "key string, n long, value long",
        *[(key, *row) for key, rows in series.items() for row in rows],
    )


@pytest.mark.parametrize("block_size", [1, 4, 16, 10_000])
def test_previous_value_across_block_boundaries(spark, sparse_series, block_size):
    expected = [
        (
            key,
            n,
            next(
                (value for _, value in reversed(rows[:index]) if value is not None),
                None,
            ),
        )
        for key, rows in sparse_series.items()
        for index, (n, _) in enumerate(rows)
    ]
    result = previous_value(
        _make_series_df(spark, sparse_series),
        ["key"],
        "n",
        "value",
        "before",
        block_size,
    )
    assert collect_sorted_rows(result, "key", "n", "before") == expected


@pytest.mark.parametrize("block_size", [1, 4, 16, 10_000])
def test_trailing_sums_across_block_boundaries(spark, sparse_series, block_size):
    expected = [
        (
            key,
            n,
            (
                sum(prev_n for prev_n, _ in rows[max(index - 3, 0) : index])
                if index
                else None
            ),
        )
        for key, rows in sparse_series.items()
        for index, (n, _) in enumerate(rows)
    ]
    result = trailing_sums(
        _make_series_df(spark, sparse_series),
        ["key"],
        "n",
        {"total": col("n")},
        3,
        block_size,
    )
    assert collect_sorted_rows(result, "key", "n", "total") == expected


def test_nested_interval_does_not_split_spell(spark):
    day_ranges = [(1, 10), (2, 3), (11, 12), (14, 14), (14, 15)]
    intervals = make_df(
        spark,
        "key int, first date, last date",
        *[(0, date(2021, 1, start), date(2021, 1, end)) for start, end in day_ranges],
    )
    spells = with_spell_start(intervals, ["key"], "first", "last", max_gap=1)
    assert [
        start.day for _, start in collect_sorted_rows(spells, "first", "spell_start")
    ] == [1, 1, 1, 14, 14]


def _collect_component_sets(components) -> set[frozenset]:
    node_labels = collect_sorted_rows(components)
    return {
        frozenset(node for node, label in node_labels if label == component)
        for _, component in node_labels
    }


@pytest.mark.parametrize("edges_per_batch", ["1", "10000"])
def test_connected_components_on_chain_star_and_cycle_graphs(spark, edges_per_batch):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(300, leaf) for leaf in range(301, 400)],
    ]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600), (700, None)]
    expected = {
        frozenset(range(200)),
        frozenset(range(300, 400)),
        frozenset(range(500, 503)),
    }
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch
    ):
        assert (
            _collect_component_sets(
                connected_components(make_df(spark, "x int, y int", *edges))
            )
            == expected
        )


def test_connected_components_without_broadcasts(spark, no_broadcast):
    edges = make_df(
        spark,
        "x string, y string",
        ("a", "b"),
        ("c", "b"),
        ("c", "d"),
        ("e", "d"),
        ("y", "z"),
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        assert _collect_component_sets(connected_components(edges)) == {
            frozenset("abcde"),
            frozenset("yz"),
        }


def test_resolve_successor_chains_finds_terminal_nodes_and_flags_cycles(spark):
    successors = [(n, n + 1) for n in range(20)] + [
        (50, 51),
        (51, 52),
        (52, 53),
        (53, 51),
        (60, 60),
    ]
    expected = [(n, 20, False) for n in range(20)] + [
        (n, n, True) for n in (50, 51, 52, 53, 60)
    ]
    assert (
        collect_sorted_rows(
            resolve_successor_chains(make_df(spark, "old int, new int", *successors))
        )
        == expected
    )


def test_quality_report_includes_omits_or_renames_passing_checks(spark):
    def build_checks(condition):
        affected_count = count_if(expr(condition))
        return [
            Check("always", "fix", affected_count),
            Check("optional", "fix", affected_count, only_if_found=True),
            Check("renamed", "fix", affected_count, when_clean=("sound", "nothing")),
        ]

    df = make_df(spark, "n int", 1, 2, None)
    expected_findings = [
        ("set", name, 1, "fix", 3) for name in ("always", "optional", "renamed")
    ]
    assert (
        collect_sorted_rows(quality_report(df, "set", build_checks("n = 1")))
        == expected_findings
    )
    assert collect_sorted_rows(quality_report(df, "set", build_checks("n = 9"))) == [
        ("set", "always", 0, "fix", 3),
        ("set", "sound", 0, "nothing", 3),
    ]


def test_profiling_statistics(spark):
    df = make_df(
        spark, "kind string, n int", ("b", 1), ("b", 3), ("B", 5), (None, None)
    )
    assert collect_sorted_rows(
        frequency_table(value_counts(df, ["kind"])).drop("variable")
    ) == [
        (None, 1, 25.0, 1, 25.0),
        ("B", 1, 25.0, 2, 50.0),
        ("b", 2, 50.0, 4, 100.0),
    ]
    assert collect_sorted_rows(describe_by(df, ["kind"], ["n"]).drop("variable")) == [
        (None, 0, None, None, None, None),
        ("B", 1, 5.0, None, 5.0, 5.0),
        ("b", 2, 2.0, pytest.approx(2**0.5), 1.0, 3.0),
    ]
    assert collect_sorted_rows(missing_counts(df, ["n"])) == [("n", 3, 1)]
    for exact in (True, False):
        assert collect_sorted_rows(distinct_counts(df, ["kind", "n"], exact)) == [
            (2, 3)
        ]
