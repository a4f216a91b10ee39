"""Regression tests for the physical plan properties that the core jobs need to scale."""

import re

from surveil.plans.ingest.discharges import (
    discharge_findings,
    read_bills,
    read_stays,
    standardize_stays,
)
from surveil.plans.ingest.registry import read_cases
from surveil.plans.rates.master import read_cells, read_master
from tests.support import get_physical_plan

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
HUGE_METHOD_BYTES = 8000


def test_registry_cleaning_avoids_shuffle(spark, tiny):
    assert "Exchange" not in get_physical_plan(read_cases(spark, tiny))


def test_read_cells_parses_once_and_shuffles_once_after_partial_aggregation(
    spark, tiny
):
    plan = get_physical_plan(read_cells(spark, tiny))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )
    assert plan.count("initcap(") == 1
    assert not re.search(r"FileScan parquet \[[^]]*(source_lab|patient_age)", plan)


def test_small_denominator_table_is_auto_broadcast(spark, tiny):
    assert "BroadcastHashJoin" in get_physical_plan(read_master(spark, tiny))


def test_stays_are_partially_deduplicated_before_single_shuffle(spark, tiny):
    plan = get_physical_plan(read_stays(spark, tiny).select("facility_id"))
    assert plan.count("Exchange") == 1 and re.search(
        r"WindowGroupLimit .* Partial", plan[plan.index("Exchange") :]
    )
    assert not re.search(r"FileScan parquet \[[^]]*secondary_dx_icd10", plan)


def test_all_discharge_checks_share_one_scan(spark, tiny):
    assert (
        get_physical_plan(discharge_findings(read_bills(spark, tiny))).count("FileScan")
        == 1
    )


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, tiny, capsys):
    for cleaned in (
        read_cases(spark, tiny),
        standardize_stays(read_bills(spark, tiny)),
    ):
        cleaned.explain("codegen")
        assert (
            0
            < max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            < HUGE_METHOD_BYTES
        )
