"""Tests that every job with a SQL specification returns exactly the same result as that query."""

from collections.abc import Callable

import pytest

from surveil.catalog import JOBS
from surveil.specifications import statements
from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_concurrently,
    run_specification,
)

JOBS_WITH_SPECIFICATIONS = [name for name in JOBS if name in statements()]
SLOW_OPERATORS = ["CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"]


@pytest.fixture(scope="module")
def outcome(spark, request, tiny, awkward) -> Callable:
    """Provide the actual result, physical plan and expected result for each selected test case."""

    def run(name: str, folder: str) -> tuple:
        data_dir = {"tiny": tiny, "awkward": awkward}[folder]
        result_df = JOBS[name](spark, data_dir)
        return (
            result_df.toArrow(),
            get_physical_plan(result_df),
            run_specification(data_dir, name),
        )

    return run_concurrently(request, run)


@pytest.mark.parametrize("folder", ["tiny", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATIONS)
def test_job_matches_specification(outcome, name, folder):
    result, plan, expected = outcome(name=name, folder=folder)
    assert_same_table(result, expected)
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []


@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATIONS)
def test_specification_returns_rows_for_edge_case_tables(awkward, name):
    assert run_specification(awkward, name).num_rows > 0


@pytest.mark.parametrize(
    "name",
    [
        "flag_duplicate_discharges",
        "resubmission_conflicts",
        "read_discharge_files",
        "audit_quality_drift",
    ],
)
def test_salted_joins_match_specification(spark, no_broadcast, awkward, name):
    assert_same_table(JOBS[name](spark, awkward), run_specification(awkward, name))


@pytest.mark.parametrize(
    "name",
    [
        "full_run_with_restart",
        "combined_quality_report",
        "missing_token_profile",
        "qc_missing_counts",
        "stream_weekly_counts",
    ],
)
def test_job_matches_specification_on_empty_tables(spark, empty, name):
    assert_same_table(JOBS[name](spark, empty), run_specification(empty, name))
