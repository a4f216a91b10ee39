"""Tests that batch jobs produce the same tables after crashes, reruns and out-of-order input."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import day

from surveil.catalog import JOBS
from surveil.plans.ingest.registry import read_deduplicated_cases
from surveil.plans.rates.master import read_cells, read_master
from surveil.plans.revisions.case_updates import CaseTable, read_updates
from surveil.plans.runs.full_run import (
    UnfinishedStageError,
    full_run_with_restart,
    get_published_path,
)
from surveil.schemas import MASTER_SCHEMA
from surveil.sources.audit import read_audit_log
from surveil.sources.batches import BUCKET_COLUMN
from surveil.sources.store import Store
from tests.awkward import make_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    buckets_read,
    write_data_folder,
    make_reports,
    collect_sorted_rows,
    run_sql,
    run_specification,
    crash_after_writing,
)

MONDAY = datetime(2024, 7, 1, 2)
TUESDAY = datetime(2024, 7, 2, 2)


def test_full_run_recovers_from_crash_in_every_stage(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    for table in (
        "discharges_clean",
        "registry_clean",
        "master_incidence",
        "chart_series",
    ):
        with crash_after_writing(table), pytest.raises(SimulatedCrash):
            full_run_with_restart(spark, awkward, output_dir, MONDAY)
        with pytest.raises(UnfinishedStageError):
            get_published_path(spark, output_dir, MONDAY, table)

    for _ in range(2):
        counts_df = full_run_with_restart(spark, awkward, output_dir, MONDAY)
        assert_same_table(
            counts_df, run_specification(awkward, "full_run_with_restart")
        )
    spec_by_table = {
        "discharges_clean": "ingest_discharges",
        "registry_clean": "ingest_registry",
        "master_incidence": "master_incidence",
        "chart_series": "condition_chart_series",
        "annual_trend": "annual_case_trend",
    }
    for table, spec_name in spec_by_table.items():
        stored_df = spark.read.parquet(
            get_published_path(spark, output_dir, MONDAY, table)
        )
        expected = run_specification(awkward, spec_name)
        assert sorted(stored_df.columns) == sorted(expected.column_names)
        assert_same_table(stored_df.select(*expected.column_names), expected)
    start_counts_df = (
        read_audit_log(spark, output_dir)
        .filter("event = 'start'")
        .groupBy("stage")
        .count()
    )
    assert dict(collect_sorted_rows(start_counts_df)) == {
        "discharges": 2,
        "registry": 2,
        "rates": 2,
        "summaries": 2,
    }
    with pytest.raises(UnfinishedStageError):
        get_published_path(spark, output_dir, TUESDAY, "master_incidence")


def test_analyses_accept_run_output_as_input(spark, awkward, tmp_path):
    full_run_with_restart(spark, awkward, str(tmp_path))
    (run_dir,) = (tmp_path / "runs").iterdir()
    for job in (
        "diagnosis_chapter_rates",
        "age_adjusted_incidence",
        "suspected_duplicate_cases",
    ):
        assert_same_table(
            JOBS[job](spark, str(run_dir)), run_specification(awkward, job)
        )
    for table, partition_prefix in {
        "discharges_clean": "admit",
        "registry_clean": "report",
    }.items():
        assert (run_dir / table / f"{partition_prefix}_year=2021").is_dir()
    for read in (read_cells, read_master):
        assert {
            Path(file).parts[-3] for file in read(spark, str(run_dir)).inputFiles()
        } == {"master_incidence"}
    for job in ("condition_summary", "annual_case_trend"):
        assert_same_table(
            JOBS[job](spark, str(run_dir)), run_specification(awkward, job)
        )
    assert JOBS["care_episodes"](spark, write_data_folder(run_dir)).isEmpty()


def test_merge_handles_overlapping_replayed_interrupted_and_out_of_order_batches(
    spark, awkward, tmp_path
):
    store = Store(spark, str(tmp_path))
    updates_df = read_updates(spark, awkward)
    CaseTable(store).add_cases(read_deduplicated_cases(spark, awkward))
    newer_df = updates_df.filter(day("updated_at") >= 2)
    older_df = updates_df.filter(day("updated_at") <= 2)
    with crash_after_writing("received_updates"), pytest.raises(SimulatedCrash):
        CaseTable(store).merge(newer_df)
    table = CaseTable(store)
    for batch_df in (newer_df, older_df, newer_df):
        table.merge(batch_df)

    assert_same_table(
        table.cases.read(), run_specification(awkward, "apply_case_updates")
    )
    ignored_updates_sql = """
        SELECT DISTINCT update_id,
               if(change_type IN ('amend', 'retract'), 'unknown_case', 'unknown_change_type') AS reason
        FROM case_updates u
        WHERE change_type NOT IN ('amend', 'retract')
              OR NOT EXISTS (FROM disease_registry r WHERE r.case_id = u.case_id)
    """
    assert_same_table(
        table.quarantine.read().select("update_id", "reason"),
        run_sql(awkward, ignored_updates_sql),
    )


def test_restatement_is_idempotent_and_matches_full_rebuild(spark, awkward, tmp_path):
    corrected_cases = [
        {
            **case,
            "patient_sex": case["sex"],
            "patient_age": None,
            "report_date": str(case["report_date"]),
        }
        for case in run_specification(awkward, "apply_case_updates").to_pylist()
    ]
    populations = run_sql(awkward, "SELECT * FROM population_denominators").to_pylist()
    rebuilt_dir = write_data_folder(
        tmp_path / "rebuilt",
        disease_registry=corrected_cases,
        population_denominators=populations,
    )
    files_per_run = []
    for _ in range(2):
        JOBS["restate_incidence"](spark, awkward, f"{tmp_path}/out")
        stored_df = spark.read.parquet(f"{tmp_path}/out/master_restated")
        assert_same_table(
            stored_df.drop(BUCKET_COLUMN),
            run_specification(rebuilt_dir, "master_incidence"),
        )
        files_per_run.append(sorted(stored_df.inputFiles()))
    assert files_per_run[0] == files_per_run[1]


@pytest.mark.parametrize(
    ("job", "table"),
    [("apply_case_updates", "ignored_updates"), ("merge_discharge_files", None)],
)
def test_incremental_run_matches_fresh_run(spark, awkward, tmp_path, job, table):
    def is_in_initial_load(name: str, index: int, row) -> bool:
        return row[0] > "b" if name == "discharge_file_lines" else index % 2 == 1

    tables = make_edge_case_tables().items()
    initial_tables = {
        name: [
            row
            for index, row in enumerate(rows)
            if is_in_initial_load(name, index, row)
        ]
        for name, rows in tables
    }
    JOBS[job](
        spark,
        write_data_folder(tmp_path / "earlier", **initial_tables),
        f"{tmp_path}/out",
    )
    assert_same_table(
        JOBS[job](spark, awkward, f"{tmp_path}/out"),
        JOBS[job](spark, awkward, f"{tmp_path}/fresh"),
    )
    if table:
        assert_same_table(
            *[
                spark.read.parquet(f"{tmp_path}/{output_dir}/{table}")
                for output_dir in ("out", "fresh")
            ]
        )


def test_small_update_batch_reads_one_bucket_per_table(spark, tmp_path):
    update = (1, "CASE7", datetime(2021, 4, 1), "amend", None, "Yes")
    data_dir = write_data_folder(
        tmp_path, disease_registry=make_reports(*[{}] * 40), case_updates=[update]
    )
    table = CaseTable(Store(spark, f"{tmp_path}/out"))
    table.add_cases(read_deduplicated_cases(spark, data_dir))
    with buckets_read() as bucket_counts:
        table.merge(read_updates(spark, data_dir))
    assert bucket_counts == {
        "reported_cases": 1,
        "received_updates": 1,
        "current_cases": 1,
    }
    assert collect_sorted_rows(
        table.cases.read().filter("died_bin = 1"), "case_id"
    ) == [("CASE7",)]


def test_only_year_partitions_with_late_reports_are_rewritten(spark, tmp_path):
    late = {"report_date": "2020-12-31"}
    on_time = {**late, "received_at": datetime(2020, 12, 31, 23, 59)}
    data_dir = write_data_folder(
        tmp_path,
        disease_registry=make_reports(
            {}, late, on_time, {**on_time, "condition_name": "Vibrio"}
        ),
    )
    JOBS["refresh_closed_years"](spark, data_dir, f"{tmp_path}/out")

    table_dir = tmp_path / "out" / "master_by_year"
    initial_mtime_ns = (table_dir / "_SUCCESS").stat().st_mtime_ns
    rewritten_partitions = {
        file.parent.name
        for file in table_dir.glob("*/*.parquet")
        if file.stat().st_mtime_ns > initial_mtime_ns
    }
    assert rewritten_partitions == {"year=2020"}
    stored_df = Store(spark, f"{tmp_path}/out").read("master_by_year", MASTER_SCHEMA)
    assert_same_table(stored_df, run_specification(data_dir, "master_incidence"))
