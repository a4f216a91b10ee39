"""Tests for CSV exports, republished summaries, and reconciliation of published counts."""

import csv
from unittest.mock import patch

import pyarrow as pa
import pytest

from surveil.catalog import JOBS
from surveil.plans.ingest.registry_files import load_registry_files
from surveil.schemas import REGISTRY_FIELDS
from surveil.sources.audit import Run, read_audit_log
from surveil.sources.store import Store
from tests.support import (
    SimulatedCrash,
    make_bills,
    write_data_folder,
    make_reports,
    collect_sorted_rows,
    run_specification,
)

RUN_TIMESTAMP = "2024-07-01 06:00:00"


def read_csv_rows(folder) -> list[dict]:
    files = sorted(folder.glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_bytes().decode().splitlines(keepends=True))
    ]


@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_control_totals_match_reference_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    finding_columns = ["check", "n_affected", "action"]
    excluded_columns = {
        "ingest_discharges": ["county_fips", "row_no"],
        "ingest_registry": ["row_no"],
    }
    excluded_columns |= {
        "master_incidence": [],
        "county_year_rates": [],
        "condition_summary": [],
    }
    tables = {
        name: run_specification(data_dir, name).drop_columns(columns)
        for name, columns in excluded_columns.items()
    }
    report_columns = {
        "discharge_quality_report": ["dataset", *finding_columns],
        "registry_quality_report": [*finding_columns, "dataset"],
    }
    for name, column_order in report_columns.items():
        report = run_specification(data_dir, name).select(column_order)
        tables[name] = report.append_column(
            "run_timestamp", [[RUN_TIMESTAMP] * len(report)]
        )

    expected = []
    for name, table in tables.items():
        for position, field in enumerate(table.schema, 1):
            is_numeric = pa.types.is_integer(field.type) or pa.types.is_floating(
                field.type
            )
            values = sorted(
                set(
                    map(
                        float if is_numeric else str,
                        table[field.name].drop_null().to_pylist(),
                    )
                )
            )
            min_max = (values[0], values[-1]) if values else (None, None)
            min_max = (*min_max, None, None) if is_numeric else (None, None, *min_max)
            counts = len(table), table[field.name].null_count, len(values)
            expected.append((name, field.name, position, *counts, *min_max))
    assert collect_sorted_rows(JOBS["hand_off_run_as_csv"](spark, data_dir)) == sorted(
        expected
    )


def test_failed_export_preserves_previous_output_without_rerunning_stages(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path,
        hospital_discharges=make_bills({}),
        disease_registry=make_reports({"source_lab": ' "A",\nB'}),
    )
    JOBS["hand_off_run_as_csv"](spark, data_dir, f"{tmp_path}/out")
    with patch.object(
        Store, "write_csv", side_effect=[None, SimulatedCrash]
    ), pytest.raises(SimulatedCrash):
        JOBS["hand_off_run_as_csv"](spark, data_dir, f"{tmp_path}/out")
    (case,) = read_csv_rows(tmp_path / "out" / "delivery" / "ingest_registry")
    assert (case["report_date"], case["county_fips"], case["source_lab"]) == (
        "2021-03-10",
        "01001",
        ' "A",\nB',
    )
    assert (
        read_audit_log(spark, f"{tmp_path}/out").filter("event = 'start'").count() == 4
    )


def test_retracted_condition_is_removed_from_published_summary(spark, tmp_path):
    retraction = (1, "CASE2", make_reports({})[0]["received_at"], "retract")
    data_dir = write_data_folder(
        tmp_path,
        disease_registry=make_reports({}, {"condition_name": "Vibrio"}),
        case_updates=[retraction],
    )
    metrics = JOBS["republish_summaries"](spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(
        metrics.filter("measure = 'total_cases'"),
        "edition",
        "county_fips",
        "condition_name",
        "value",
    ) == [
        ("corrected", None, "Salmonella", 1.0),
        ("corrected", "01001", None, 1.0),
        ("first", None, "Salmonella", 1.0),
        ("first", None, "Vibrio", 1.0),
        ("first", "01001", None, 2.0),
    ]
    assert [
        row["condition_name"]
        for row in read_csv_rows(tmp_path / "out" / "condition_summary")
    ] == ["Salmonella"]


def test_reconciliation_classifies_reports_for_both_outputs_and_detects_stale_table(
    spark, tmp_path
):
    overrides = [
        {},
        {"county_fips": "1001"},
        {"county_fips": "02002"},
        {"case_id": None},
        {"report_date": "2019-01-01"},
    ]
    populations = [("01001", 2021, 50), ("01001", 2019, 0)]
    output_dir = f"{tmp_path}/out"
    old_data_dir, new_data_dir = (
        write_data_folder(
            tmp_path / str(n),
            disease_registry=make_reports(*overrides[:n]),
            population_denominators=populations,
        )
        for n in (1, 5)
    )
    JOBS["study_period_incidence"](spark, old_data_dir, output_dir)
    assert collect_sorted_rows(
        JOBS["reconcile_published_counts"](spark, new_data_dir, output_dir),
        "year",
        "master_fate",
        "study_fate",
    ) == [
        (2019, "no_rate", "outside_period"),
        (2021, "no_case_id", "kept"),
        (2021, "no_rate", "no_denominator"),
        (2021, "rated", "invalid_county"),
        (2021, "rated", "kept"),
    ]
    discrepancies = spark.read.parquet(f"{output_dir}/unexplained_differences")
    assert collect_sorted_rows(discrepancies) == [
        ("study_period_incidence", 2021, "Salmonella", 1, 2)
    ]


def test_load_registry_files_numbers_records_and_audits_malformed_records(
    spark, tmp_path
):
    folder = tmp_path / "files"
    header = ",".join(REGISTRY_FIELDS)
    folder.mkdir()
    # The malformed records are synthetic.
    (folder / "a.csv").write_text(
        f'{header}\n007,,"see,\nnote"{"," * 8}\ncut\nNA{"," * 10}\nEND\n'
    )
    (folder / "b.csv").write_text(f"{header}\n B{',' * 10}\n{',' * 11}\n")
    records = load_registry_files(Run.open(spark, f"{tmp_path}/out"), str(folder))
    assert collect_sorted_rows(
        records, "file_name", "record_no", "case_id", "condition_name"
    ) == [
        ("a.csv", 1, "007", "see,\nnote"),
        ("a.csv", 3, None, None),
        ("b.csv", 1, " B", None),
    ]
    counts = read_audit_log(spark, f"{tmp_path}/out").filter("event = 'count'")
    assert collect_sorted_rows(counts, "metric", "value") == [
        ("records_broken", 3),
        ("records_loaded", 3),
    ]
