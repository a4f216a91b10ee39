"""Tests for hand-calculated rates, cross-table invariants and published output files."""

import csv
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from surveil.catalog import JOBS
from surveil.plans.ingest.denominators import read_denominators
from surveil.plans.ingest.registry import read_cases
from surveil.plans.rates.master import (
    build_master,
    summarize_conditions,
    summarize_county_years,
)
from surveil.sources.audit import read_audit_log
from tests.support import (
    assert_same_table,
    write_data_folder,
    make_df,
    make_reports,
    collect_sorted_rows,
    run_specification,
)


def read_csv_rows(directory) -> list[dict]:
    files = sorted(directory.glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_bytes().decode().splitlines(keepends=True))
    ]


def test_master_table_matches_hand_calculated_values(spark, tmp_path):
    valid_reports = [
        {"died": "Yes", "outbreak_id": "OB1"},
        {"hospitalized": "Unknown"},
        *[{"hospitalized": "No"}] * 14,
    ]
    malformed_reports = [
        {"county_fips": "02002", "case_id": None, "hospitalized": None},
        {"county_fips": None},
        {"report_date": "x"},
    ]
    populations = [("1001", 2021, 35_594), ("01001", 2021, 30_000)]
    data_dir = write_data_folder(
        tmp_path,
        disease_registry=make_reports(*valid_reports, *malformed_reports),
        population_denominators=populations,
    )

    assert collect_sorted_rows(
        JOBS["master_incidence"](spark, data_dir, f"{tmp_path}/out")
    ) == [
        ("01001", 2021, "Salmonella", 16, 1.0, 1, 1.0, 0, 1, 35_594, 44.95, 6.2, 6.25),
        ("02002", 2021, "Salmonella", 0, 0.0, 1, 0.0, 0, 0, None, None, None, None),
    ]
    warnings_df = read_audit_log(spark, f"{tmp_path}/out").filter("event = 'warning'")
    assert collect_sorted_rows(warnings_df, "metric", "value") == [
        ("cells_without_denominator", 1)
    ]


def test_master_reuses_registry_ingested_in_same_run(spark, tmp_path):
    one_report_dir, two_reports_dir = (
        write_data_folder(tmp_path / str(n), disease_registry=make_reports(*[{}] * n))
        for n in (1, 2)
    )
    run_time = datetime(2024, 7, 1)
    JOBS["ingest_registry"](spark, one_report_dir, f"{tmp_path}/out", run_time)
    assert collect_sorted_rows(
        JOBS["master_incidence"](spark, two_reports_dir, f"{tmp_path}/out", run_time),
        "case_count",
    ) == [(1,)]


def test_summaries_match_hand_calculated_values(spark):
    master_df = make_df(
        spark,
        "county_fips string, year int, condition_name string, case_count long, hospitalized_n double, died_n double, "
        "population_total long, incidence_rate_100k double",
        ("01001", 2020, "Vibrio", 3, 1.0, 0.0, 35_594, 8.43),
        ("01001", 2020, "Listeria", 1, 0.0, 0.0, 35_594, 2.81),
        ("01002", 2020, "Vibrio", 2, 1.0, 0.0, 71_000, 2.82),
        ("01003", 2020, "Vibrio", 89, 32.0, 5.0, None, None),
    )
    assert collect_sorted_rows(summarize_county_years(master_df))[0] == (
        "01001",
        2020,
        4,
        35_594,
        1.0,
        0.0,
        11.24,
    )
    assert collect_sorted_rows(summarize_conditions(master_df))[1] == (
        "Vibrio",
        94,
        34.0,
        5.0,
        3,
        5.62,
        36.2,
        5.32,
    )


def test_master_does_not_depend_on_partitioning(spark, no_broadcast, awkward):
    master_df = build_master(
        read_cases(spark, awkward).repartition(7), read_denominators(spark, awkward)
    )
    assert_same_table(master_df, run_specification(awkward, "master_incidence"))


def test_expected_and_observed_case_totals_match(spark, tiny):
    totals_df = (
        JOBS["standardized_incidence_ratio"](spark, tiny)
        .groupBy("condition_name")
        .sum("observed", "expected")
    )
    _, observed, expected = zip(*collect_sorted_rows(totals_df), strict=True)
    assert observed == pytest.approx(expected)


def test_published_rows_are_sorted_across_part_files(
    spark, no_broadcast, awkward, tmp_path
):
    JOBS["county_year_rates"](spark, awkward, str(tmp_path))
    JOBS["condition_summary"](spark, awkward, str(tmp_path))
    counties = [
        (row["county_fips"], int(row["year"]))
        for row in read_csv_rows(tmp_path / "county_year_rates")
    ]
    conditions = [
        (-int(row["total_cases"]), row["condition_name"])
        for row in read_csv_rows(tmp_path / "condition_summary")
    ]
    assert len(list(tmp_path.glob("county_year_rates/*.csv"))) > 1
    assert (
        counties == sorted(counties)
        and conditions == sorted(conditions)
        and len(conditions) > 10
    )


def test_public_release_suppresses_small_counts(spark, awkward, tmp_path):
    JOBS["public_release_table"](spark, awkward, str(tmp_path))
    rows = read_csv_rows(tmp_path / "public_release")
    assert {row["status"] for row in rows} == {"small", "complement", "shown"}
    assert all(int(row["case_count"]) >= 5 for row in rows if row["status"] == "shown")
    assert {
        row["case_count"] + row["incidence_rate_100k"]
        for row in rows
        if row["status"] != "shown"
    } == {""}


def test_zero_filled_grid_is_written_in_full(spark, awkward, tmp_path):
    mean_rates_df = JOBS["zero_filled_condition_rates"](spark, awkward, str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/zero_filled_grid").count()
        == mean_rates_df.agg(F.sum("n_county_years")).first()[0]
    )


def test_grid_with_many_conditions_is_written_by_multiple_tasks(spark, tmp_path):
    cases = make_reports(*[{"condition_name": f"Disease {n}"} for n in range(30)])
    populations = [(f"01{n:03}", 2021, 1000) for n in range(40)]
    data_dir = write_data_folder(
        tmp_path, disease_registry=cases, population_denominators=populations
    )
    JOBS["zero_filled_condition_rates"](spark, data_dir, f"{tmp_path}/out")
    rows_per_file_df = (
        spark.read.parquet(f"{tmp_path}/out/zero_filled_grid")
        .groupBy(input_file_name())
        .count()
    )
    assert (
        sum(n for _, n in collect_sorted_rows(rows_per_file_df))
        == 1200
        > 2 * max(n for _, n in collect_sorted_rows(rows_per_file_df))
    )


def test_condition_is_retained_when_no_county_has_population(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        disease_registry=make_reports({}),
        population_denominators=[("01001", 2021, 0)],
    )
    assert collect_sorted_rows(
        JOBS["zero_filled_condition_rates"](spark, data_dir)
    ) == [("Salmonella", 0, 0, 0, None, None)]


def test_county_code_map_flags_cycles(spark, awkward, tmp_path):
    JOBS["harmonized_county_rates"](spark, awkward, str(tmp_path))
    code_map = {
        old: (final, has_cycle)
        for old, final, has_cycle in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/county_code_map")
        )
    }
    assert (code_map["09001"], code_map["09003"], code_map["03001"]) == (
        ("01001", False),
        ("09003", True),
        ("88888", False),
    )
