"""Tests for the command-line interface."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from surveil.catalog import JOBS
from surveil.cli import main
from tests.support import write_data_folder, make_reports


def test_every_job_is_listed(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert [name for name in JOBS if f"  {name} " not in listing] == []


def test_run_command_applies_job_options(spark, tmp_path, capsys):
    tables = {
        "population_denominators": [("01001", 2021, 9)],
        "condition_crosswalk": [("A02.0", "Salmonella", "")],
    }
    output_dir = str(tmp_path / "output")
    path_args = [
        "--input",
        write_data_folder(tmp_path, disease_registry=make_reports({}, {}), **tables),
        "--output",
        output_dir,
    ]
    main(["run", "annual_case_trend", *path_args])
    assert (
        spark.read.parquet(f"{output_dir}/results/annual_case_trend")
        .agg(F.sum("case_count"))
        .first()[0]
        == 2
    )

    main(
        [
            "run",
            "load_denominators",
            *path_args,
            "--run-time",
            "2024-07-01T02:00",
            "--save-result",
            "csv",
        ]
    )
    assert (
        spark.read.csv(f"{output_dir}/results/load_denominators", header=True).count()
        == 1
    )
    assert (tmp_path / "output" / "audit_log" / "20240701T020000_000000").is_dir()

    main(["run", "nowcast_weekly_cases", *path_args, "--week", "2021-03-10"])
    latest_week = (
        spark.read.parquet(f"{output_dir}/results/nowcast_weekly_cases")
        .agg(F.max("week_start"))
        .first()[0]
    )
    assert latest_week == date(2021, 3, 7)

    with pytest.raises(SystemExit, match="1"):
        main(["run", "audit_stage_runs", "--input", output_dir, "--output", output_dir])
    assert "surveil: Neither run_log_lines.parquet" in capsys.readouterr().err
