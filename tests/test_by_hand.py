"""Boundary cases with manually calculated expected results. The records and log lines are synthetic."""

from datetime import date, datetime

from surveil.catalog import JOBS
from tests.support import make_bills, write_data_folder, collect_sorted_rows, setting

CROSSWALK = [("A02.0", "Salmonella", "Bacterial"), ("A05.4", "Vibrio", "Bacterial")]


def make_stay(admitted: str, discharged: str, **fields) -> dict:
    return {
        "admit_date": f"2021-{admitted}",
        "discharge_date": f"2021-{discharged}",
        **fields,
    }


def test_stage_run_ends_at_matching_end_marker_regardless_of_time_zone(spark, tmp_path):
    messages = [
        ("01:59:58,000", "ERROR", "before any run"),
        ("01:59:59,500", "INFO", "START: load"),
        ("02:00:00,000", "INFO", "Loaded 1,234 raw rows from x"),
        ("02:00:00,100", "WARNING", "END: other"),
        ("02:00:00,750", "INFO", "END: load"),
        ("02:00:01,000", "ERROR", "between runs"),
        ("02:00:02,000", "INFO", "START: rates"),
        ("02:00:03,000", "INFO", "START: charts"),
    ]
    lines = [
        ("a.log", n, f"2021-03-14 {time}  {level}  {text}")
        for n, (time, level, text) in enumerate(messages, 1)
    ]
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        runs = collect_sorted_rows(
            JOBS["audit_stage_runs"](
                spark, write_data_folder(tmp_path, run_log_lines=lines)
            ).drop("log_name")
        )
    assert runs == [
        (
            2,
            "load",
            datetime(2021, 3, 14, 1, 59, 59, 500_000),
            True,
            1250,
            1234,
            1,
            False,
        ),
        (7, "rates", datetime(2021, 3, 14, 2, 0, 2), False, None, None, 0, False),
        (8, "charts", datetime(2021, 3, 14, 2, 0, 3), False, None, None, 0, True),
    ]


def test_transfers_merge_into_episodes_without_masking_readmissions(spark, tmp_path):
    stays = make_bills(
        make_stay("01-01", "01-10", facility_id="A"),
        make_stay("01-11", "01-12", facility_id="B", primary_dx_icd10="I10"),
        make_stay("02-09", "02-09", facility_id="C"),
        make_stay("03-12", "03-13", facility_id="D"),
        make_stay("03-20", "03-19", facility_id="E"),
    )
    data_dir = write_data_folder(tmp_path, hospital_discharges=stays)
    assert collect_sorted_rows(JOBS["care_episodes"](spark, data_dir))[0] == (
        "MRN1",
        date(2021, 1, 1),
        date(2021, 1, 12),
        2,
        2,
        "A02.0",
    )
    readmissions = dict(
        collect_sorted_rows(
            JOBS["readmissions_30_day"](spark, data_dir), "facility_id", "n_readmitted"
        )
    )
    assert readmissions == {"A": 1, "B": 1, "C": 0, "D": 0}


def test_population_gaps_are_filled_using_compound_growth(spark, tmp_path):
    populations = [
        ("01001", 2020, 100),
        ("01001", 2022, 400),
        ("01002", 2021, 7),
        ("01003", 2023, 0),
    ]
    estimates = collect_sorted_rows(
        JOBS["fill_denominator_gaps"](
            spark, write_data_folder(tmp_path, population_denominators=populations)
        )
    )
    assert [row[2:] for row in estimates[:4]] == [
        (100, "given"),
        (200, "interpolated"),
        (400, "given"),
        (800, "extrapolated"),
    ]
    assert (estimates[4], estimates[11]) == (
        ("01002", 2020, 7, "carried"),
        ("01003", 2023, None, "none"),
    )


def test_ongoing_feed_outage_is_reported(spark, tmp_path):
    days = {"dead": [1, 2, 3, 3], "paused": [1, 2, 30, 31], "steady": [30, 31]}
    bills = make_bills(
        *[
            {"facility_id": name, "received_at": datetime(2021, 1, day)}
            for name in days
            for day in days[name]
        ]
    )
    assert collect_sorted_rows(
        JOBS["facility_feed_silences"](
            spark, write_data_folder(tmp_path, hospital_discharges=bills)
        )
    ) == [
        ("dead", 4, date(2021, 1, 4), 28, 28 * 4 / 3, True, date(2021, 1, 3)),
        ("paused", 4, date(2021, 1, 3), 27, 27.0, False, date(2021, 1, 31)),
        ("steady", 2, None, 0, 0.0, False, date(2021, 1, 31)),
    ]
