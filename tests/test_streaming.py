"""Tests for streaming jobs that are restarted between incremental file deliveries."""

import os
from collections.abc import Callable
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from surveil.catalog import JOBS
from surveil.sources.batches import BUCKETS_SETTING, KeyedTable
from surveil.streaming.counts import STATE_PARTITIONS_SETTING
from surveil.streaming.feeds import ChangedTableError
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_table,
    make_bills,
    buckets_read,
    write_data_folder,
    make_reports,
    collect_sorted_rows,
    setting,
    run_concurrently,
    run_specification,
    write_rows,
)

FEEDS = ("hospital_discharges", "disease_registry")
CURRENT_TABLES = {
    "stream_ingest_discharges": "current_stays",
    "stream_master_incidence": "current_master",
    "stream_quality_monitor": "daily_quality",
    "stream_weekly_counts": "weekly_counts",
    "stream_outbreak_waves": "outbreak_waves",
    "stream_unreported_stays": "unreported_stays",
}


class StreamingHarness:
    """Runs streaming jobs against data, landing and output directories that persist across runs."""

    def __init__(self, spark, folder):
        static_tables = {
            name: rows
            for name, rows in make_edge_case_tables().items()
            if name not in FEEDS
        }
        self.spark = spark
        self.folder = folder
        self.data = write_data_folder(folder, **static_tables)
        self.deliveries = 0
        for table in FEEDS:
            (folder / "landing" / table).mkdir(parents=True)

    def deliver(self, **tables) -> None:
        """Write one landing file per table, backdating its mtime to a year before the previous delivery's."""
        self.deliveries += 1
        for table, rows in tables.items():
            file = self.folder / "landing" / table / f"{self.deliveries}.parquet"
            write_rows(file, table, rows)
            os.utime(file, (0, file.stat().st_mtime - self.deliveries * 365 * 86_400))

    def run(self, job: str):
        return JOBS[job](self.spark, self.data, f"{self.folder}/out")


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def get_feed_half(half_index: int) -> dict:
    return {table: make_edge_case_tables()[table][half_index::2] for table in FEEDS}


@pytest.fixture(scope="module")
def after_growth(spark, request, tmp_path_factory) -> Callable:
    """Provide a job's result and output directory after adding a file to each feed table and rerunning it."""
    root = tmp_path_factory.mktemp("growing")

    def run(job: str) -> tuple:
        for name in ("population_denominators", "condition_crosswalk"):
            write_rows(
                root / job / f"{name}.parquet", name, make_edge_case_tables()[name]
            )
        for half_index in (1, 0):
            for name, rows in get_feed_half(half_index).items():
                write_rows(
                    root / job / f"{name}.parquet" / f"{half_index}.parquet", name, rows
                )
            result_df = JOBS[job](spark, f"{root}/{job}", f"{root}/{job}/out")
        return result_df, root / job / "out"

    return run_concurrently(request, run)


def test_single_file_table_is_append_only(spark, tmp_path):
    def get_row_counts(*overrides: dict) -> list[tuple]:
        data_dir = write_data_folder(
            tmp_path, disease_registry=make_reports(*overrides)
        )
        return collect_sorted_rows(
            JOBS["stream_quality_monitor"](spark, data_dir, f"{tmp_path}/out"), "n_rows"
        )

    assert (get_row_counts({}), get_row_counts({}, {})) == ([(1,)], [(2,)])
    with pytest.raises(ChangedTableError, match="disease_registry"):
        get_row_counts({"died": "Yes"}, {})


def test_replayed_batch_does_not_duplicate_registry_rows(site, awkward):
    site.deliver(**get_feed_half(0))
    site.run("stream_ingest_registry")
    # Delete the commit markers so Spark treats the batch as interrupted and replays it.
    for table in ("usable_reports", "held_reports"):
        for marker in ("0", ".0.crc"):
            (site.folder / "out" / "progress" / table / "commits" / marker).unlink()
    site.deliver(**get_feed_half(1))
    assert_same_table(
        site.run("stream_ingest_registry"),
        run_specification(awkward, "stream_ingest_registry"),
    )
    assert (site.folder / "out" / "usable_reports" / "report_year=2021").is_dir()


def test_master_is_updated_after_every_delivery(site):
    site.deliver(disease_registry=make_reports({}, {"report_date": "2023-01-01"}))
    assert collect_sorted_rows(
        site.run("stream_master_incidence"), "year", "case_count"
    ) == [(2021, 1), (2023, 1)]
    site.deliver(disease_registry=make_reports({}, first_row=3))
    assert collect_sorted_rows(
        site.run("stream_master_incidence"), "year", "case_count"
    ) == [(2021, 2), (2023, 1)]
    assert len(list(site.folder.glob("out/_replaced/current_master/bucket=*"))) == 1


def test_state_partitions_are_configured_without_mutating_session_conf(site):
    site.deliver(disease_registry=make_reports({}))
    with setting(site.spark, STATE_PARTITIONS_SETTING, "3"), patch.object(
        site.spark.conf, "set"
    ) as mock_conf_set:
        assert site.run("stream_quality_monitor").sparkSession is site.spark
    assert (
        len(list(site.folder.glob("out/progress/daily_quality/state/0/[0-9]*"))) == 3
        and not mock_conf_set.called
    )


def test_small_batch_reads_only_buckets_for_candidate_weeks(site):
    days = [str(date(2021, 1, 1) + timedelta(weeks=week)) for week in range(30)]
    site.deliver(
        hospital_discharges=make_bills(*[{"admit_date": day} for day in days]),
        disease_registry=make_reports(
            *[{"report_date": day, "patient_age": "7"} for day in days]
        ),
    )
    with setting(site.spark, BUCKETS_SETTING, "30"):
        assert site.run("stream_unreported_stays").count() == 30
    site.deliver(
        hospital_discharges=make_bills({"patient_age": "7"}, first_row=99),
        disease_registry=make_reports({}),
    )
    with patch.object(KeyedTable, "read"), buckets_read() as bucket_counts:
        site.run("stream_unreported_stays")
    assert bucket_counts == {"seen_bills": 1, "seen_reports": 3, "unreported_stays": 4}
    assert site.run("stream_unreported_stays").count() == 27


def test_late_reports_are_written_to_separate_table(site):
    site.deliver(**get_feed_half(0))
    n_late = site.run("stream_weekly_counts").agg(F.sum("late_count")).first()[0]
    assert (
        site.spark.read.parquet(f"{site.folder}/out/late_reports").count() == n_late > 0
    )


def test_late_report_merges_two_outbreak_waves(site):
    def make_outbreak_reports(*days):
        return make_reports(
            *[{"outbreak_id": "OB1", "report_date": f"2021-03-{day}"} for day in days]
        )

    site.deliver(disease_registry=make_outbreak_reports(1, 29))
    assert site.run("stream_outbreak_waves").count() == 2
    site.deliver(disease_registry=make_outbreak_reports(15))
    assert collect_sorted_rows(site.run("stream_outbreak_waves")) == [
        ("OB1", date(2021, 3, 1), date(2021, 3, 29), 3, 3)
    ]


def test_unreported_stay_is_removed_by_matching_report_or_earlier_bill(site):
    site.deliver(
        hospital_discharges=make_bills(
            {},
            {"mrn": "MRN2", "patient_age": "70"},
            {"mrn": "MRN3", "patient_age": "9"},
            first_row=5,
        )
    )
    assert collect_sorted_rows(site.run("stream_unreported_stays"), "row_no") == [
        (5,),
        (6,),
        (7,),
    ]
    site.deliver(
        disease_registry=make_reports({}),
        hospital_discharges=make_bills({"mrn": "MRN2", "primary_dx_icd10": "I10"}),
    )
    assert collect_sorted_rows(site.run("stream_unreported_stays"), "row_no") == [(7,)]
