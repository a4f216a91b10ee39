"""Validate approximate aggregates and stratified samples against exact results."""

from collections import defaultdict

import numpy as np
import pytest

from surveil.catalog import JOBS
from surveil.plans.hospital.sampling import stratified_sample
from surveil.plans.ingest.discharges import read_stays
from tests.support import collect_sorted_rows, run_specification


@pytest.fixture(params=["small", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_reference_stays(data_dir) -> list[dict]:
    return run_specification(data_dir, "ingest_discharges").to_pylist()


def test_approx_distinct_patients_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for stay in get_reference_stays(data_dir):
        county = stay["county_fips"]
        year = stay["admit_year"]
        mrn = stay["mrn"]
        if None not in (county, year, mrn) and mrn != "MRN0000000000":
            for group in [(county, year), (county, None), (None, year), (None, None)]:
                groups[group].append(mrn)
    result = collect_sorted_rows(JOBS["approx_distinct_patients"](spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        group: len(mrns) for group, mrns in groups.items()
    }
    for county, year, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(groups[county, year])), rel=0.05, abs=2
        )


def test_approx_stay_percentiles_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for stay in get_reference_stays(data_dir):
        if stay["los_days_calculated"] is not None and stay["los_days_calculated"] >= 0:
            groups[stay["icd10_chapter"], stay["admit_year"]].append(
                stay["los_days_calculated"]
            )
    result = collect_sorted_rows(JOBS["approx_stay_percentiles"](spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        group: len(lengths) for group, lengths in groups.items()
    }
    for chapter, year, _, *estimates in result:
        lengths = np.array(groups[chapter, year])
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            assert estimate in lengths
            assert (lengths < estimate).mean() <= quantile + 0.005 and (
                lengths <= estimate
            ).mean() >= quantile - 0.005


def test_sample_is_stratified_weighted_and_unbiased(spark, data_dir):
    strata = defaultdict(list)
    for stay in sorted(get_reference_stays(data_dir), key=lambda stay: stay["row_no"]):
        if None not in (stay["facility_id"], stay["admit_year"]):
            strata[stay["facility_id"], stay["admit_year"]].append(
                (stay["row_no"], stay["mrn"])
            )
    weights, relative_ranks = defaultdict(list), []
    for row_no, mrn, facility, year, size, weight in set(
        collect_sorted_rows(JOBS["chart_review_sample"](spark, data_dir))
    ):
        assert size == len(strata[facility, year])
        weights[facility, year].append(weight)
        relative_ranks.append(
            (strata[facility, year].index((row_no, mrn)) + 0.5) / size
        )
    for stratum, stays in strata.items():
        assert (len(weights[stratum]), sum(weights[stratum])) == (
            min(len(stays), 5),
            pytest.approx(len(stays)),
        )
    assert np.mean(relative_ranks) == pytest.approx(
        0.5, abs=4 / np.sqrt(12 * len(relative_ranks))
    )


def test_sample_depends_on_seed_not_partitioning(spark, awkward):
    stays = read_stays(spark, awkward)
    sample = collect_sorted_rows(stratified_sample(stays, seed=1))
    assert (
        collect_sorted_rows(stratified_sample(stays.repartition(7), seed=1)) == sample
    )
    assert collect_sorted_rows(stratified_sample(stays, seed=2)) != sample
