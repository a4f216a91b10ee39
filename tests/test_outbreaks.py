"""Test the alert threshold boundary and compare the scan statistic with a brute-force search."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from surveil.catalog import JOBS
from tests.support import write_data_folder, make_reports, collect_sorted_rows

START_SUNDAY = date(2021, 1, 3)
COUNTIES = [f"010{n:02d}" for n in range(12)]
BORDERS = list(zip(COUNTIES, COUNTIES[1:], strict=False))
POPULATIONS = {county: 10_000 * (1 + n % 3) for n, county in enumerate(COUNTIES)}


def make_case(county: str, week: int) -> dict:
    return {
        "county_fips": county,
        "report_date": str(START_SUNDAY + timedelta(weeks=week, days=3)),
    }


def test_count_equal_to_threshold_does_not_trigger_alert(spark, tmp_path):
    # These eight weeks have a mean of 2 and a standard deviation of 2, so the threshold is 8.
    baseline = [0, 0, 0, 1, 3, 3, 4, 5]
    weekly_counts = {"01001": [*baseline, 8], "01002": [*baseline, 9]}
    cases = [
        make_case(county, week)
        for county, counts in weekly_counts.items()
        for week, n in enumerate(counts)
        for _ in range(n)
    ]
    alerts = JOBS["weekly_excess_alerts"](
        spark, write_data_folder(tmp_path, disease_registry=make_reports(*cases))
    )
    assert collect_sorted_rows(alerts.filter("case_count >= 8")) == [
        ("01002", "Salmonella", START_SUNDAY + timedelta(weeks=8), 9, 2.0, 2.0),
    ]


def generate_background_cases() -> list[tuple[str, int]]:
    rng = random.Random(7)
    seasonal_weights = [1 + week % 15 for week in range(30)]
    return [
        (
            rng.choices(COUNTIES, POPULATIONS.values())[0],
            rng.choices(range(30), seasonal_weights)[0],
        )
        for _ in range(1500)
    ]


def run_scan(spark, folder, cases: list[tuple[str, int]]) -> list[tuple]:
    invalid_cases = [make_case("99999", 3)] * 50 + [
        {"county_fips": None},
        {"report_date": None},
        {"condition_name": None},
    ]
    data_dir = write_data_folder(
        folder,
        disease_registry=make_reports(
            *[make_case(*case) for case in cases], *invalid_cases
        ),
        population_denominators=[
            (county, 2021, population) for county, population in POPULATIONS.items()
        ],
        county_neighbors=BORDERS,
    )
    columns = [
        "center_fips",
        "with_neighbors",
        "first_week",
        "last_week",
        "observed",
        "expected",
        "p_value",
    ]
    return collect_sorted_rows(JOBS["space_time_scan"](spark, data_dir), *columns)


def brute_force_scan(cases: list[tuple[str, int]]) -> list[tuple]:
    counts = Counter(cases)
    zones = {(county, False): {county} for county in COUNTIES}
    zones |= {
        (county, True): {
            member for pair in BORDERS if county in pair for member in pair
        }
        for county in COUNTIES
    }
    n_tests = len(zones) * len({week for _, week in cases}) * 6
    candidates = []
    for (center, with_neighbors), members in zones.items():
        for last_week in {week for county, week in cases if county in members}:
            windows = []
            for first_week in range(last_week, last_week - 6, -1):
                cells = {
                    (county, week)
                    for county in members
                    for week in range(first_week, last_week + 1)
                }
                observed = sum(counts[cell] for cell in cells)
                total = sum(
                    n
                    for (_, week), n in counts.items()
                    if first_week <= week <= last_week
                )
                expected = (
                    total
                    * sum(map(POPULATIONS.get, members))
                    / sum(POPULATIONS.values())
                )
                log_likelihood_ratio = sum(
                    n * math.log(n / e)
                    for n, e in [
                        (observed, expected),
                        (total - observed, total - expected),
                    ]
                    if n
                )
                if (
                    observed > expected
                    and n_tests * math.exp(-log_likelihood_ratio) <= 0.05
                ):
                    weeks = [
                        START_SUNDAY + timedelta(weeks=week)
                        for week in (first_week, last_week)
                    ]
                    stats = [
                        observed,
                        pytest.approx(expected),
                        pytest.approx(n_tests * math.exp(-log_likelihood_ratio)),
                    ]
                    windows.append(
                        (
                            log_likelihood_ratio,
                            cells,
                            (center, with_neighbors, *weeks, *stats),
                        )
                    )
            candidates += sorted(windows, key=lambda window: -window[0])[:1]
    covered_cells, clusters = set(), []
    for _, cells, row in sorted(candidates, key=lambda candidate: -candidate[0]):
        if not cells & covered_cells:
            covered_cells |= cells
            clusters.append(row)
    return sorted(clusters, key=lambda row: row[:4])


def test_scan_finds_no_clusters_in_seasonal_background(spark, tmp_path):
    assert run_scan(spark, tmp_path, generate_background_cases()) == []


def test_scan_detects_injected_outbreaks_and_matches_brute_force(spark, tmp_path):
    regional_outbreak = [
        (county, week) for county in COUNTIES[3:6] for week in (10, 11, 12)
    ] * 12
    sustained_outbreak = [
        ("01010", week) for week in range(16, 29) for _ in range(week)
    ]
    cases = generate_background_cases() + regional_outbreak + sustained_outbreak
    clusters = run_scan(spark, tmp_path, cases)
    assert clusters == brute_force_scan(cases)
    assert clusters[0][:4] == (
        "01004",
        True,
        START_SUNDAY + timedelta(weeks=10),
        START_SUNDAY + timedelta(weeks=12),
    )
    assert len(clusters) > 2 and {cluster[:2] for cluster in clusters[1:]} == {
        ("01010", False)
    }
