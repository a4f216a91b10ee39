"""Test each job on a small synthetic dataset, with expected results calculated by hand from its intended behavior."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pytest

from surveil.catalog import JOBS
from surveil.schemas import DISCHARGE_FIELDS
from tests.support import (
    make_bills,
    write_data_folder,
    make_reports,
    collect_sorted_rows,
    run_concurrently,
)

A, B, C, FAR = "01001", "01002", "01003", "02001"
SALMONELLA, VIBRIO = "Salmonella", "Vibrio"
STAYS = "hospital_discharge"
CASES = "reportable_disease_registry"
CROSSWALK = [("A02.0", SALMONELLA, "Bacterial"), ("A05.4", VIBRIO, "Bacterial")]
MAY = datetime(2021, 5, 1)

EXAMPLES: dict[str, tuple] = {}


def register_example(
    job: str,
    expected: list[tuple],
    columns: str = "*",
    where: str = "true",
    **tables: list,
) -> None:
    EXAMPLES[job] = tables, columns.split(), where, expected


def cases(*groups: tuple[int, dict]) -> list[dict]:
    """Build case reports from (report count, field overrides) pairs."""
    return make_reports(
        *[overrides for count, overrides in groups for _ in range(count)]
    )


def make_patient_bills(*row_overrides: dict) -> list[dict]:
    """Build one bill per set of field overrides, each with a distinct MRN by default."""
    return make_bills(
        *[
            {"mrn": f"MRN{n}", **overrides}
            for n, overrides in enumerate(row_overrides, 1)
        ]
    )


def make_stay(admitted: str, discharged: str, **fields) -> dict:
    return {
        "admit_date": f"2021-{admitted}",
        "discharge_date": f"2021-{discharged}",
        **fields,
    }


def make_run_log_lines(*affected_counts: int) -> list[tuple]:
    templates = ["START: load", "Loaded 100 raw rows", "DQ | age: odd: {} rows → flag"]
    messages = [
        template.format(count) for count in affected_counts for template in templates
    ]
    return [
        ("a.log", n, f"2021-03-09 02:10:05,120  INFO  {message}")
        for n, message in enumerate(messages, 1)
    ]


# Ingestion and data quality
register_example(
    "load_denominators",
    [(A, 2021, 100, 70, 2), ("123456", 2021, 0, None, 1)],
    "county_fips year population_total population_male source_rows",
    population_denominators=[
        ("1001", 2021, 100, None),
        (A, 2021, 90, 70),
        ("123456", 2021, 0),
    ],
)
register_example(
    "ingest_discharges_lenient",
    [(1, "Female", " 5 01", 1, date(2021, 3, 9)), (2, "Male", "00000", 0, None)],
    "row_no sex patient_zip zip_valid admit_date_dt",
    hospital_discharges=make_patient_bills(
        {"patient_sex": "0", "patient_zip": " 5 01", "admit_date": "9-3-2021"},
        {"patient_sex": " male", "patient_zip": "00000", "admit_date": "March"},
    ),
)
register_example(
    "discharge_file_manifest",
    [("a", True, 3, 1, 1, 1, 0), ("b", False, 1, 0, 0, 0, 1)],
    discharge_file_lines=[
        ("a", 1, ",".join(DISCHARGE_FIELDS)),
        ("a", 2, "," * 10),
        ("a", 3, ""),
        ("a", 4, "x"),
        ("b", 1, "id"),
        ("b", 2, "," * 10),
    ],
)
register_example(
    "ingest_registry_flagged",
    [(1, 12, 0, "1001", 0, 1, 1), (2, None, 1, A, 1, 0, 0)],
    "row_no report_month date_parse_error county_fips fips_valid is_salmonella is_ecoli",
    disease_registry=make_reports(
        {
            "report_date": "12/1/2021",
            "county_fips": " 1001",
            "condition_name": "salmonella colitis",
        },
        {"report_date": "2021-02-30", "condition_name": None},
    ),
)
register_example(
    "qc_frequency_tables",
    [(None, 1, 25, 1, 25), (SALMONELLA, 2, 50, 3, 75), (VIBRIO, 1, 25, 4, 100)],
    "value frequency percent cumulative_frequency cumulative_percent",
    "variable = 'condition_clean'",
    disease_registry=make_reports(
        {"condition_name": "VIBRIO"}, {}, {}, {"condition_name": "NA"}
    ),
)
register_example(
    "qc_missing_counts",
    [
        (STAYS, "patient_age", 1, 1),
        (CASES, "report_month", 0, 1),
        (CASES, "report_year", 0, 1),
    ],
    hospital_discharges=make_bills(
        {}, {"patient_age": None}, {"mrn": "MRN2", "patient_age": "999"}
    ),
    disease_registry=make_reports({"report_date": "soon"}),
)
register_example(
    "missing_token_profile",
    [(CASES, "died", 1, 2, 3, 2, 3)],
    where="field = 'died'",
    disease_registry=make_reports(
        *[{"died": value} for value in (None, "", "NA", " NA", "No", "No")]
    ),
)
register_example(
    "code_mapping_audit",
    [(STAYS, " 1", "Male", 1), (STAYS, "F", "Female", 1), (CASES, None, "Unknown", 2)],
    "dataset raw_value clean_value n_rows",
    "field = 'patient_sex'",
    hospital_discharges=make_bills(
        {}, {"patient_sex": "M"}, {"mrn": "MRN2", "patient_sex": " 1"}
    ),
    disease_registry=make_reports({"patient_sex": "N/A"}, {"patient_sex": None}),
)
register_example(
    "discharge_quality_report",
    [("Duplicate MRN + admit_date", 1), ("Unparseable discharge_date", 1)],
    "check n_affected",
    "n_affected > 0 OR check LIKE 'Unparseable%'",
    hospital_discharges=make_bills(
        {"patient_sex": "Female", "discharge_date": None}, {"patient_age": "999"}
    ),
)
register_example(
    "registry_quality_report",
    [
        ("Missing patient_age", 1),
        ("Non-ISO date formats (MM/DD/YYYY)", 2),
        ("Sex values", 0),
        ("Unparseable report_date", 1),
    ],
    "check n_affected",
    disease_registry=make_reports(
        {"report_date": "3/9/2021"}, {"report_date": "13/1/2021", "patient_age": "old"}
    ),
)
register_example(
    "flag_duplicate_discharges",
    [(1, 0, 1, 2), (2, 0, 2, 1), (3, 1, 1, 2)],
    "row_no is_duplicate kept_row_no n_copies",
    hospital_discharges=make_bills(
        {"mrn": None}, {"mrn": None, "admit_date": "2021-3-9"}, {"mrn": "NULL"}
    ),
)
register_example(
    "resubmission_conflicts",
    [(3, "patient_age", 1, "40", None), (3, "patient_sex", 1, "F", "f")],
    hospital_discharges=make_bills({}, {}, {"patient_age": "NA", "patient_sex": "f"}),
)
register_example(
    "los_mismatch_review",
    [(2, 3.5, 3, 0.5)],
    "row_no los_days_recorded los_days_calculated difference_days",
    hospital_discharges=make_patient_bills(
        {"los_days": "3.0"}, {"los_days": "3.5"}, {"los_days": "3d"}
    ),
)
register_example(
    "suspected_duplicate_cases",
    [(3, 1, 2)],
    "row_no first_row_no n_alike",
    disease_registry=make_reports(
        {},
        {"case_id": "CASE1"},
        {},
        {"patient_age": "41"},
        *[{"patient_age": None}] * 2,
    ),
)
register_example(
    "facility_quality_scorecard",
    [
        ("FAC1", date(2021, 3, 1), 2, 0, 0, 0, 1, 1, 1, 0.5),
        ("FAC1", date(2021, 5, 1), 1, 1, 0, 0, 0, 0, 0, 0),
    ],
    hospital_discharges=make_bills(
        {},
        {"received_at": MAY},
        {"mrn": "MRN2", "patient_age": "-1", "patient_zip": "x"},
    ),
)
register_example(
    "lab_reporting_scorecard",
    [("Lab", 5, 1, 0, 0, 1, 2, 30)],
    disease_registry=make_reports(
        *[
            {"received_at": datetime(2021, 3, 10) + timedelta(days)}
            for days in (-1, 2, 9, 30)
        ],
        {"report_date": None, "died": "Unknown"},
    ),
)
register_example(
    "dictionary_rule_violations",
    [
        (STAYS, 1, "discharge_before_admission"),
        (CASES, 2, "case_id_repeated"),
        (CASES, 2, "code_contradicts_condition"),
    ],
    hospital_discharges=make_bills(make_stay("03-09", "03-08")),
    disease_registry=make_reports(
        {"icd10_code": "Z99"}, {"case_id": "CASE1", "icd10_code": "A05.4"}
    ),
    condition_crosswalk=CROSSWALK,
)

# Rates
register_example(
    "incidence_rollup",
    [
        (None, None, 3, 1000, 300),
        (None, SALMONELLA, 2, 1000, 200),
        (None, VIBRIO, 1, 1000, 100),
        ("01", None, 3, 400, 750),
        ("01", SALMONELLA, 2, 400, 500),
        ("01", VIBRIO, 1, 400, 250),
    ],
    "state condition_name total_cases population rate_100k",
    disease_registry=make_reports(
        {}, {}, {"condition_name": VIBRIO}, {"county_fips": C}
    ),
    population_denominators=[
        (A, 2021, 100),
        (B, 2021, 300),
        (C, 2021, 0),
        (FAR, 2021, 600),
        (A, 2022, 5),
    ],
)
register_example(
    "neighbor_smoothed_rates",
    [(A, 2, 2, 2, 400, 500), (B, 0, 2, 2, 400, 500), (FAR, 0, 1, 0, 50, 0)],
    "county_fips case_count n_counties pooled_cases pooled_population smoothed_rate_100k",
    disease_registry=make_reports({}, {}, {"county_fips": C}),
    population_denominators=[
        (A, 2021, 100),
        (B, 2021, 300),
        (C, 2021, 0),
        (FAR, 2021, 50),
    ],
    county_neighbors=[(A, B), (B, A), (A, C), (C, A)],
    condition_crosswalk=CROSSWALK[:1],
)
register_example(
    "harmonized_county_rates",
    [(A, 2021, 2, 1, 100, 2000), (FAR, 2021, 1, 0, None, None)],
    disease_registry=make_reports({}, {"county_fips": C}, {"county_fips": FAR}),
    county_code_changes=[
        (C, B, MAY.date()),
        (B, A, MAY.date()),
        (FAR, FAR, MAY.date()),
    ],
    population_denominators=[(A, 2021, 100), (C, 2021, 7)],
)
register_example(
    "master_incidence_matched",
    [(A, 1, 333.33)],
    "county_fips case_count incidence_rate_100k",
    disease_registry=make_reports({}, {"county_fips": B}),
    population_denominators=[(A, 2021, 300), (B, 2020, 300)],
)
register_example(
    "master_incidence_all_rows",
    [(None, 1, None), (A, 2, 1000)],
    "county_fips case_count incidence_rate_100k",
    disease_registry=make_reports(
        {}, {"case_id": None}, {"county_fips": None}, {"report_date": None}
    ),
    population_denominators=[(A, 2021, 200)],
)
register_example(
    "unmatched_denominator_cells",
    [(B, "year_missing"), (C, "population_null"), (FAR, "county_unknown")],
    "county_fips reason",
    disease_registry=make_reports(
        *[{"county_fips": county} for county in (A, B, C, FAR)]
    ),
    population_denominators=[(A, 2021, 0), (B, 2020, 5), (C, 2021, None)],
)
register_example(
    "denominator_grid_check",
    [
        (A, 2020, 2, 2, "conflicting"),
        (A, 2021, 2, 1, "repeated"),
        (B, 2020, 1, 1, "unusable"),
        (B, 2021, 0, 0, "missing"),
        (C, 2020, 0, 0, "missing"),
        (C, 2021, 1, 1, "ok"),
    ],
    population_denominators=[
        (A, 2020, 1),
        ("1001", 2020, 2),
        (A, 2021, 3),
        (A, 2021, None),
        (B, 2020, 0),
        (C, 2021, 4),
    ],
)
register_example(
    "gap_filled_incidence",
    [
        (A, 2021, SALMONELLA, 1, 200, "interpolated", 500),
        (B, 2021, SALMONELLA, 1, None, "none", None),
    ],
    disease_registry=make_reports({}, {"county_fips": B}),
    population_denominators=[(A, 2020, 100), (A, 2022, 400), (C, 2021, 1)],
)
register_example(
    "top_counties_by_rate",
    [(1, B, 10, 5000), (2, A, 5, 5000)],
    "position county_fips case_count incidence_rate_100k",
    disease_registry=cases(
        (5, {}),
        (10, {"county_fips": B}),
        (4, {"county_fips": C}),
        (9, {"county_fips": FAR}),
    ),
    population_denominators=[(A, 2021, 100), (B, 2021, 200), (C, 2021, 4)],
)
register_example(
    "public_release_table",
    [
        ("Listeria", "shown", 7),
        (SALMONELLA, "small", None),
        (VIBRIO, "complement", None),
    ],
    "condition_name status case_count",
    disease_registry=cases(
        (4, {}), (5, {"condition_name": VIBRIO}), (7, {"condition_name": "Listeria"})
    ),
)
register_example(
    "outcome_rate_limits",
    [(SALMONELLA, "hospitalized", 4, 2, 1, 50, 9.45287, 90.54713, 25, 75)],
    where="outcome = 'hospitalized'",
    disease_registry=make_reports(
        *[{"hospitalized": value} for value in ("Yes", "No", "Unknown", None)]
    ),
)
register_example(
    "incidence_by_sex_and_age",
    [
        ("18to64", 1, 50, 2000),
        ("65plus", 1, 10, 10_000),
        ("female", 3, None, None),
        ("male", 1, 20, 5000),
        ("under18", 1, 40, 2500),
    ],
    "stratum case_count population rate_100k",
    disease_registry=make_reports(
        {"patient_age": "17.9", "patient_sex": "Male"},
        *[{"patient_age": age} for age in ("18", "65", "121")],
    ),
    population_denominators=[(A, 2021, 100, 20, None, 40, 10)],
)
register_example(
    "age_adjusted_incidence",
    [(A, 2021, SALMONELLA, 4, 4000, 10_000, 5000)],
    disease_registry=cases((4, {"patient_age": "3"}), (1, {"patient_age": None})),
    population_denominators=[
        (A, 2021, 100, 0, 0, 10, 10),
        (B, 2021, 100, 0, 0, 40, 10),
        (C, 2021, 100, 0, 0, 0, 10),
    ],
)
register_example(
    "standardized_incidence_ratio",
    [(A, 5, 1, 5), (B, 0, 4, 0)],
    "county_fips observed expected ratio",
    disease_registry=cases((5, {"patient_age": "3"})),
    population_denominators=[
        (A, 2021, 100, 0, 0, 10, 10),
        (B, 2021, 100, 0, 0, 40, 10),
    ],
    condition_crosswalk=CROSSWALK[:1],
)
STUDY_TABLES = {
    "disease_registry": make_reports(
        {},
        {"hospitalized": "No"},
        {"hospitalized": None, "case_id": None},
        {"county_fips": B},
        {"county_fips": "1001"},
        {"report_date": "2019-12-31"},
        {"county_fips": C},
    ),
    "population_denominators": [(A, 2021, 100_000), (A, 2019, 9), (B, 2021, 100_000)],
}
register_example(
    "study_period_incidence",
    [
        (A, 2021, SALMONELLA, 3, 100_000, 3, 0.5),
        (B, 2021, SALMONELLA, 1, 100_000, 1, 1),
    ],
    **STUDY_TABLES,
)
register_example(
    "condition_rate_summary", [(SALMONELLA, 4, 2, 1, 3, 0.75)], **STUDY_TABLES
)
register_example(
    "condition_rate_statistics",
    [
        (SALMONELLA, variable, 2, 2, 2**0.5, 1, 3)
        for variable in ("case_count", "incidence_rate_per_100k")
    ],
    **STUDY_TABLES,
)
register_example(
    "condition_chart_series",
    [
        (1, VIBRIO, 1.25, "1.2  (n=1)"),
        (2, SALMONELLA, 3.75, "3.8  (n=3)"),
        (3, "Listeria", None, None),
    ],
    "position condition_name value label",
    "series = 'mean_rate_100k'",
    disease_registry=cases(
        (3, {}),
        (1, {"condition_name": VIBRIO}),
        (1, {"condition_name": "Listeria", "county_fips": B}),
    ),
    population_denominators=[(A, 2021, 80_000)],
)
TREND_REPORTS = make_reports(
    {},
    {"county_fips": B},
    {"case_id": None},
    {"condition_name": VIBRIO, "report_date": "1999-01-01"},
)
register_example(
    "annual_case_trend",
    [(1999, VIBRIO, 1), (2021, SALMONELLA, 2)],
    disease_registry=TREND_REPORTS,
)
register_example(
    "annual_trend_legend",
    [(1, VIBRIO, 1999, 1999, 1), (2, SALMONELLA, 2021, 2021, 2)],
    disease_registry=TREND_REPORTS,
)
register_example(
    "year_over_year_change",
    [
        (A, 2021, SALMONELLA, 2, 0, 1000, 0, None),
        (A, 2022, SALMONELLA, 1, 2, 250, 1000, 0.25),
    ],
    disease_registry=make_reports({}, {}, {"report_date": "2022-01-01"}),
    population_denominators=[(A, 2020, 100), (A, 2021, 200), (A, 2022, 400)],
)

# Revisions and logs
UPDATES = [
    (2, "CASE1", MAY, "amend", "No", "NA"),
    (1, "CASE1", MAY, "amend", "Unknown", "Yes"),
    (1, "CASE1", MAY, "amend", "Unknown", "Yes"),
    (3, "CASE2", MAY, "retract"),
    (4, "CASE3", MAY, "retract"),
    (5, "CASE3", MAY, "amend"),
    (6, "CASE3", MAY, "Retract"),
]
register_example(
    "apply_case_updates",
    [("CASE1", 0, 1, 2), ("CASE3", 1, 0, 2)],
    "case_id hospitalized_bin died_bin n_updates",
    disease_registry=cases((3, {})),
    case_updates=UPDATES,
)
register_example(
    "restate_incidence",
    [(A, "updated", 1, 1, 0, 1), (B, "deleted", 1, None, 0, None)],
    "county_fips change old_case_count new_case_count old_died_n new_died_n",
    disease_registry=make_reports({}, {"county_fips": B}, {"county_fips": C}),
    case_updates=UPDATES,
)
register_example(
    "audit_quality_drift",
    [
        (3, "age: odd", 0.9, None, False),
        (36, "age: odd", 0.02, 0.01, False),
        (39, "age: odd", 0.03, 0.011, True),
    ],
    "line_no check share baseline_share drifted",
    "n_affected > 1",
    run_log_lines=make_run_log_lines(90, *[1] * 10, 2, 3),
)

# Hospital stays and linkage
register_example(
    "approx_frequent_diagnosis_pairs",
    [("A020", "I10", 2), ("I10", "A020", 1)],
    hospital_discharges=make_patient_bills(
        {},
        {"primary_dx_icd10": " a020"},
        {"primary_dx_icd10": "I10", "secondary_dx_icd10": "A02.0"},
        {"secondary_dx_icd10": "."},
    ),
)
register_example(
    "resolve_patient_identities",
    [
        ("MRN1", "MRN1", 3, 2),
        ("MRN2", "MRN1", 3, 2),
        ("MRN3", "MRN3", 1, 1),
        ("MRN9", "MRN1", 3, 2),
    ],
    hospital_discharges=make_patient_bills({}, {}, {}, {"mrn": "MRN0000000000"}),
    mrn_merges=[
        ("MRN9", "MRN1", MAY),
        ("MRN2", "MRN9", MAY),
        ("MRN3", "MRN0000000000", MAY),
        ("MRN0000000000", "MRN1", MAY),
    ],
)
register_example(
    "person_readmissions_30_day",
    [(2021, 3, 1, 2)],
    hospital_discharges=make_bills(
        make_stay("01-01", "01-02"),
        make_stay("01-20", "01-21"),
        make_stay("02-20", "02-21", mrn="MRN2"),
    ),
    mrn_merges=[("MRN1", "MRN2", MAY)],
)
register_example(
    "facility_bed_census",
    [("FAC1", date(2021, 1, 1), 3, 3 / 31, 2), ("FAC1", date(2021, 2, 1), 7, 0.25, 1)],
    hospital_discharges=make_patient_bills(
        make_stay("01-30", "02-01"),
        make_stay("01-31", "02-08"),
        make_stay("02-03", "02-03"),
    ),
)
register_example(
    "diagnosis_chapter_rates",
    [
        (A, 2021, "Infectious / Parasitic", 3, 2, 100, 3000),
        (A, 2021, "Unknown", 1, 3, 100, 1000),
    ],
    hospital_discharges=make_patient_bills(
        {},
        make_stay("03-09", "03-10"),
        make_stay("03-09", "03-01"),
        {"primary_dx_icd10": " A02.0"},
    ),
    population_denominators=[(A, 2021, 100)],
)
register_example(
    "facility_catchment",
    [("FAC1", 2021, 2, 2, A, 350, 2e5 / 350), ("FAC2", 2021, 1, 1, A, 50, 2000)],
    hospital_discharges=make_patient_bills(
        {},
        {"facility_id": "FAC2"},
        {"county_fips": B},
        {"county_fips": C},
        {"facility_id": None},
    ),
    population_denominators=[(A, 2021, 100), (B, 2021, 300)],
)
register_example(
    "source_comparison",
    [
        (A, 2021, SALMONELLA, 1, 3, 2, 1000, 3000, 0.5),
        (A, 2021, VIBRIO, 1, 0, 0, 1000, 0, None),
    ],
    hospital_discharges=make_patient_bills(
        {"secondary_dx_icd10": "A05.4"},
        {"primary_dx_icd10": "I10", "secondary_dx_icd10": "a054"},
    ),
    disease_registry=make_reports(
        {}, {}, {"hospitalized": "No"}, {"condition_name": "Yersinia"}
    ),
    population_denominators=[(A, 2021, 100)],
    condition_crosswalk=CROSSWALK,
)

# Outbreaks
register_example(
    "weekly_excess_alerts",
    [(A, SALMONELLA, date(2021, 3, 7), 3, 0.25, 0.5**0.5)],
    disease_registry=cases(
        (3, {}), (2, {"report_date": "2021-03-06"}), (2, {"county_fips": B})
    ),
)
register_example(
    "alert_clusters",
    [
        (SALMONELLA, date(2021, 3, 7), B, date(2021, 3, 14), 2, 2, 7),
        (SALMONELLA, date(2021, 3, 7), FAR, date(2021, 3, 7), 1, 1, 3),
        (SALMONELLA, date(2021, 3, 28), C, date(2021, 3, 28), 1, 1, 3),
    ],
    disease_registry=cases(
        (3, {"county_fips": B}),
        (4, {"report_date": "2021-03-14"}),
        (3, {"county_fips": C, "report_date": "2021-03-28"}),
        (3, {"county_fips": FAR}),
    ),
    county_neighbors=[(A, B), (A, C)],
)
register_example(
    "weekly_epidemic_curve",
    [
        (date(2020, 1, 5), 2, 1, 2, 2),
        (date(2020, 1, 12), 0, 0, 1, 2),
        (date(2020, 1, 19), 1, 1, 1, 3),
    ],
    "week_start case_count sporadic_count moving_mean cumulative_count",
    "week_start < '2020-01-20'",
    disease_registry=make_reports(
        {"report_date": "2020-01-05", "outbreak_id": "OB1"},
        *[{"report_date": f"2020-01-{day}"} for day in (4, 11, 19)],
    ),
    condition_crosswalk=CROSSWALK[:1],
)
register_example(
    "nowcast_weekly_cases",
    [(SALMONELLA, date(2023, 12, 24), 1, 0.25, 4, 2)],
    where="final_count > 0",
    disease_registry=cases(
        (1, {}),
        (3, {"received_at": MAY}),
        (1, {"report_date": "2023-12-25", "received_at": datetime(2023, 12, 30)}),
        (1, {"report_date": "2023-12-25", "received_at": datetime(2023, 12, 31)}),
    ),
    condition_crosswalk=CROSSWALK[:1],
)
register_example(
    "outbreak_summary",
    [
        (
            "OB1",
            4,
            3,
            2,
            date(2021, 3, 1),
            date(2021, 3, 10),
            date(2021, 3, 10),
            SALMONELLA,
            4,
            1,
        )
    ],
    disease_registry=make_reports(
        {"outbreak_id": "OB1", "died": "Yes"},
        {"outbreak_id": "OB1", "case_id": "CASE1", "county_fips": B},
        *[
            {"outbreak_id": "OB1", "condition_name": VIBRIO, "report_date": day}
            for day in ("2021-03-01", None)
        ],
        {},
    ),
)
register_example(
    "stream_weekly_counts",
    [("01", SALMONELLA, date(2021, 3, 7), 1, 1)],
    disease_registry=make_reports(
        {"received_at": datetime(2021, 3, 27, 23)},
        {"received_at": datetime(2021, 3, 28)},
    ),
)
register_example(
    "stream_ingest_discharges",
    [(1, 40)],
    "row_no patient_age",
    hospital_discharges=make_bills({}, *[{"patient_age": "41"}] * 9)[::-1],
)


@pytest.fixture(scope="module")
def worked_result(spark, request, tmp_path_factory) -> Callable:
    data_root = tmp_path_factory.mktemp("examples")

    def run_example(job: str) -> list[tuple]:
        tables, columns, where, _ = EXAMPLES[job]
        return collect_sorted_rows(
            JOBS[job](spark, write_data_folder(data_root / job, **tables)).filter(
                where
            ),
            *columns,
        )

    return run_concurrently(request, run_example)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(worked_result, job):
    assert worked_result(job=job) == [pytest.approx(row) for row in EXAMPLES[job][-1]]
