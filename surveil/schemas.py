"""Explicit schemas for the input tables and the intermediate tables passed between stages.

Schemas are never inferred: inference would parse county and ZIP codes as numbers and drop their leading zeros.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, /, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType(schema.fields + schema_of(**columns).fields)


DISCHARGE_FIELDS = (
    "mrn",
    "admit_date",
    "discharge_date",
    "los_days",
    "primary_dx_icd10",
    "secondary_dx_icd10",
    "patient_age",
    "patient_sex",
    "patient_zip",
    "facility_id",
    "county_fips",
)
REGISTRY_FIELDS = (
    "case_id",
    "report_date",
    "condition_name",
    "icd10_code",
    "patient_age",
    "patient_sex",
    "county_fips",
    "outbreak_id",
    "hospitalized",
    "died",
    "source_lab",
)
POPULATION_FIELDS = (
    "population_total",
    "population_male",
    "population_female",
    "population_under18",
    "population_65plus",
)

COUNTY_YEAR_KEY = ["county_fips", "year"]
CELL_KEY = ["county_fips", "year", "condition_name"]

INPUT_SCHEMAS = {
    "hospital_discharges": schema_of(
        row_no=LONG, **dict.fromkeys(DISCHARGE_FIELDS, TEXT), received_at=TIME
    ),
    "disease_registry": schema_of(
        row_no=LONG, **dict.fromkeys(REGISTRY_FIELDS, TEXT), received_at=TIME
    ),
    "population_denominators": schema_of(
        county_fips=TEXT,
        year=INT,
        **dict.fromkeys(POPULATION_FIELDS, LONG),
        data_source=TEXT,
    ),
    "discharge_file_lines": schema_of(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "case_updates": schema_of(
        update_id=LONG,
        case_id=TEXT,
        updated_at=TIME,
        change_type=TEXT,
        hospitalized=TEXT,
        died=TEXT,
        outbreak_id=TEXT,
    ),
    "mrn_merges": schema_of(mrn=TEXT, other_mrn=TEXT, merged_at=TIME),
    "link_reviews": schema_of(
        review_id=LONG, registry_row_no=LONG, discharge_row_no=LONG, is_match=INT
    ),
    "run_log_lines": schema_of(log_name=TEXT, line_no=LONG, line_text=TEXT),
    "condition_crosswalk": schema_of(
        icd10_code=TEXT, condition_name=TEXT, category=TEXT
    ),
    "county_code_changes": schema_of(old_fips=TEXT, new_fips=TEXT, changed_on=DATE),
    "county_neighbors": schema_of(county_fips=TEXT, neighbor_fips=TEXT),
}

CLEAN_STAYS_SCHEMA = schema_of(
    mrn=TEXT,
    admit_date=DATE,
    discharge_date=DATE,
    los_days_recorded=DOUBLE,
    los_days_calculated=INT,
    primary_dx_icd10=TEXT,
    secondary_dx_icd10=TEXT,
    patient_age=DOUBLE,
    sex=TEXT,
    patient_zip=TEXT,
    facility_id=TEXT,
    admit_year=INT,
    age_valid=INT,
    zip_valid=INT,
    icd10_chapter=TEXT,
    county_fips=TEXT,
    row_no=LONG,
)

CLEAN_CASES_SCHEMA = schema_of(
    case_id=TEXT,
    report_date=DATE,
    report_year=INT,
    condition_name=TEXT,
    icd10_code=TEXT,
    patient_age=DOUBLE,
    sex=TEXT,
    county_fips=TEXT,
    outbreak_id=TEXT,
    is_outbreak_case=INT,
    hospitalized=TEXT,
    hospitalized_bin=INT,
    died=TEXT,
    died_bin=INT,
    source_lab=TEXT,
    age_missing=INT,
    row_no=LONG,
)

DENOMINATORS_SCHEMA = schema_of(
    county_fips=TEXT,
    year=INT,
    **dict.fromkeys(POPULATION_FIELDS, LONG),
    source_rows=LONG,
)

MASTER_SCHEMA = schema_of(
    county_fips=TEXT,
    year=INT,
    condition_name=TEXT,
    case_count=LONG,
    hospitalized_n=DOUBLE,
    hospitalized_unk=LONG,
    died_n=DOUBLE,
    died_unk=LONG,
    outbreak_cases=LONG,
    population_total=LONG,
    incidence_rate_100k=DOUBLE,
    hospitalized_pct=DOUBLE,
    case_fatality_pct=DOUBLE,
)

COUNTY_YEAR_RATES_SCHEMA = schema_of(
    county_fips=TEXT,
    year=INT,
    total_cases=LONG,
    population_total=LONG,
    total_hospitalized=DOUBLE,
    total_deaths=DOUBLE,
    all_condition_rate_100k=DOUBLE,
)

CONDITION_SUMMARY_SCHEMA = schema_of(
    condition_name=TEXT,
    total_cases=LONG,
    total_hospitalized=DOUBLE,
    total_deaths=DOUBLE,
    n_county_years=LONG,
    mean_rate_100k=DOUBLE,
    hospitalization_rate=DOUBLE,
    case_fatality_rate=DOUBLE,
)
