"""Rates by sex and age band, and direct and indirect age standardization."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from surveil.functions.numbers import PER_100K, per_100k
from surveil.operators.grid import cross_join_levels
from surveil.plans.ingest.denominators import read_denominators
from surveil.plans.ingest.registry import read_cases
from surveil.plans.linkage.conditions import read_listed_conditions
from surveil.plans.rates.master import select_countable_cases
from surveil.schemas import CELL_KEY, COUNTY_YEAR_KEY
from surveil.vocabulary import AGE_RANGE

AGE_BANDS = ("under18", "18to64", "65plus")
STRATA = ("male", "female", *AGE_BANDS)
Z_95 = 1.96


def _sum_over_age_bands(band_expr: Callable[[str], Column]) -> Column:
    return reduce(operator.add, map(band_expr, AGE_BANDS))


def _cases_col(stratum: str) -> Column:
    return col(f"cases_{stratum}")


def _population_col(stratum: str) -> Column:
    return col(f"population_{stratum}")


def count_cases_by_stratum(cases: DataFrame) -> DataFrame:
    """Return one row per cell with a ``cases_<stratum>`` count for each sex and age band."""
    age, (min_age, max_age) = col("patient_age"), AGE_RANGE
    predicates = {
        "male": col("sex") == "Male",
        "female": col("sex") == "Female",
        "under18": (age >= min_age) & (age < 18),
        "18to64": (age >= 18) & (age < 65),
        "65plus": age.between(65, max_age),
    }
    count_exprs = [
        count_if(predicate).alias(f"cases_{stratum}")
        for stratum, predicate in predicates.items()
    ]
    return (
        select_countable_cases(cases, "sex", "patient_age")
        .groupBy(*CELL_KEY)
        .agg(*count_exprs)
    )


def with_stratum_populations(denominators: DataFrame) -> DataFrame:
    """Derive ``population_18to64``, the only age band missing from the population table."""
    working_age = (
        _population_col("total")
        - _population_col("under18")
        - _population_col("65plus")
    )
    return denominators.withColumn("population_18to64", working_age)


def _filter_complete_age_bands(denominators: DataFrame) -> DataFrame:
    return with_stratum_populations(denominators).filter(
        reduce(operator.and_, [_population_col(b) > 0 for b in AGE_BANDS])
    )


def compute_stratum_rates(strata: DataFrame, denominators: DataFrame) -> DataFrame:
    structs = [
        struct(
            lit(s).alias("stratum"),
            _cases_col(s).alias("case_count"),
            _population_col(s).alias("population"),
        )
        for s in STRATA
    ]
    unpivoted = strata.join(
        with_stratum_populations(denominators), COUNTY_YEAR_KEY, "left"
    ).select(*CELL_KEY, inline(array(*structs)))
    return unpivoted.filter("case_count > 0").withColumn(
        "rate_100k", per_100k("case_count", "population")
    )


def standardize_directly(strata: DataFrame, denominators: DataFrame) -> DataFrame:
    """Weight each cell's age-specific rates by the pooled age distribution of all county-years."""
    valid_denominators = _filter_complete_age_bands(denominators)
    weights = [
        try_divide(F.sum(_population_col(band)), F.sum("population_total")).alias(band)
        for band in AGE_BANDS
    ]
    weighted = strata.join(valid_denominators, COUNTY_YEAR_KEY).withColumn(
        "weights", valid_denominators.agg(struct(*weights)).scalar()
    )

    def case_weight(band: str) -> Column:
        return col("weights")[band] / _population_col(band)

    return weighted.select(
        *CELL_KEY,
        _sum_over_age_bands(_cases_col).alias("case_count"),
        per_100k(_sum_over_age_bands(_cases_col), "population_total").alias(
            "crude_rate_100k"
        ),
        (
            PER_100K
            * _sum_over_age_bands(lambda band: _cases_col(band) * case_weight(band))
        ).alias("adjusted_rate_100k"),
        (
            PER_100K
            * sqrt(
                _sum_over_age_bands(
                    lambda band: _cases_col(band) * case_weight(band) ** 2
                )
            )
        ).alias("standard_error"),
    ).filter("case_count > 0")


def _byar_limit(count: Column, z: float) -> Column:
    """Compute a Poisson confidence limit using Byar's approximation."""
    return when(
        count > 0, count * (1 - 1 / (9 * count) + z / (3 * sqrt(count))) ** 3
    ).otherwise(0.0)


def standardize_indirectly(
    strata: DataFrame, denominators: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compare each county's observed cases with those expected from the overall rates per year and age band."""
    grid = cross_join_levels(_filter_complete_age_bands(denominators), conditions).join(
        strata, CELL_KEY, "left"
    )
    # Each window partition has one row per county, so its size is bounded by the population table.
    window = Window.partitionBy("condition_name", "year")

    def expected_cases(band: str) -> Column:
        overall_rate = F.sum(_cases_col(band)).over(window) / F.sum(
            _population_col(band)
        ).over(window)
        return _population_col(band) * overall_rate

    yearly = grid.fillna(0, [f"cases_{band}" for band in AGE_BANDS]).withColumn(
        "expected", _sum_over_age_bands(expected_cases)
    )
    totals = yearly.groupBy("county_fips", "condition_name").agg(
        F.sum(_sum_over_age_bands(_cases_col)).alias("observed"),
        F.sum("expected").alias("expected"),
    )
    observed = col("observed")
    numerators = {
        "ratio": observed,
        "lower_95": _byar_limit(observed, -Z_95),
        "upper_95": _byar_limit(observed + 1, Z_95),
    }
    return totals.withColumns(
        {
            name: try_divide(numerator, "expected")
            for name, numerator in numerators.items()
        }
    )


def incidence_by_sex_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's incidence by sex and by age band, using stratum-specific denominators."""
    return compute_stratum_rates(
        count_cases_by_stratum(read_cases(spark, data_dir)),
        read_denominators(spark, data_dir),
    )


def age_adjusted_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-adjusted rates so that counties with different age distributions are comparable."""
    return standardize_directly(
        count_cases_by_stratum(read_cases(spark, data_dir)),
        read_denominators(spark, data_dir),
    )


def standardized_incidence_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's age-standardized ratio of observed to expected cases, with 95% confidence limits."""
    strata = count_cases_by_stratum(read_cases(spark, data_dir))
    conditions = read_listed_conditions(spark, data_dir)
    return standardize_indirectly(
        strata, read_denominators(spark, data_dir), conditions
    )
