"""Hospital utilization: hospitalization rates, catchment populations and bed occupancy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    datediff,
    day,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from surveil.functions.numbers import per_100k
from surveil.operators.nulls import drop_null_keys
from surveil.plans.ingest.denominators import (
    join_denominators,
    read_denominators,
    read_populated_county_years,
)
from surveil.plans.ingest.discharges import read_stays
from surveil.schemas import COUNTY_YEAR_KEY


def select_stays_with_county_year(stays_df: DataFrame, *columns: str) -> DataFrame:
    """Select the stays with a non-null county and admission year (``year``), including the given columns."""
    return drop_null_keys(
        stays_df.withColumnRenamed("admit_year", "year"), COUNTY_YEAR_KEY, *columns
    )


def chapter_rates(stays_df: DataFrame, denominators_df: DataFrame) -> DataFrame:
    los_days = col("los_days_calculated")
    grouped = select_stays_with_county_year(
        stays_df, "icd10_chapter", "los_days_calculated"
    ).groupBy(*COUNTY_YEAR_KEY, "icd10_chapter")
    counts_df = grouped.agg(
        count("*").alias("n_stays"),
        avg(when(los_days >= 0, los_days)).alias("mean_los_days"),
    )
    return join_denominators(counts_df, denominators_df).withColumn(
        "stays_per_100k", per_100k("n_stays", "population_total")
    )


def estimate_catchment_populations(
    stays_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Allocate each county's population to facilities in proportion to their share of the county's stays."""
    flows_df = (
        select_stays_with_county_year(stays_df, "facility_id")
        .dropna()
        .groupBy(*COUNTY_YEAR_KEY, "facility_id")
        .count()
    )
    # Each window partition has one row per facility, regardless of the county's stay count.
    share = col("count") / F.sum("count").over(Window.partitionBy(*COUNTY_YEAR_KEY))
    allocated_df = flows_df.join(population_df, COUNTY_YEAR_KEY).withColumn(
        "residents", share * col("population_total")
    )
    totals_df = allocated_df.groupBy("facility_id", "year").agg(
        F.sum("count").alias("n_stays"),
        count("*").alias("n_counties"),
        min_by("county_fips", struct(-col("count"), "county_fips")).alias(
            "main_county"
        ),
        F.sum("residents").alias("catchment_population"),
    )
    return totals_df.withColumn(
        "stays_per_100k", per_100k("n_stays", "catchment_population")
    )


def monthly_census(stays_df: DataFrame) -> DataFrame:
    """Compute patient nights and mean and peak occupancy for each facility and month with an overnight stay.

    Stays aren't exploded into one row per night. Each emits +1 on admission and -1 on discharge, and the
    running sum of a facility's daily deltas is its occupancy until the next change.
    """
    overnight_df = drop_null_keys(
        stays_df, ["facility_id", "admit_date", "discharge_date"]
    ).filter("discharge_date > admit_date")
    deltas_df = overnight_df.selectExpr(
        "facility_id", "stack(2, admit_date, 1, discharge_date, -1) AS (day, change)"
    )
    window = Window.partitionBy("facility_id").orderBy("day")
    occupancy_df = (
        deltas_df.groupBy("facility_id", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "beds": F.sum("change").over(window),
                "last_night": date_sub(lead("day").over(window), 1),
            }
        )
    )
    months = explode(
        sequence(trunc("day", "month"), "last_night", expr("INTERVAL 1 MONTH"))
    )
    nights = (
        datediff(least("last_night", last_day("month")), greatest("day", "month")) + 1
    )
    patient_nights = F.sum(col("beds") * nights)
    return (
        occupancy_df.filter("beds > 0")
        .withColumn("month", months)
        .groupBy("facility_id", "month")
        .agg(
            patient_nights.alias("patient_nights"),
            (patient_nights / day(last_day("month"))).alias("mean_beds"),
            F.max("beds").alias("peak_beds"),
        )
    )


def facility_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient nights and mean and peak occupied beds per facility and month."""
    return monthly_census(read_stays(spark, data_dir))


def diagnosis_chapter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stays per 100,000 residents and mean length of stay for each county, year and diagnosis chapter."""
    return chapter_rates(
        read_stays(spark, data_dir), read_denominators(spark, data_dir)
    )


def facility_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each facility's catchment population as the denominator for its hospitalization rate."""
    return estimate_catchment_populations(
        read_stays(spark, data_dir), read_populated_county_years(spark, data_dir)
    )
