"""Detect clusters with a space-time scan statistic based on Kulldorff's method.

A cylinder is a zone (a single county, or a county and its neighbors) over a span of weeks. Under the null
hypothesis, a zone's share of a condition's cases in those weeks equals its share of the population.
Conditioning on the total for the same weeks controls for seasonality and trend.

Significance is computed without Monte Carlo simulation. A cylinder's log likelihood ratio ``L`` is the exponent
of the Chernoff bound, so its tail probability under the null is at most ``exp(-L)``. A Bonferroni correction for
the number of cylinders searched per condition gives a valid, somewhat conservative p-value for the whole scan.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    every,
    exp,
    explode,
    expr,
    get,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    some,
    struct,
    unix_date,
    when,
)

from surveil.operators.dedupe import keep_first
from surveil.plans.ingest.denominators import read_populated_county_years
from surveil.plans.ingest.registry import read_cases
from surveil.plans.outbreaks.clusters import symmetrize_neighbors
from surveil.plans.outbreaks.weekly import select_weekly_cases
from surveil.plans.rates.geography import build_neighborhoods
from surveil.schemas import COUNTY_YEAR_KEY
from surveil.sources.extracts import read_table
from surveil.sources.scratch import checkpoint, checkpoint_with_metrics

ZONE_KEY = ["center", "with_neighbors"]
CYLINDER_KEY = ["condition_name", *ZONE_KEY, "last_week"]


def build_scan_zones(populations: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return one row per zone and member county."""
    counties = populations.select("county_fips").distinct()
    single_county_zones = counties.select(
        col("county_fips").alias("center"),
        "county_fips",
        lit(False).alias("with_neighbors"),
    )
    return single_county_zones.union(
        build_neighborhoods(counties, symmetrize_neighbors(neighbors)).withColumn(
            "with_neighbors", lit(True)
        )
    )


def _with_trailing_sums(
    counts: DataFrame, partition_cols: list[str], max_weeks: int, output_col: str
) -> DataFrame:
    """Replace the weekly ``count`` with an array of trailing sums over 1 to ``max_weeks`` calendar weeks."""
    window = Window.partitionBy(*partition_cols).orderBy(unix_date("last_week"))
    sums = [
        F.sum("count").over(window.rangeBetween(-7 * lookback, 0))
        for lookback in range(max_weeks)
    ]
    return counts.withColumn(output_col, array(*sums)).drop("count")


def _log_likelihood_ratio(observed: Column, expected: Column, total: Column) -> Column:
    outside_term = when(
        total > observed,
        (total - observed) * log((total - observed) / (total - expected)),
    )
    return when(
        observed > expected,
        observed * log(observed / expected) + coalesce(outside_term, lit(0.0)),
    )


def score_cylinders(
    cases: DataFrame, populations: DataFrame, zones: DataFrame, max_weeks: int
) -> DataFrame:
    """Score every cylinder with a case in its last week; ending on an empty week never increases the score.

    Each week is assigned to the year of its Wednesday, and each cylinder uses the populations for its last week.
    """
    year = F.year(date_add("last_week", 3))
    week = col("week_start").alias("last_week")
    counts = (
        select_weekly_cases(cases)
        .groupBy("condition_name", "county_fips", week)
        .count()
    )
    weekly = checkpoint(
        counts.withColumn("year", year).join(populations, COUNTY_YEAR_KEY, "left_semi")
    )
    count_sum = F.sum("count").alias("count")

    totals = weekly.groupBy("condition_name", "last_week").agg(count_sum)
    totals = _with_trailing_sums(totals, ["condition_name"], max_weeks, "totals")
    totals = totals.withColumn(
        "n_weeks", count("*").over(Window.partitionBy("condition_name"))
    )
    zone_counts = (
        weekly.join(zones, "county_fips").groupBy(*CYLINDER_KEY).agg(count_sum)
    )
    zone_counts = _with_trailing_sums(
        zone_counts, ["condition_name", *ZONE_KEY], max_weeks, "counts"
    ).withColumn("year", year)

    zone_populations = (
        zones.join(populations, "county_fips")
        .groupBy(*ZONE_KEY, "year")
        .agg(
            count("*").alias("n_counties"),
            F.sum("population_total").alias("population"),
        )
    )
    zone_populations = zone_populations.join(
        populations.groupBy("year").agg(F.sum("population_total").alias("everyone")),
        "year",
    )
    n_tests = (
        zones.select(*ZONE_KEY).distinct().agg(count("*")).scalar()
        * col("n_weeks")
        * max_weeks
    )
    joined = zone_counts.join(zone_populations, [*ZONE_KEY, "year"]).join(
        totals, ["condition_name", "last_week"]
    )
    cylinders = joined.select("*", posexplode("counts").alias("earlier", "observed"))

    total = get("totals", "earlier")
    expected = total * (col("population") / col("everyone"))
    score = _log_likelihood_ratio(col("observed"), expected, total)
    return cylinders.select(
        "condition_name",
        *ZONE_KEY,
        "n_counties",
        date_sub("last_week", 7 * col("earlier")).alias("first_week"),
        "last_week",
        "observed",
        expected.alias("expected"),
        score.alias("log_likelihood_ratio"),
        least(n_tests * exp(-score), lit(1.0)).alias("p_value"),
    )


def remove_overlapping_cylinders(cylinders: DataFrame, zones: DataFrame) -> DataFrame:
    """Greedily select cylinders by descending score so that no two share a county-week for the same condition.

    Each iteration selects all cylinders that rank first in every county-week they cover, then drops the
    candidates that overlap them.
    """
    indexed = checkpoint(cylinders.withColumn("id", monotonically_increasing_id()))
    sort_key = struct(
        -col("log_likelihood_ratio"), "with_neighbors", "center", "last_week"
    ).alias("rank")
    weeks = explode(sequence("first_week", "last_week", expr("INTERVAL 7 DAYS")))
    candidates = indexed.join(zones, ZONE_KEY).select(
        "id", sort_key, "county_fips", weeks.alias("week"), "condition_name"
    )
    # Window partitions stay small: only nearby zones cover a county-week, and a cylinder covers few county-weeks.
    county_week_window = Window.partitionBy("county_fips", "week", "condition_name")
    cylinder_window = Window.partitionBy("id")
    selected = []
    while True:
        ranked = (
            candidates.withColumn(
                "leads", row_number().over(county_week_window.orderBy("rank")) == 1
            )
            .withColumn("wins", every("leads").over(cylinder_window))
            .withColumn("settled", some("wins").over(county_week_window))
            .withColumn("settled", some("settled").over(cylinder_window))
        )
        ranked, metrics = checkpoint_with_metrics(
            ranked.filter("wins OR NOT settled"), open=count_if(~col("wins"))
        )
        selected.append(ranked.filter("wins"))
        candidates = ranked.filter("NOT wins")
        if not metrics["open"]:
            return indexed.join(
                reduce(DataFrame.union, selected), "id", "left_semi"
            ).drop("id")


def find_significant_clusters(
    cases: DataFrame,
    populations: DataFrame,
    neighbors: DataFrame,
    max_weeks: int = 6,
    alpha: float = 0.05,
) -> DataFrame:
    """Return significant, non-overlapping cylinders, considering only the top-scoring span per ``CYLINDER_KEY``."""
    zones = checkpoint(build_scan_zones(populations, neighbors))
    significant = score_cylinders(cases, populations, zones, max_weeks).filter(
        col("p_value") <= alpha
    )
    best_spans = keep_first(
        significant, CYLINDER_KEY, [desc("log_likelihood_ratio"), desc("first_week")]
    )
    return remove_overlapping_cylinders(best_spans, zones).withColumnRenamed(
        "center", "center_fips"
    )


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-overlapping space-time clusters with significantly more cases than expected for their population."""
    neighbors = read_table(spark, data_dir, "county_neighbors")
    return find_significant_clusters(
        read_cases(spark, data_dir),
        read_populated_county_years(spark, data_dir),
        neighbors,
    )
