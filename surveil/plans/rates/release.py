"""Public release tables, with small counts suppressed and excluded from rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnotnull, struct, when

from surveil.operators.dedupe import top_per_group
from surveil.plans.rates.master import read_master
from surveil.schemas import CELL_KEY, COUNTY_YEAR_KEY
from surveil.sources.store import Store

# Counts below this threshold give unstable rates and risk re-identifying individuals.
MIN_CASES = 5


def rank_highest_rates(
    master: DataFrame, n: int = 10, min_cases: int = MIN_CASES
) -> DataFrame:
    eligible_cells = master.filter(
        isnotnull("incidence_rate_100k") & (col("case_count") >= min_cases)
    )
    order = [desc("incidence_rate_100k"), desc("case_count"), "county_fips"]
    return top_per_group(
        eligible_cells, ["year", "condition_name"], order, n, "position"
    ).select(
        "year",
        "condition_name",
        "position",
        "county_fips",
        "case_count",
        "population_total",
        "incidence_rate_100k",
    )


def suppress_small_cells(master: DataFrame, min_cases: int = MIN_CASES) -> DataFrame:
    """Suppress small counts, plus the next smallest where the county-year total would reveal a single suppressed cell."""
    count = col("case_count")
    is_small = count < min_cases
    sort_key = struct(count, "condition_name")
    # Each window partition has one row per condition, regardless of the county's case volume.
    county_year_window = Window.partitionBy(*COUNTY_YEAR_KEY)
    has_one_small_cell = count_if(is_small).over(county_year_window) == 1
    is_next_smallest = sort_key == F.min(when(~is_small, sort_key)).over(
        county_year_window
    )
    status = (
        when(is_small, "small")
        .when(has_one_small_cell & is_next_smallest, "complement")
        .otherwise("shown")
    )
    measure_columns = ["case_count", "population_total", "incidence_rate_100k"]
    classified = master.filter(count > 0).select(
        *CELL_KEY, status.alias("status"), *measure_columns
    )
    is_shown = col("status") == "shown"
    return classified.withColumns(
        {
            name: when(is_shown, col(name))
            for name in ("case_count", "incidence_rate_100k")
        }
    )


def top_counties_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten counties with the highest incidence for each condition and year."""
    return rank_highest_rates(read_master(spark, data_dir))


def public_release_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish county incidence as CSV with small-cell and complementary suppression applied."""
    return Store(spark, output_dir).write_csv(
        "public_release", suppress_small_cells(read_master(spark, data_dir))
    )
