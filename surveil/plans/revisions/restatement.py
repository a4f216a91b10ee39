"""Incrementally correct a published master table by rewriting only the changed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, struct, when, year

from surveil.functions.numbers import PER_100K, rate_per
from surveil.plans.ingest.denominators import read_denominators
from surveil.plans.ingest.registry import (
    read_cases_with_arrival,
    read_deduplicated_cases,
)
from surveil.plans.rates.master import (
    build_master,
    cell_aggregations,
    aggregate_cells,
    read_master,
    with_rates,
)
from surveil.plans.revisions.case_updates import current_cases, read_updates
from surveil.schemas import CELL_KEY, MASTER_SCHEMA
from surveil.sources.batches import DELETED_COLUMN, KeyedTable
from surveil.sources.scratch import checkpoint
from surveil.sources.store import Store

FIRST_PUBLISHED_TABLE = "master_first_published"
# Measures shown with old and new values in a restatement notice: output name -> master table column.
RESTATED_MEASURES = {
    "case_count": "case_count",
    "hospitalized_n": "hospitalized_n",
    "died_n": "died_n",
    "rate_100k": "incidence_rate_100k",
}


def read_corrected_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from deduplicated cases with their updates applied."""
    corrected = current_cases(
        read_deduplicated_cases(spark, data_dir), read_updates(spark, data_dir)
    )
    return build_master(corrected, read_denominators(spark, data_dir))


def find_changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cells that differ between two master tables, with their measures in ``old`` and ``new`` structs."""
    measures = struct(*[name for name in MASTER_SCHEMA.names if name not in CELL_KEY])
    joined = old.select(*CELL_KEY, measures.alias("old")).join(
        new.select(*CELL_KEY, measures.alias("new")), CELL_KEY, "full"
    )
    return joined.filter(~equal_null("old", "new"))


def apply_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Upsert the output of ``find_changed_cells``. Idempotent, since it writes full values rather than deltas."""
    table.upsert(
        changes.select(*CELL_KEY, "new.*", isnull("new").alias(DELETED_COLUMN))
    )


def build_restatement_notice(changes: DataFrame) -> DataFrame:
    change_type = (
        when(isnull("new"), "deleted").when(isnull("old"), "added").otherwise("updated")
    )
    measures = [
        col(version)[source_col].alias(f"{version}_{name}")
        for name, source_col in RESTATED_MEASURES.items()
        for version in ("old", "new")
    ]
    return changes.select(*CELL_KEY, change_type.alias("change"), *measures)


def restate_incidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct the stored master table for case updates and duplicate reports, and return the changed cells.

    Changes are relative to the table as first published in the output directory.
    """
    store = Store(spark, output_dir)
    if not store.has(FIRST_PUBLISHED_TABLE):
        store.write(FIRST_PUBLISHED_TABLE, read_master(spark, data_dir))
    baseline = store.read(FIRST_PUBLISHED_TABLE, MASTER_SCHEMA)
    table = KeyedTable(store, "master_restated", MASTER_SCHEMA, CELL_KEY)
    table.upsert(baseline, batch=0)
    apply_changes(
        table, find_changed_cells(table.read(), read_corrected_master(spark, data_dir))
    )
    return build_restatement_notice(find_changed_cells(baseline, table.read()))


def aggregate_cells_by_lateness(cases: DataFrame) -> DataFrame:
    """Aggregate cases by cell and ``is_late``, which flags reports received after the end of their report year."""
    return aggregate_cells(
        cases.withColumn("is_late", year("received_at") > col("report_year")), "is_late"
    )


def filter_years_with_late_reports(cells_by_lateness: DataFrame) -> DataFrame:
    """Return combined on-time and late cell totals, only for the years that have late reports."""
    affected = cells_by_lateness.join(
        cells_by_lateness.filter("is_late").select("year").distinct(),
        "year",
        "left_semi",
    )
    return affected.groupBy(*CELL_KEY).agg(
        *[F.sum(name).alias(name) for name in cell_aggregations()]
    )


def compare_provisional_to_final(
    master: DataFrame, cells_by_lateness: DataFrame
) -> DataFrame:
    late_counts = cells_by_lateness.filter("is_late").select(
        *CELL_KEY, col("case_count").alias("late_count")
    )
    provisional_count = col("case_count") - col("late_count")
    return (
        master.join(late_counts, CELL_KEY, "left")
        .fillna(0, ["late_count"])
        .select(
            *CELL_KEY,
            provisional_count.alias("provisional_count"),
            "late_count",
            col("case_count").alias("final_count"),
            rate_per(provisional_count, "population_total", PER_100K, digits=2).alias(
                "provisional_rate_100k"
            ),
            col("incidence_rate_100k").alias("final_rate_100k"),
        )
    )


def refresh_closed_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish rates from on-time reports, overwrite year partitions that have late reports, and compare the two."""
    store = Store(spark, output_dir)
    denominators = read_denominators(spark, data_dir)
    cells = checkpoint(
        aggregate_cells_by_lateness(read_cases_with_arrival(spark, data_dir))
    )
    store.write(
        "master_by_year",
        with_rates(cells.filter("NOT is_late").drop("is_late"), denominators),
        ["year"],
    )
    final_master = store.write_partitions(
        "master_by_year",
        with_rates(filter_years_with_late_reports(cells), denominators),
        "year",
    )
    return compare_provisional_to_final(final_master, cells)
