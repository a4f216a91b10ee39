"""Handing a full run to tools that read CSV, with control figures by which the receiver can check the transfer."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from surveil.operators.quality import FINDINGS_SCHEMA
from surveil.plans.rates.master import sort_by_total_cases
from surveil.plans.runs.full_run import run_pending_stages
from surveil.schemas import (
    CLEAN_CASES_SCHEMA,
    CLEAN_STAYS_SCHEMA,
    CONDITION_SUMMARY_SCHEMA,
    COUNTY_YEAR_KEY,
    COUNTY_YEAR_RATES_SCHEMA,
    DOUBLE,
    INT,
    MASTER_SCHEMA,
    TEXT,
    schema_of,
)
from surveil.sources.audit import Run
from surveil.sources.literals import create_literal_df
from surveil.sources.store import Store

DELIVERY = "delivery"
# The run that closed the study period.
FINAL_RUN_TIME = datetime(2024, 7, 1, 6)

_COLUMN_METADATA_SCHEMA = schema_of(table_name=TEXT, column_name=TEXT, position=INT)
_CELL_VALUE_SCHEMA = schema_of(position=INT, number=DOUBLE, text=TEXT)


def read_delivery_tables(run: Run) -> dict[str, DataFrame]:
    """A finished run's tables in their published layout, each named after the job that gives its rows."""
    store = run.store
    stamp = lit(f"{run.time:%Y-%m-%d %H:%M:%S}").alias("run_timestamp")
    finding = ["check", "n_affected", "action"]
    return {
        "ingest_discharges": store.read("discharges_clean", CLEAN_STAYS_SCHEMA).drop(
            "county_fips", "row_no"
        ),
        "ingest_registry": store.read("registry_clean", CLEAN_CASES_SCHEMA).drop(
            "row_no"
        ),
        "master_incidence": store.read("master_incidence", MASTER_SCHEMA),
        "county_year_rates": store.read_csv(
            "county_year_rates", COUNTY_YEAR_RATES_SCHEMA
        ).orderBy(*COUNTY_YEAR_KEY),
        "condition_summary": sort_by_total_cases(
            store.read_csv("condition_summary", CONDITION_SUMMARY_SCHEMA)
        ),
        "discharge_quality_report": store.read(
            "discharges_quality", FINDINGS_SCHEMA
        ).select("dataset", *finding, stamp),
        "registry_quality_report": store.read(
            "registry_quality", FINDINGS_SCHEMA
        ).select(*finding, "dataset", stamp),
    }


def compute_control_totals(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> DataFrame:
    """Per table and column, the exact numbers of rows, nulls and different values, and the extremes."""

    def cells(name: str, table: DataFrame) -> DataFrame:
        def cell(position: int, column: str) -> Column:
            is_number = isinstance(table.schema[column].dataType, NumericType)
            number, text = (
                (col(column), lit(None)) if is_number else (lit(None), col(column))
            )
            return struct(
                lit(position), number.cast("double"), text.cast("string")
            ).cast(_CELL_VALUE_SCHEMA)

        each_column = array(
            *[
                cell(position, column)
                for position, column in enumerate(table.columns, 1)
            ]
        )
        return table.select(lit(name).alias("table_name"), inline(each_column))

    long_form = reduce(
        DataFrame.union, [cells(name, table) for name, table in tables.items()]
    )
    is_null = isnull("number") & isnull("text")
    counts = {
        "n_rows": F.sum("count"),
        "n_null": F.sum(when(is_null, col("count"))),
        "n_distinct": count_if(~is_null),
    }
    figures = (
        long_form.groupBy(*long_form.columns)
        .count()
        .groupBy("table_name", "position")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            *[
                bound(kind).alias(f"{bound.__name__}_{kind}")
                for kind in ("number", "text")
                for bound in (F.min, F.max)
            ],
        )
    )
    headers = [
        (name, column, place)
        for name, table in tables.items()
        for place, column in enumerate(table.columns, 1)
    ]
    described = create_literal_df(spark, headers, _COLUMN_METADATA_SCHEMA).join(
        figures, ["table_name", "position"], "left"
    )
    return described.select(
        *_COLUMN_METADATA_SCHEMA.names, *figures.columns[2:]
    ).fillna(0, list(counts))


def hand_off_run_as_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = FINAL_RUN_TIME,
) -> DataFrame:
    """Deliver a full run's clean tables, master table, summaries and quality reports as CSV, with control figures.

    Stages that the run has finished aren't repeated. The seven tables replace the previous delivery together, and the
    figures are taken from the delivered files.
    """
    run = run_pending_stages(spark, data_dir, output_dir, run_time)
    tables = read_delivery_tables(run)
    output = run.audit_store
    with output.replacing(DELIVERY) as folder:
        for name, table in tables.items():
            Store(spark, folder).write_csv(name, table)
    read_back = {
        name: output.read_csv(f"{DELIVERY}/{name}", table.schema)
        for name, table in tables.items()
    }
    return output.write_csv(
        f"{DELIVERY}/control_figures", compute_control_totals(spark, read_back)
    )
