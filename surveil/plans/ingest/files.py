"""Ingestion of discharge CSV files: strict parsing, line count reconciliation and merging into the stays table.

The files are processed as a DataFrame of lines, so a large file is partitioned across tasks like any other
table and an unclosed quote can't corrupt the following lines.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from surveil.operators.dedupe import keep_first
from surveil.operators.nulls import nullify_missing_tokens
from surveil.operators.skew import Lookup
from surveil.plans.ingest.discharges import (
    BILL_KEY,
    STAY_KEY,
    admission_week,
    deduplicate_bills,
    read_bills,
    standardize_stays,
)
from surveil.schemas import (
    CLEAN_STAYS_SCHEMA,
    DISCHARGE_FIELDS,
    LONG,
    TEXT,
    extend_schema,
)
from surveil.sources.audit import Run
from surveil.sources.batches import KeyedTable
from surveil.sources.extracts import read_table
from surveil.sources.scratch import checkpoint_with_metrics
from surveil.sources.store import Store

MERGED_STAYS = extend_schema(
    CLEAN_STAYS_SCHEMA, file_name=TEXT, line_no=LONG, admit_date_sent=TEXT
)
# Deduplication order: extract bills (null file_name) by row number, then file bills by file name and line number.
PRECEDENCE = ("file_name", "line_no", "row_no")
LINE_OUTCOMES = ("loaded", "empty", "malformed", "rejected")

# Possessive quantifiers keep matching linear in time and avoid stack growth on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD}){{{len(DISCHARGE_FIELDS) - 1}}}\z"
_HEADER = rf"\A\x{{FEFF}}?{','.join(DISCHARGE_FIELDS)}\r?\z"


def _line_content() -> Column:
    text = col("line_text")
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add the file's ``header_ok`` flag and the line's ``outcome``: ``header`` or one of ``LINE_OUTCOMES``."""
    first_line = F.min("line_no")
    first_header = F.min(when(col("line_text").rlike(_HEADER), col("line_no")))
    file_stats_df = lines_df.groupBy("file_name").agg(
        first_line.alias("first_line"),
        first_line.eqNullSafe(first_header).alias("header_ok"),
        count("*").alias("n"),
    )
    outcome = (
        when(col("line_no") == col("first_line"), "header")
        .when(~col("header_ok"), "rejected")
        .when(col("line_text").isin("", "\r"), "empty")
        .when(_line_content().rlike(_RECORD), "loaded")
        .otherwise("malformed")
    )
    joined_df = Lookup(file_stats_df, ["file_name"]).join(
        lines_df, spread_by="line_no", counts="n"
    )
    return joined_df.withColumn("outcome", outcome).drop("first_line", "n")


def parse_records(classified_df: DataFrame) -> DataFrame:
    """Parse the loaded lines into untrimmed string columns, with missing-value tokens set to null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(_line_content(), lit(",")), lit(f"({_FIELD}),"))
    split_df = classified_df.filter("outcome = 'loaded'").select(
        "file_name", "line_no", fields.alias("fields")
    )
    field_cols = [
        unquote(get("fields", index)).alias(name)
        for index, name in enumerate(DISCHARGE_FIELDS)
    ]
    return nullify_missing_tokens(
        split_df.select("file_name", "line_no", *field_cols), DISCHARGE_FIELDS
    )


def quarantined_lines(classified_df: DataFrame) -> DataFrame:
    """Return malformed lines and all lines of rejected files, each with its quarantine reason."""
    reason = when(~col("header_ok"), "wrong_header").when(
        col("outcome") == "malformed", "malformed"
    )
    return classified_df.select(
        "file_name", "line_no", "line_text", reason.alias("reason")
    ).dropna(subset=["reason"])


def file_manifest(classified_df: DataFrame) -> DataFrame:
    outcome_col = col("outcome")
    return classified_df.groupBy("file_name", "header_ok").agg(
        count_if(outcome_col != "header").alias("n_lines"),
        *[
            count_if(outcome_col == outcome).alias(f"n_{outcome}")
            for outcome in LINE_OUTCOMES
        ],
    )


def _as_merged_stays(bills_df: DataFrame) -> DataFrame:
    """Standardize extract or file bills to ``MERGED_STAYS``, with nulls in the other source's lineage columns."""
    stays_df = standardize_stays(bills_df)
    missing_fields = [
        field for field in MERGED_STAYS if field.name not in stays_df.columns
    ]
    aligned_df = stays_df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    return aligned_df.select(*MERGED_STAYS.names)


def merge_records(run: Run, stays_table: KeyedTable, records_df: DataFrame) -> None:
    """Upsert file records into the stays table, and log how many were added and skipped."""
    with run.stage(f"merge_files_{stays_table.next_batch}") as log:
        records_df, metric_values = checkpoint_with_metrics(records_df, rows=count("*"))
        deduplicated_df = keep_first(
            records_df, BILL_KEY, ["file_name", "line_no"], sift=True
        )
        upserts_df = stays_table.leading(_as_merged_stays(deduplicated_df), *PRECEDENCE)
        n_added = upserts_df.count()
        stays_table.upsert(upserts_df)
        log.count(added=n_added, skipped=metric_values["rows"] - n_added)


def _read_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_lines(read_table(spark, data_dir, "discharge_file_lines"))


def read_discharge_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse discharge files against the schema, quarantining malformed lines and files with invalid headers."""
    classified_df = _read_classified(spark, data_dir)
    Store(spark, output_dir).write(
        "discharge_file_quarantine", quarantined_lines(classified_df)
    )
    return parse_records(classified_df)


def discharge_file_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Count each file's loaded, empty, malformed and rejected lines, and record the totals in the audit log."""
    run = Run.open(spark, output_dir, run_time)
    metrics = {
        "files": count("*"),
        "files_rejected": count_if(~col("header_ok")),
        **{
            f"lines_{outcome}": coalesce(F.sum(f"n_{outcome}"), lit(0))
            for outcome in LINE_OUTCOMES
        },
    }
    with run.stage("discharge_files") as log:
        manifest_df = file_manifest(_read_classified(spark, data_dir))
        stored_df, metric_values = run.store.write_measured(
            "discharge_file_manifest", manifest_df, metrics
        )
        log.count(**metric_values)
    return stored_df


def merge_discharge_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge stays from backlog files into the stored table without duplicating existing stays.

    Every call merges the current contents of the extract and the files, so the result is independent of arrival order.
    """
    run = Run.open(spark, output_dir, run_time)
    stays_table = KeyedTable(
        run.store, "discharges_merged", MERGED_STAYS, STAY_KEY, admission_week()
    )
    stays_table.merge(
        _as_merged_stays(deduplicate_bills(read_bills(spark, data_dir), sift=True)),
        *PRECEDENCE,
    )
    merge_records(run, stays_table, parse_records(_read_classified(spark, data_dir)))
    return stays_table.read().drop("admit_date_sent")
