"""Readers for input tables stored as Parquet, CSV or directories of text files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    url_decode,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from surveil.functions.numbers import to_number
from surveil.operators.skew import Lookup
from surveil.schemas import INPUT_SCHEMAS, TEXT, TIME, schema_of
from surveil.sources.audit import StageLog
from surveil.sources.filesystem import exists
from surveil.sources.scratch import checkpoint
from surveil.sources.store import Store

# Line-based tables can also be supplied as raw text files. Maps table name to (directory, file name column).
LINE_FOLDERS = {
    "discharge_file_lines": ("discharge_files", "file_name"),
    "run_log_lines": ("run_logs", "log_name"),
}
MALFORMED_COLUMN = "is_broken"

_CORRUPT_RECORD_COLUMN = "_unparsed"
# Matches a line that ends inside a quoted field. Possessive quantifiers keep matching linear-time.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns required by its schema."""


def read_table(
    spark: SparkSession, data_dir: str, name: str, log: StageLog | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, falling back to ``<name>.csv``, and apply the table's schema.

    Either path may be a file or a directory. CSV records with too few or too many fields are parsed permissively
    and counted in ``log``.
    """
    schema = INPUT_SCHEMAS[name]
    base_path = f"{data_dir}/{name}"
    if exists(spark, f"{base_path}.parquet"):
        return conform_to_schema(
            spark.read.parquet(f"{base_path}.parquet"), schema, f"{base_path}.parquet"
        )
    if exists(spark, f"{base_path}.csv"):
        raw_df = read_csv(spark, f"{base_path}.csv", "row_no")
        if log:
            log.warn_if_any(
                "broken_records",
                raw_df.filter(MALFORMED_COLUMN).count(),
                "records don't fit their header",
            )
        return conform_to_schema(raw_df, schema, f"{base_path}.csv")
    folder, file_column = LINE_FOLDERS.get(name, (None, None))
    if folder and exists(spark, f"{data_dir}/{folder}"):
        return read_lines(spark, f"{data_dir}/{folder}").withColumnRenamed(
            "file_name", file_column
        )
    raise FileNotFoundError(f"Neither {name}.parquet nor {name}.csv is in {data_dir}")


def has_extract(spark: SparkSession, data_dir: str, name: str) -> bool:
    return any(
        exists(spark, f"{data_dir}/{name}.{extension}")
        for extension in ("parquet", "csv")
    )


def read_materialized_table(
    spark: SparkSession, data_dir: str, extract: str, name: str, schema: StructType
) -> DataFrame | None:
    """Read the table ``name`` if ``data_dir`` contains it but not the extract, as in the output of a full run.

    This lets analyses skip the upstream steps. The extract always takes precedence when present, to avoid stale reads.
    """
    store = Store(spark, data_dir)
    return (
        store.read(name, schema)
        if store.has(name) and not has_extract(spark, data_dir, extract)
        else None
    )


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast the schema's columns. Missing columns raise an error; values that can't be cast become null."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [name for name in schema.names if name not in actual_types]
    if missing_columns:
        raise MissingColumnsError(
            f"{source} lacks the columns {', '.join(missing_columns)}; it has {', '.join(actual_types)}"
        )
    if list(actual_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return df.select(
        *[
            _cast_column(field, from_text=actual_types[field.name] == TEXT)
            for field in schema
        ]
    )


def _cast_column(field: StructField, from_text: bool) -> Column:
    value = col(field.name)
    cast_value = value.try_cast(field.dataType)
    if from_text and isinstance(field.dataType, IntegralType):
        # Tools that store integers as floats export values like 2020.0.
        cast_value = coalesce(cast_value, to_number(value).try_cast(field.dataType))
    return cast_value.alias(field.name)


def read_csv(
    spark: SparkSession, path: str, row_number_column: str, per_file: bool = False
) -> DataFrame:
    """Read CSV files with headers as string columns, adding ``file_name`` and the malformed flag ``is_broken``.

    If absent from the header, ``row_number_column`` is generated by ``with_row_number`` and ``received_at`` is set
    to the file modification time.

    A first pass detects files with multiline quoted fields. Only those are read unsplit, with one task per file.
    """
    unclosed_quotes_df = spark.read.text(path).filter(
        col("value").contains('"') & col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    file_path = col("_metadata.file_path")
    # Safe to collect: the driver already holds these paths to plan the scan.
    multiline_files = [
        name for (name,) in unclosed_quotes_df.select(file_path).distinct().collect()
    ]
    csv_options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    header = spark.read.csv(path, **csv_options).columns
    schema = schema_of(**dict.fromkeys([*header, _CORRUPT_RECORD_COLUMN], TEXT))
    metadata_columns = {
        "file_name": _file_name(),
        MALFORMED_COLUMN: isnotnull(_CORRUPT_RECORD_COLUMN),
    }
    if "received_at" not in header:
        metadata_columns["received_at"] = col("_metadata.file_modification_time").cast(
            TIME
        )

    def scan(multiline: bool) -> DataFrame:
        df = spark.read.csv(path, schema, multiLine=multiline, **csv_options)
        return _with_split_position(
            df.filter(file_path.isin(multiline_files) == multiline).withColumns(
                metadata_columns
            )
        )

    records_df = (
        scan(False).union(scan(True)) if multiline_files else scan(False)
    ).drop(_CORRUPT_RECORD_COLUMN)
    return (
        checkpoint(records_df)
        if row_number_column in header
        else with_row_number(records_df, row_number_column, per_file)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of text files as ``file_name``, ``line_no`` and ``line_text`` (without the line feed)."""
    lines_df = _with_split_position(
        spark.read.text(folder, lineSep="\n").withColumn("file_name", _file_name())
    )
    numbered_df = with_row_number(lines_df, "line_no", per_file=True)
    return numbered_df.select("file_name", "line_no", col("value").alias("line_text"))


def _file_name() -> Column:
    # The name is URI percent-encoded, so escape plus signs to keep them from being decoded as spaces.
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def _with_split_position(df: DataFrame) -> DataFrame:
    """Add each scanned row's source file, its input split and an ID that increases within the split."""
    return df.withColumns(
        {
            "_path": col("_metadata.file_path"),
            "_split": col("_metadata.file_block_start"),
            "_place": monotonically_increasing_id(),
        }
    )


def with_row_number(
    df: DataFrame, output_column: str, per_file: bool = False
) -> DataFrame:
    """Add a 1-based row number, ordered by file path and position within the file, without sorting the rows.

    ``df`` must have the columns from ``_with_split_position``. Only the per-split row counts are sorted and
    cumulatively summed; each row number is the split's offset plus the row's position in the split. Spark recomputes
    splits on every scan based on the available cores, so both counts and rows are read from a single checkpoint.
    """
    split_keys = ["_path", "_split"]
    df = checkpoint(df)
    split_counts_df = df.groupBy(*split_keys).agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    cumulative_window = (Window.partitionBy("_path") if per_file else Window).orderBy(
        *split_keys
    )
    offsets_df = split_counts_df.select(
        *split_keys,
        (F.sum("_rows").over(cumulative_window) - col("_last")).alias("_offset"),
    )
    joined_df = Lookup(offsets_df, split_keys).join(df, spread_by="_place")
    offset = coalesce("_offset", raise_error("A file split has no offset"))
    return joined_df.withColumn(output_column, col("_place") + offset).drop(
        *split_keys, "_place", "_offset"
    )
