"""Load incoming case report CSV files, which may contain multiline quoted fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from surveil.operators.nulls import nullify_missing_tokens
from surveil.schemas import LONG, REGISTRY_FIELDS, TEXT, schema_of
from surveil.sources.audit import Run
from surveil.sources.extracts import MALFORMED_COLUMN, conform_to_schema, read_csv

REGISTRY_RECORDS = schema_of(
    file_name=TEXT, record_no=LONG, **dict.fromkeys(REGISTRY_FIELDS, TEXT)
)


def load_registry_files(run: Run, input_dir: str) -> DataFrame:
    """Load well-formed records from a directory as untrimmed strings, converting missing-value tokens to null.

    ``record_no`` numbers records, not lines, within each ``file_name``. Records with the wrong number of fields, such
    as a sender's footer, are dropped. The loaded and malformed record counts are written to the audit log.
    """
    with run.stage("registry_files") as log:
        records = read_csv(run.store.spark, input_dir, "record_no", per_file=True)
        valid_records = conform_to_schema(
            records.filter(~col(MALFORMED_COLUMN)), REGISTRY_RECORDS, input_dir
        )
        n_loaded, n_malformed = records.select(
            count_if(~col(MALFORMED_COLUMN)), count_if(MALFORMED_COLUMN)
        ).first()
        log.count(records_loaded=n_loaded, records_broken=n_malformed)
    return nullify_missing_tokens(valid_records, REGISTRY_FIELDS)
