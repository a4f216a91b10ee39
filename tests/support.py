"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from surveil.schemas import INPUT_SCHEMAS
from surveil.sources.literals import create_literal_df
from surveil.sources.store import Store
from surveil.specifications import build_specification_query

# Defaults for a typical bill and case report. These and all records derived from them are synthetic test data.
DEFAULT_BILL = {
    "mrn": "MRN1",
    "admit_date": "2021-03-09",
    "discharge_date": "2021-03-12",
    "los_days": "3",
    "primary_dx_icd10": "A02.0",
    "secondary_dx_icd10": "I10",
    "patient_age": "40",
    "patient_sex": "F",
    "patient_zip": "12345",
    "facility_id": "FAC1",
    "county_fips": "01001",
    "received_at": datetime(2021, 3, 20),
}
DEFAULT_REPORT = {
    "report_date": "2021-03-10",
    "condition_name": "Salmonella",
    "icd10_code": "A02.0",
    "patient_age": "40",
    "patient_sex": "Female",
    "county_fips": "01001",
    "outbreak_id": None,
    "hospitalized": "Yes",
    "died": "No",
    "source_lab": "Lab",
    "received_at": datetime(2021, 3, 12),
}


def make_bills(*overrides: dict, first_row: int = 1) -> list[dict]:
    """Build one bill per dict of field overrides, with sequential row numbers."""
    return [
        {**DEFAULT_BILL, "row_no": row_no, **override}
        for row_no, override in enumerate(overrides, first_row)
    ]


def make_reports(*overrides: dict, first_row: int = 1) -> list[dict]:
    """Build one report per dict of field overrides, with sequential row numbers and distinct case IDs."""
    numbered = enumerate(overrides, first_row)
    return [
        {**DEFAULT_REPORT, "row_no": row_no, "case_id": f"CASE{row_no}", **override}
        for row_no, override in numbered
    ]


def write_rows(path: Path, table: str, rows: list) -> None:
    """Write dicts or tuples to a single Parquet file using the input table's schema."""
    schema = INPUT_SCHEMAS[table]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(folder: Path, **tables: list) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_df(spark: SparkSession, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    return create_literal_df(
        spark,
        [row if isinstance(row, tuple) else (row,) for row in rows],
        StructType.fromDDL(schema),
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(exact_values), [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    pairs = zip(
        sorted(_to_tuples(actual), key=_row_sort_key),
        sorted(_to_tuples(expected), key=_row_sort_key),
        strict=True,
    )
    assert [
        (left, right)
        for left, right in pairs
        if left != right and not all(map(_values_equal, left, right))
    ][:3] == []


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def run_specification(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL specification against the tables in ``data_dir``."""
    return run_sql(data_dir, build_specification_query(name))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.getAll.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


@contextmanager
def splits_that_keep_changing(spark: SparkSession) -> Iterator[None]:
    """Change scan parallelism and split size after every Parquet write to simulate dynamic executor allocation."""
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    split_size_key = "spark.sql.files.maxPartitionBytes"
    original_write = DataFrameWriter.parquet
    steps = count(1)

    def write_and_reconfigure(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        step = next(steps)
        spark.conf.set(parallelism_key, 2 + step)
        spark.conf.set(split_size_key, 4000 + 700 * step)

    with setting(spark, parallelism_key, "2"), setting(spark, split_size_key, "4000"):
        with patch.object(DataFrameWriter, "parquet", write_and_reconfigure):
            yield


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_after_writing(table: str):
    """Return a patch that simulates a crash once the table or its first bucket is published, before the write is recorded."""
    original_publish = Store.publish

    def publish_and_crash(store: Store, staged: str, name: str) -> None:
        original_publish(store, staged, name)
        if name.split("/")[0] == table:
            raise SimulatedCrash(name)

    return patch.object(Store, "publish", publish_and_crash)


@contextmanager
def buckets_read() -> Iterator[Counter]:
    """Count the distinct buckets opened for reading per table. The counter is populated when the context exits."""
    original_read = DataFrameReader.parquet
    bucket_paths = set()
    counts = Counter()

    def track_and_read(reader: DataFrameReader, *paths: str, **options) -> DataFrame:
        bucket_paths.update(Path(path) for path in paths if "/bucket=" in path)
        return original_read(reader, *paths, **options)

    with patch.object(DataFrameReader, "parquet", track_and_read):
        yield counts
    counts.update(path.parent.name for path in bucket_paths)


def run_concurrently(request, run_case: Callable) -> Callable:
    """Call ``run_case`` concurrently with the parameters of each selected test that uses the requesting fixture.

    Small jobs spend most of their time in query planning. Returns a function that looks up a test's result or re-raises its error.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = [pool.submit(run_case, **case) for case in cases]
    return lambda **case: futures[cases.index(case)].result()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
