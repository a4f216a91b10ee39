"""Tests for readers, the table store, keyed tables, checkpoints and the audit log."""

from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import count, count_distinct, raise_error

from surveil.schemas import (
    DISCHARGE_FIELDS,
    INPUT_SCHEMAS,
    INT,
    REGISTRY_FIELDS,
    TEXT,
    schema_of,
)
from surveil.sources.audit import Run, read_audit_log
from surveil.sources.batches import BUCKETS_SETTING, DELETED_COLUMN, KeyedTable
from surveil.sources.extracts import (
    MissingColumnsError,
    read_csv,
    read_lines,
    read_table,
)
from surveil.sources.filesystem import exists
from surveil.sources.scratch import checkpoint, checkpoint_root, temporary_checkpoints
from surveil.sources.store import Store
from tests.support import (
    SimulatedCrash,
    make_df,
    collect_sorted_rows,
    setting,
    crash_after_writing,
    write_rows,
)

MONDAY = datetime(2024, 7, 1, 2)
TUESDAY = datetime(2024, 7, 2, 2)
KEY_VALUE_SCHEMA = schema_of(key=TEXT, value=INT)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_csv_extract_is_read_as_strings_by_column_name(spark, tmp_path):
    header = ",".join(["comment", *reversed(DISCHARGE_FIELDS)])
    (tmp_path / "hospital_discharges.csv").write_text(
        f'{header}\r\nx,01001,"FAC ""1"", east",00501,NA, 40 ,,A02,3,b,a,007\r\ncut,1\r\n'
    )
    df = read_table(spark, str(tmp_path), "hospital_discharges")
    assert df.dtypes == [
        (column.name, column.dataType.simpleString())
        for column in INPUT_SCHEMAS["hospital_discharges"]
    ]
    columns = [
        "row_no",
        "mrn",
        "patient_age",
        "patient_sex",
        "patient_zip",
        "facility_id",
        "county_fips",
    ]
    assert collect_sorted_rows(df, *columns) == [
        (1, "007", " 40 ", "NA", "00501", 'FAC "1", east', "01001"),
        (2, None, None, None, None, None, "1"),
    ]
    assert df.filter("received_at IS NULL").isEmpty()


def test_csv_denominators_keep_leading_zeros_and_read_invalid_numbers_as_null(
    spark, tmp_path
):
    header = ",".join(INPUT_SCHEMAS["population_denominators"].names)
    (tmp_path / "population_denominators.csv").write_text(
        f"{header}\n01001,2020,500.0,many,NA,,7,Census\n"
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "population_denominators")
    ) == [("01001", 2020, 500, None, None, None, 7, "Census")]


@pytest.mark.parametrize(("mark", "line_end"), [("", "\n"), ("\ufeff", "\r\n")])
def test_quoted_newlines_do_not_split_records(spark, tmp_path, mark, line_end):
    lines = [
        mark + ",".join(REGISTRY_FIELDS),
        f'A{"," * 10}"two ""x""\nlines"',
        "",
        f'B{"," * 10}5" tall',
        "",
    ]
    (tmp_path / "disease_registry.csv").write_bytes(line_end.join(lines).encode())
    df = read_table(spark, str(tmp_path), "disease_registry")
    assert collect_sorted_rows(df, "row_no", "case_id", "source_lab") == [
        (1, "A", 'two "x"\nlines'),
        (2, "B", '5" tall'),
    ]


def test_only_multiline_csv_files_are_read_as_single_split(spark, tmp_path):
    for name, field in {"plain": '"a, b"', "spanning": '"a,\nb"'}.items():
        (tmp_path / f"{name} file.csv").write_text(
            "n,text\n" + "".join(f"{n},{field}\n" for n in range(300))
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        grouped = read_csv(spark, str(tmp_path), "n").groupBy("file_name", "text")
    assert collect_sorted_rows(grouped.agg(count("*"), count_distinct("_split"))) == [
        ("plain file.csv", "a, b", 300, 4),
        ("spanning file.csv", "a,\nb", 300, 1),
    ]


def test_errors_identify_missing_columns_and_tables(spark, tmp_path):
    (tmp_path / "county_neighbors.csv").write_text("county_fips,other\n1,2\n")
    write_rows(tmp_path / "condition_crosswalk.parquet", "disease_registry", [])
    with pytest.raises(MissingColumnsError, match="lacks the columns neighbor_fips"):
        read_table(spark, str(tmp_path), "county_neighbors")
    with pytest.raises(MissingColumnsError, match="lacks the columns category"):
        read_table(spark, str(tmp_path), "condition_crosswalk")
    with pytest.raises(FileNotFoundError, match="mrn_merges"):
        read_table(spark, str(tmp_path), "mrn_merges")


def test_rows_are_numbered_in_file_order_across_splits(spark, tmp_path):
    table_dir = tmp_path / "hospital_discharges.csv"
    table_dir.mkdir()
    for name, row_numbers in {
        "b.csv": range(301, 1001),
        "a.csv": range(1, 301),
    }.items():
        (table_dir / name).write_text(
            "\n".join(
                [",".join(DISCHARGE_FIELDS), *[str(n) + "," * 10 for n in row_numbers]]
            )
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        df = read_table(spark, str(tmp_path), "hospital_discharges")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1700"):
        assert collect_sorted_rows(df, "row_no", "mrn") == [
            (n, str(n)) for n in range(1, 1001)
        ]


def test_read_lines_keeps_empty_lines_and_carriage_returns(spark, tmp_path):
    files = {
        "a b+c.log": ["one\r", "", "three"],
        "long.log": [f"line {n}" for n in range(400)],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        rows = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    assert rows == [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def test_csv_round_trip_is_lossless(spark, store):
    texts = [
        "007",
        " a ",
        "",
        None,
        'a,"b"',
        '"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\r",
        "\\",
        '\\"',
        "#x",
        "NA",
        "é🦠",
        "\t",
        "a\0b",
    ]
    df = make_df(
        spark,
        "text string, n int, year int",
        *[(text, n, n % 2 or None) for n, text in enumerate(texts)],
    )
    store.write_csv("export", df, ["year"])
    assert collect_sorted_rows(
        store.write_csv("export", df, ["year"])
    ) == collect_sorted_rows(df)


def test_write_overwrites_table_and_write_partitions_overwrites_only_matching_partitions(
    spark, store
):
    store.write("table", make_df(spark, "year int, n int", (2019, 0)), ["year"])
    store.write(
        "table", make_df(spark, "year int, n int", (2020, 1), (2021, 2)), ["year"]
    )
    assert collect_sorted_rows(
        store.write_partitions(
            "table", make_df(spark, "year int, n int", (2021, 3)), "year"
        )
    ) == [(2020, 1), (2021, 3)]


@pytest.mark.parametrize(
    ("write", "read"), [(Store.write, Store.read), (Store.write_csv, Store.read_csv)]
)
def test_failed_write_preserves_previous_table(spark, store, write, read):
    df = make_df(spark, "key string, value int", ("a", 1))
    write(store, "table", df)
    with pytest.raises(SparkRuntimeException, match="disk full"):
        write(
            store, "table", df.withColumn("value", raise_error("disk full").cast("int"))
        )
    assert store.has("table") and collect_sorted_rows(
        read(store, "table", KEY_VALUE_SCHEMA)
    ) == [("a", 1)]


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/a", "*"])
def test_table_path_must_be_strictly_inside_output_dir(store, name):
    with pytest.raises(ValueError, match="Not a table name"):
        store.path(name)


def test_keyed_table_matches_dict_model_and_is_readable_as_plain_parquet(spark, store):
    expected = {}
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "b": None},
        {"c": 3},
        {"b": 4, None: 4},
        {"a": None, "c": None},
    ]
    for batch_index, changes in enumerate(batches):
        # The bucket count is fixed at table creation; later settings are ignored.
        with setting(spark, BUCKETS_SETTING, str(7 + batch_index)):
            table = KeyedTable(store, "current", KEY_VALUE_SCHEMA, ["key"])
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(
            make_df(spark, f"key string, value int, {DELETED_COLUMN} boolean", *rows)
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(collect_sorted_rows(table.read())) == expected
        assert collect_sorted_rows(
            spark.read.parquet(store.path("current")), "key", "value"
        ) == collect_sorted_rows(table.read())


def test_keyed_table_applies_batch_atomically_and_exactly_once(spark, store):
    def open_table() -> KeyedTable:
        return KeyedTable(store, "current", KEY_VALUE_SCHEMA, ["key"])

    def make_batch(value: int):
        return make_df(
            spark, "key string, value int", *[(key, value) for key in "abcdefgh"]
        )

    open_table().upsert(make_batch(1), batch=0)
    with pytest.raises(SparkRuntimeException, match="disk full"):
        open_table().upsert(
            make_batch(2).withColumn("value", raise_error("disk full").cast("int")),
            batch=1,
        )
    assert (open_table().next_batch, collect_sorted_rows(open_table().read())) == (
        1,
        collect_sorted_rows(make_batch(1)),
    )
    with crash_after_writing("current"), pytest.raises(SimulatedCrash):
        open_table().upsert(make_batch(3), batch=1)
    open_table().upsert(make_batch(4), batch=1)
    assert (open_table().next_batch, collect_sorted_rows(open_table().read())) == (
        2,
        collect_sorted_rows(make_batch(3)),
    )


def test_temporary_checkpoints_are_deleted_on_context_exit(spark):
    existing_df = checkpoint(spark.range(1))
    with temporary_checkpoints():
        retained_df = checkpoint(spark.range(1), lasting=True)
        temporary_df = checkpoint(spark.range(1))
    assert [
        exists(spark, df.inputFiles()[0])
        for df in (existing_df, retained_df, temporary_df)
    ] == [True, True, False]


def test_audit_log_records_runs_and_failures_without_duplicate_counts(spark, tmp_path):
    def run_stage(run_time, fail=False):
        with Run.open(spark, str(tmp_path), run_time).stage("load") as log:
            log.count(rows=5)
            log.warn_if_any("gaps", 0, "never shown")
            if fail:
                raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        run_stage(MONDAY, fail=True)
    assert not Run.open(spark, str(tmp_path), MONDAY).finished("load")
    for run_time in (MONDAY, MONDAY, TUESDAY):
        run_stage(run_time)
    audit_df = read_audit_log(spark, str(tmp_path))
    assert collect_sorted_rows(
        audit_df.filter("event = 'count'"), "run_timestamp", "value"
    ) == [(MONDAY, 5), (TUESDAY, 5)]
    assert collect_sorted_rows(audit_df.groupBy("event").count()) == [
        ("count", 2),
        ("end", 2),
        ("failure", 1),
        ("start", 4),
    ]


def test_timezone_aware_run_time_is_converted_to_utc(spark, tmp_path):
    assert (
        Run.open(
            spark,
            str(tmp_path),
            datetime(2024, 7, 1, 4, tzinfo=timezone(timedelta(hours=2))),
        ).time
        == MONDAY
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        checkpoint_root(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(make_fake_session({}))
