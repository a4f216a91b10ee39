"""Tests that stored tables remain consistent when any filesystem rename fails."""

from itertools import count

import pytest

from surveil.sources import store as storing
from surveil.sources.batches import BUCKETS_SETTING, KeyedTable
from surveil.sources.filesystem import move
from surveil.sources.store import Store
from tests.support import make_df, collect_sorted_rows, setting

ROW_SCHEMA = "key long, value string"


def fail_renames(monkeypatch: pytest.MonkeyPatch, failing_calls: range) -> None:
    """Raise OSError on rename calls whose zero-based index is in `failing_calls`."""
    call_counter = count()

    def flaky_move(*args) -> None:
        if next(call_counter) in failing_calls:
            raise OSError("failure made up for the test")
        move(*args)

    monkeypatch.setattr(storing, "move", flaky_move)


@pytest.mark.parametrize("failing", [0, 1])
def test_failed_rename_preserves_previous_table(spark, tmp_path, monkeypatch, failing):
    store = Store(spark, tmp_path)
    old_df = make_df(spark, ROW_SCHEMA, (1, "old"))
    store.write("table", old_df)
    fail_renames(monkeypatch, range(failing, failing + 1))
    with pytest.raises(OSError):
        store.write("table", make_df(spark, ROW_SCHEMA, (1, "new")))
    assert collect_sorted_rows(store.read("table", old_df.schema)) == [(1, "old")]


@pytest.mark.parametrize("n_done", range(5))
def test_keyed_table_preserves_buckets_on_crash_after_any_rename(
    spark, tmp_path, monkeypatch, n_done
):
    def upsert_batch(value: str, batch_id: int, n_buckets: int) -> KeyedTable:
        df = make_df(spark, ROW_SCHEMA, *[(key, value) for key in range(12)])
        with setting(spark, BUCKETS_SETTING, str(n_buckets)):
            table = KeyedTable(Store(spark, tmp_path), "table", df.schema, ["key"])
        table.upsert(df, batch_id)
        return table

    upsert_batch("old", batch_id=0, n_buckets=3)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_renames(patch, range(n_done, 99))
        upsert_batch("new", batch_id=1, n_buckets=3)
    assert collect_sorted_rows(upsert_batch("new", batch_id=1, n_buckets=1).read()) == [
        (key, "new") for key in range(12)
    ]
