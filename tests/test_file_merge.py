"""Verify that merging a small backlog does not rewrite the stays from the discharge extract."""

from unittest.mock import patch

import pyarrow.parquet as pq

from surveil.catalog import JOBS
from surveil.schemas import DISCHARGE_FIELDS
from tests.support import DEFAULT_BILL, make_bills, write_data_folder


def test_merge_writes_extract_rows_only_once(spark, tmp_path):
    lines = [
        ",".join(DISCHARGE_FIELDS),
        ",".join(DEFAULT_BILL[name] for name in DISCHARGE_FIELDS),
    ]
    data_dir = write_data_folder(
        tmp_path / "data",
        hospital_discharges=make_bills(*[{"mrn": f"MRN{n}"} for n in range(2, 52)]),
        discharge_file_lines=[
            ("backlog.csv", line_no, text) for line_no, text in enumerate(lines, 1)
        ],
    )
    with patch(
        "surveil.sources.scratch.checkpoint_root",
        return_value=f"{tmp_path}/out/scratch",
    ):
        assert (
            JOBS["merge_discharge_files"](spark, data_dir, f"{tmp_path}/out").count()
            == 51
        )
    written_rows = [
        row
        for file in tmp_path.glob("out/**/*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert sorted(row["row_no"] for row in written_rows if row.get("row_no")) == list(
        range(1, 51)
    )
