"""Tests for customer data erasure. All customers and phone numbers are synthetic."""

import pyarrow.parquet as pq
import pytest

from ringledger.jobs.erasure import Archive, ErasureResult
from ringledger.schemas import LAKE_CALLS, LAKE_CUSTOMERS, SOURCE_CUSTOMERS
from tests.support import assert_rows_equal, collect_column, list_files, make_df

# (run day, customer_id, destination_number)
CALLS = [
    (1, "leaver", "+9 000"),
    (2, "leaver", "+9 555"),
    (2, "stayer", "(9) 555"),
    (2, None, "9444"),
    (2, "LEAVER", "unknown"),
    (3, "stayer", "+9 000"),
]
SNAPSHOTS = [(1, "leaver", "+9 444"), (2, "leaver", "none"), (2, "stayer", "1")]
REMAINING_ROWS = [
    ("stayer", None),
    (None, None),
    ("LEAVER", "unknown"),
    ("stayer", "+9 000"),
]


@pytest.fixture
def customers(spark):
    cancelled_customer = {
        "customer_id": "leaver",
        "phone_number": "+9 555",
        "status": " Cancelled",
    }
    return make_df(
        spark,
        SOURCE_CUSTOMERS,
        [cancelled_customer, {"customer_id": "stayer", "status": "active"}],
    )


@pytest.fixture
def archive(spark, tmp_path):
    calls = [
        {"cdr_id": str(n), "customer_id": customer_id, "destination_number": number}
        | {"object_key": f"cdr-data/2024/11/0{day}/run_r/a.parquet"}
        for n, (day, customer_id, number) in enumerate(CALLS)
    ]
    snapshots = [
        {
            "snapshot_at": f"2024-11-0{day}",
            "customer_id": customer_id,
            "phone_number": number,
        }
        for day, customer_id, number in SNAPSHOTS
    ]
    archive = Archive(spark, str(tmp_path))
    archive.store(
        make_df(spark, LAKE_CALLS, calls), make_df(spark, LAKE_CUSTOMERS, snapshots)
    )
    return archive


def assert_erased(archive, folder):
    assert_rows_equal(
        archive.calls.read().select("customer_id", "destination_number"), REMAINING_ROWS
    )
    assert collect_column(archive.snapshots.read(), "customer_id") == ["stayer"]
    content = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in folder.glob("**/*.parquet")
        ]
    )
    assert [
        identifier for identifier in ("leaver", "555", "444") if identifier in content
    ] == []


def test_erases_data_from_all_files_without_rewriting_unaffected_partitions(
    archive, customers, tmp_path
):
    unaffected_files = list_files(tmp_path, "calls/rows/day=2024-11-03/*")
    assert archive.erase_cancelled(customers) == ErasureResult(2, 2, 2)
    assert_erased(archive, tmp_path)
    assert (
        unaffected_files
        and list_files(tmp_path, "calls/rows/day=2024-11-03/*") == unaffected_files
    )
    assert archive.erase_cancelled(customers) == ErasureResult(0, 0, 0)
    assert_erased(archive, tmp_path)


@pytest.mark.parametrize("table", ["calls", "snapshots"])
def test_recovers_from_interrupted_partition_overwrite_without_data_loss(
    archive, customers, tmp_path, monkeypatch, table
):
    def delete_partition_and_fail(_):
        for file in tmp_path.glob(f"{table}/rows/day=2024-11-02/*.parquet"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(getattr(archive, table), "load", delete_partition_and_fail)
        archive.erase_cancelled(customers)
    archive.erase_cancelled(customers)
    assert_erased(archive, tmp_path)
