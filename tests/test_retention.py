"""User erasure and event expiry tests: verify the data left on disk, including after crash recovery."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.functions.clock import DAY
from footfall.jobs.retention import (
    ARCHIVE,
    ERASURES,
    EVENTS,
    SESSIONS,
    ErasableHistory,
    ExpiringHistory,
)
from footfall.schema import END, START
from footfall.sources.store import Store, Table
from tests.builders import MIDNIGHT, event, events, values


def read_column_from_files(store_dir: Path, table: Table, column: str) -> list:
    files = (store_dir / table.name).rglob("*.parquet")
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read([column])[column].to_pylist()
    ]


def fail_once_after_append(store: Store, table: Table) -> None:
    def append_then_fail(target_table: Table, df):
        del store.append
        store.append(target_table, df)
        assert target_table is table
        raise RuntimeError("simulated crash")

    store.append = append_then_fail


@pytest.fixture
def feed(spark):
    rows = [
        event(0, user="gone"),
        event(0, user="gone"),
        event(None, user="gone"),
        event(5, user=None),
        10,
        2 * DAY,
    ]
    return events(spark, *rows, event(DAY, user="gone"))


@pytest.fixture
def listed(spark):
    return spark.createDataFrame(
        [("gone",), ("gone",), ("GONE",), (None,)], "user_id string"
    )


def test_erasure_purges_user_without_rewriting_unaffected_partitions(
    spark, tmp_path, feed, listed
):
    history = ErasableHistory(spark, str(tmp_path))
    history.load(feed)
    unaffected_files = history.store.read(EVENTS, ["2024-01-03"]).inputFiles()
    fail_once_after_append(history.store, ERASURES)
    with pytest.raises(RuntimeError, match="simulated"):
        history.erase("request", listed)
    assert history.erase("request", listed) == history.erase("request", listed) == []
    assert sorted(read_column_from_files(tmp_path, EVENTS, "user_id"), key=str) == [
        None,
        "u",
        "u",
    ]
    assert read_column_from_files(tmp_path, SESSIONS, "user_id") == ["u", "u"]
    assert history.store.read(EVENTS, ["2024-01-03"]).inputFiles() == unaffected_files
    audit_rows = values(history.account("request").filter("table_name = 'events'"))
    assert [row[2:] for row in audit_rows] == [
        (1, 1, 0),
        (2, 1, 2),
        (1, 1, 0),
        (0, 0, 1),
    ]


def test_erasure_reports_stale_directories_from_earlier_run_without_deleting_them(
    spark, tmp_path, feed, listed
):
    ErasableHistory(spark, str(tmp_path)).load(feed)
    history = ErasableHistory(spark, str(tmp_path))
    stale_dirs = history.erase("request", listed)
    expected_dirs = {
        str(file.parent)
        for file in [
            *tmp_path.glob("events/*/*/*.parquet"),
            *tmp_path.glob("sessions/*/*/*.parquet"),
        ]
        if "gone" in pq.ParquetFile(file).read()["user_id"].to_pylist()
    }
    assert set(stale_dirs) == expected_dirs and values(
        history.store.read(EVENTS), "user_id"
    ) == [(None,), ("u",), ("u",)]


def test_expiry_keeps_sessions_intact_and_archives_idempotently(spark, tmp_path):
    history = ExpiringHistory(spark, str(tmp_path))
    cutoff = MIDNIGHT.date()
    long_session = [event(second, user="long") for second in range(-2 * DAY, 301, 300)]
    history.load(
        events(spark, -400, -301, event(-300, user="at the gap"), *long_session)
    )
    median = values(history.report(), "median")
    fail_once_after_append(history.store, ARCHIVE)
    with pytest.raises(RuntimeError, match="simulated"):
        history.expire(cutoff)
    assert history.expire(cutoff) == history.expire(cutoff) == []
    assert values(history.store.read(ARCHIVE), START, END, "event_count") == [
        (-400, -301, 2)
    ]
    assert (
        len(read_column_from_files(tmp_path, EVENTS, "user_id"))
        == len(long_session) + 1
    )

    history.expire(cutoff + timedelta(days=1))
    assert values(history.report()) == [
        ("c", 3, len(long_session) + 3, 0, 0, None, *median[0])
    ]
    assert read_column_from_files(tmp_path, EVENTS, "user_id") == []
