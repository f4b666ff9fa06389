"""Tests for stored tables: atomic updates, idempotent batch replays, and minimal file rewrites."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from footfall.functions.clock import DAY, truncate_to_day, start_of_day
from footfall.jobs.deliveries import RestatedReport, SessionUpserts, WeeklySessions
from footfall.plans.deliveries import INCREMENTAL_SESSION_TABLE_SQL
from footfall.plans.sql_parts import (
    SESSION,
    gap_labels_sql,
    session_table_sql,
    usable_rows_sql,
)
from footfall.schema import END, START
from footfall.sources.store import Store, Table
from footfall.sources.tables import read_table, replace_table
from tests.builders import event, events, values
from tests.comparison import assert_matches_sql
from tests.measures import capture_physical_plans

COUNTS = Table(
    "counts", "name string, count bigint", lambda: col("name"), counters=["count"]
)


def add(store: Store, batch_id: str, **counts: int) -> None:
    with store.transaction(batch_id):
        store.append(
            COUNTS, store.spark.createDataFrame(list(counts.items()), COUNTS.schema)
        )


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    add(store, "first", a=1)
    with pytest.raises(RuntimeError), store.transaction("second"):
        store.replace(COUNTS, spark.createDataFrame([("b", 2)], COUNTS.schema))
        raise RuntimeError
    for reader in (store, Store(spark, str(tmp_path))):
        assert values(reader.read(COUNTS)) == [("a", 1)]
        assert reader.has_applied("first") and not reader.has_applied("second")


def test_compaction_merges_deltas_and_drops_partitions_that_net_to_zero(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("footfall.sources.store.MAX_FOLDERS", 3)
    store = Store(spark, str(tmp_path))
    for i in range(4):
        add(store, f"batch {i}", a=(-1) ** i, b=2)
        assert values(store.read(COUNTS)) == [("a", 1), ("b", 2 * i + 2)][i % 2 :]
    assert (
        store.partitions(COUNTS) == {"b"} and len(store.read(COUNTS).inputFiles()) == 1
    )


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    active_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    for batch_id in "wxyz":
        add(active_writer, batch_id, a=1)
    with pytest.raises(FileExistsError):
        add(stale_writer, "other", a=5)
    assert values(Store(spark, str(tmp_path)).read(COUNTS)) == [("a", 4)]


def test_cleanup_deletes_only_old_versions_from_current_run(spark, tmp_path: Path):
    add(Store(spark, str(tmp_path)), "earlier run", a=1)
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    store = Store(spark, str(tmp_path))
    for batch_id in "wxyz":
        with store.transaction(batch_id):
            store.replace(COUNTS, store.read(COUNTS))
    assert previous_run_files <= set(tmp_path.rglob("*.parquet"))
    assert len(list((tmp_path / "counts").iterdir())) == 3
    assert store.unused_folders() == [
        str(path.parents[1]) for path in previous_run_files
    ]


def test_weekly_batches_resume_after_failure_and_skip_replays(
    spark, awkward_shop, tmp_path
):
    source_df = read_table(spark, awkward_shop, "shop_events")

    def inject_read_error(condition):
        return source_df.withColumn(
            "category",
            when(condition, raise_error("unreadable")).otherwise(col("category")),
        )

    is_before_cutoff = col("received_at") < start_of_day(date(2025, 3, 17))
    table = WeeklySessions(spark, str(tmp_path))
    table.catch_up(source_df.filter(is_before_cutoff))
    with pytest.raises(PySparkException, match="unreadable"):
        table.deliver(date(2025, 3, 17), inject_read_error(~is_before_cutoff))

    resumed_table = WeeklySessions(spark, str(tmp_path))
    resumed_table.deliver(date(2025, 3, 10), inject_read_error(is_before_cutoff))
    resumed_table.catch_up(source_df)
    assert_matches_sql(
        resumed_table.sessions(), awkward_shop, INCREMENTAL_SESSION_TABLE_SQL
    )


def test_resume_pushes_down_single_range_filter_excluding_processed_weeks(
    spark, tiny_shop, tmp_path
):
    source_df = read_table(spark, tiny_shop, "shop_events")
    table = WeeklySessions(spark, str(tmp_path))
    for day in (3, 10, 17, 24):
        table.deliver(date(2025, 3, day), events(spark))
    expected_filter = "Or(LessThan(received_at,2025-03-03T00:00),GreaterThanOrEqual(received_at,2025-03-31T00:00))"
    assert any(
        expected_filter in plan
        for plan in capture_physical_plans(spark, lambda: table.catch_up(source_df))
    )
    assert min(values(table.sessions(), "last_delivery")) == (date(2025, 3, 31),)


def test_resume_prunes_daily_partitions_of_processed_weeks(spark, tmp_path):
    events_df = events(spark, 0, 7 * DAY - 100, 7 * DAY + 100).withColumn(
        "received_at", col("event_time")
    )
    source_df = replace_table(
        events_df.withColumn("received_day", truncate_to_day("received_at")),
        str(tmp_path / "feed"),
        "received_day",
    )
    table = WeeklySessions(spark, str(tmp_path / "table"))
    table.deliver(date(2024, 1, 1), source_df.filter("received_day < '2024-01-08'"))
    # Truncate the first week's files so that any attempt to reread them fails.
    for file in tmp_path.glob("feed/received_day=2024-01-0[17]/*.parquet"):
        file.write_bytes(b"")
    table.catch_up(source_df)
    assert values(table.sessions(), START, "event_count") == [
        (0, 1),
        (7 * DAY - 100, 2),
    ]


def test_upsert_is_idempotent_and_matches_full_recompute(spark, awkward_shop, tmp_path):
    change_logs = []
    for _ in range(2):
        table = SessionUpserts(spark, str(tmp_path))
        table.load(read_table(spark, awkward_shop, "shop_events"))
        table.upsert("late", read_table(spark, awkward_shop, "late_events"))
        change_logs.append(values(table.changes("late")))
    all_events_sql = usable_rows_sql(
        "(FROM shop_events UNION ALL BY NAME FROM late_events)"
    )
    assert change_logs[0] == change_logs[1]
    assert_matches_sql(
        table.sessions(),
        awkward_shop,
        f"SELECT {SESSION} FROM {session_table_sql(gap_labels_sql(all_events_sql))}",
    )


def test_late_event_updates_multi_day_session_without_rewriting_other_partitions(
    spark, tmp_path
):
    table = SessionUpserts(spark, str(tmp_path))
    table.load(
        events(
            spark, *range(-2 * DAY, 3 * DAY + 1, 300), event(-DAY - 5000, user="other")
        )
    )
    files_before = set(table.sessions().inputFiles())
    table.upsert("late", events(spark, DAY + 5000))
    assert values(table.changes("late"), START, END, "change") == [
        (-2 * DAY, 3 * DAY, "grown")
    ]
    (new_file,) = set(table.sessions().inputFiles()) - files_before
    assert len(files_before) == 2 and spark.read.parquet(new_file).count() == 1


def test_restatement_moves_session_to_previous_day_and_preserves_other_files(
    spark, tmp_path
):
    report = RestatedReport(spark, str(tmp_path))
    report.load(events(spark, 100, 5 * DAY))
    (unaffected_file,) = (
        path for path in report.report().inputFiles() if "2024-01-06" in path
    )
    assert report.restate("late", events(spark, -100)) == {"2023-12-31", "2024-01-01"}
    assert report.restate("late", events(spark, -100)) == set()
    expected = [(date(2023, 12, 31), 402, True), (date(2024, 1, 6), 1, False)]
    assert values(report.report(), "session_day", "median", "restated") == expected
    assert unaffected_file in report.report().inputFiles()
