"""Tests for streaming jobs across multiple micro-batches, including restarts, failures and replays."""

import random
import time
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import desc

from footfall.functions.clock import DAY
from footfall.operators.joins import union_by_name
from footfall.plans import streams
from footfall.schema import END, EVENT_SCHEMA, START
from footfall.sources.scratch import get_checkpoint_folder
from footfall.sources.tables import read_table, stream_table
from footfall.streaming.activity import CartCheckoutStream, CategoryActivityStream
from footfall.streaming.deadline import (
    OPEN_SESSIONS,
    RECENT_EVENTS,
    DeadlineSessionStream,
)
from footfall.streaming.gap_sessions import CategoryReportStream, GapSessionStream
from footfall.streaming.intake import (
    CsvIngestStream,
    SessionMatchStream,
    match_summary,
    watch_csv_folder,
)
from footfall.streaming.job import StreamJob
from footfall.streaming.monitor import FeedHealthStream
from footfall.streaming.product_sessions import ProductSessionStream, TopProductStream
from tests.builders import at, event, events, values
from tests.comparison import assert_matches_sql


def split_into_batches(
    data_dir: str, table_name: str, sort_column: str | None
) -> list[pa.Table]:
    """Split the table into four batches, sorted by `sort_column` or shuffled if it is None."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    table = (
        table.sort_by(sort_column)
        if sort_column
        else table.take(random.Random(0).sample(range(len(table)), len(table)))
    )
    batch_size = len(table) // 4 + 1
    return [
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    ]


def inject_failure_after(job: StreamJob, method_name: str) -> StreamJob:
    original = getattr(job, method_name)

    def call_then_fail(*args) -> None:
        original(*args)
        raise RuntimeError("simulated crash")

    setattr(job, method_name, call_then_fail)
    return job


def run_with_crashes(
    spark,
    build_job: Callable[[], StreamJob],
    batches: list[pa.Table],
    landing_dir: Path,
) -> StreamJob:
    """Land and process each batch, crashing the job just before the second commit and just after the third."""
    (landing_dir / "feed.parquet").mkdir(parents=True)
    for batch_id, (batch, crash_after) in enumerate(
        zip(batches, [None, "absorb", "apply_batch", None], strict=True)
    ):
        pq.write_table(batch, landing_dir / "feed.parquet" / f"{batch_id}.parquet")
        stream_df = stream_table(spark, str(landing_dir), "feed", files_per_batch=1)
        if crash_after:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                inject_failure_after(build_job(), crash_after).catch_up(stream_df)
        build_job().catch_up(stream_df)
    return build_job()


@pytest.mark.parametrize(
    ("job_type", "order", "sql"),
    [
        (GapSessionStream, "received_at", streams.STREAM_GAP_SESSIONS_SQL),
        (CategoryReportStream, None, streams.STREAM_CATEGORY_REPORT_SQL),
        (
            DeadlineSessionStream,
            "received_at",
            streams.STREAM_SESSIONS_WITH_DEADLINE_SQL,
        ),
        (ProductSessionStream, "received_at", streams.STREAM_PRODUCT_SESSIONS_SQL),
        (TopProductStream, None, streams.STREAM_TOP_PRODUCTS_SQL),
        (CategoryActivityStream, None, streams.STREAM_CATEGORY_ACTIVITY_SQL),
        (CartCheckoutStream, None, streams.STREAM_CART_CHECKOUTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_crashes_and_batching_do_not_change_the_result(
    spark, awkward_shop, tmp_path, job_type, order, sql
):
    batches = split_into_batches(awkward_shop, "shop_events", order)
    job = run_with_crashes(
        spark,
        lambda: job_type(spark, str(tmp_path / "job")),
        batches,
        tmp_path / "landing",
    )
    assert_matches_sql(job.result(), awkward_shop, sql)


def test_every_streamed_event_is_matched_or_stored_as_unmatched(
    spark, awkward_shop, tmp_path
):
    sessions_df = read_table(spark, awkward_shop, "session_buffers")
    batches = split_into_batches(awkward_shop, "late_events", None)
    job = run_with_crashes(
        spark,
        lambda: SessionMatchStream(spark, str(tmp_path / "job"), sessions_df),
        batches,
        tmp_path / "landing",
    )
    assert_matches_sql(
        match_summary(job.result()), awkward_shop, streams.STREAM_MATCH_SESSIONS_SQL
    )
    events_sql = f"SELECT * EXCLUDE (session_id, {START}, {END}) FROM ({streams.MATCH_SESSIONS_SQL})"
    assert_matches_sql(
        job.unmatched_events(), awkward_shop, f"{events_sql} WHERE session_id IS NULL"
    )


def test_health_log_resumes_open_periods_after_restart(spark, awkward_shop, tmp_path):
    (tmp_path / "shop_events.parquet").mkdir()
    for batch_id, batch in enumerate(
        split_into_batches(awkward_shop, "shop_events", "received_at")
    ):
        pq.write_table(batch, tmp_path / "shop_events.parquet" / f"{batch_id}.parquet")
        health_log_df = streams.stream_feed_health(
            spark, str(tmp_path), str(tmp_path / "log")
        )
    assert_matches_sql(health_log_df, awkward_shop, streams.STREAM_FEED_HEALTH_SQL)


def arrivals(spark, *minutes: int):
    rows = [(*event(60 * minute), at(60 * minute)) for minute in minutes]
    return spark.createDataFrame(rows, f"{EVENT_SCHEMA}, received_at timestamp_ntz")


def test_health_log_reports_zero_rows_during_outage_and_counts_overdue_rows(
    spark, tmp_path
):
    job = FeedHealthStream(spark, str(tmp_path))
    columns = ["period_start", "row_count", "overdue_rows", "is_final"]
    job.apply_batch(arrivals(spark, *range(10)), 0)
    job.apply_batch(
        union_by_name(
            arrivals(spark),
            spark.createDataFrame([(at(16 * 60),)], "tick timestamp_ntz"),
        ),
        1,
    )
    healthy_periods = [(0, 5, 0, True), (300, 5, 0, True)]
    assert values(job.result(), *columns) == [
        *healthy_periods,
        (600, 0, 0, True),
        (900, 0, 0, False),
    ]
    job.apply_batch(arrivals(spark, *range(40, 50)), 2)
    job.apply_batch(arrivals(spark, 3, 20), 3)
    outage_periods = [(60 * minute, 0, 0, True) for minute in (10, 15, 20, 25, 30, 35)]
    assert values(job.result(), *columns) == [
        *healthy_periods,
        *outage_periods,
        (2400, 5, 0, True),
        (2700, 7, 2, False),
    ]


def test_live_health_log_advances_on_processing_time_when_source_is_idle(
    spark, tmp_path
):
    (tmp_path / "feed").mkdir()
    idle_stream_df = spark.readStream.schema(arrivals(spark).schema).parquet(
        str(tmp_path / "feed")
    )
    job = FeedHealthStream(spark, str(tmp_path / "log"), period=1, patience=0)
    query = job.start(idle_stream_df, every="1 second")
    deadline = time.monotonic() + 120
    while not job.store.has_applied("stream", 3) and time.monotonic() < deadline:
        query.awaitTermination(1)
    query.stop()
    health_log_df = FeedHealthStream(spark, str(tmp_path / "log"), period=1).result()
    assert set(values(health_log_df.filter("is_final"), "row_count")) == {(0,)}


@pytest.mark.parametrize("job_type", [CategoryReportStream, TopProductStream])
def test_single_event_batch_writes_few_rows_and_leaks_no_checkpoints(
    spark, small_shop, tmp_path, job_type
):
    def count_rows_by_file() -> dict[Path, int]:
        files = [
            file
            for file in tmp_path.rglob("*.parquet")
            if file.parents[2].name not in ("report", "ranking")
        ]
        return {file: pq.read_metadata(file).num_rows for file in files}

    job = job_type(spark, str(tmp_path))
    events_df = read_table(spark, small_shop, "shop_events").dropna()
    checkpoints_before = set(
        Path(get_checkpoint_folder(spark).removeprefix("file:")).rglob("rdd-*")
    )
    job.apply_batch(events_df, 0)
    assert sum(count_rows_by_file().values()) > 10_000
    latest = events_df.orderBy(desc("event_time")).first()
    earliest = events_df.orderBy("event_time").first()
    for batch_id, row in enumerate(
        [latest, {**earliest.asDict(), "user_id": "newcomer"}], 1
    ):
        counts_before = count_rows_by_file()
        job.apply_batch(spark.createDataFrame([row], events_df.schema), batch_id)
        assert (
            0
            < sum(
                row_count
                for file, row_count in count_rows_by_file().items()
                if file not in counts_before
            )
            < 10
        )
    assert (
        set(Path(get_checkpoint_folder(spark).removeprefix("file:")).rglob("rdd-*"))
        <= checkpoints_before
    )


def test_folder_and_manifest_counts_stay_bounded_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("footfall.sources.store.MAX_FOLDERS", 2)
    job = GapSessionStream(spark, str(tmp_path))
    for batch_id in range(7):
        job.apply_batch(events(spark, 100 * batch_id), batch_id)
        assert len(job.result().inputFiles()) <= 2
    assert values(job.result(), START, END, "event_count") == [(0, 600, 7)]
    assert (
        len(list(tmp_path.glob("sessions/*"))) <= 4
        and len(list(tmp_path.glob("_manifests/*.json"))) == 2
    )


def test_each_csv_file_is_ingested_once_using_its_own_header(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(file_name: str, text: str) -> list[tuple]:
        (landing_dir / file_name).write_text(text)
        job = CsvIngestStream(spark, str(tmp_path / "job")).catch_up(
            watch_csv_folder(spark, str(landing_dir), 1)
        )
        return values(job.result(), "file_name", "user_id", "event_time")

    first = write_and_ingest(
        "a.csv",
        "category,product,userId,eventTime,eventType\nc,p,u1,2024-01-01 00:00:01,x\nbroken\n",
    )
    second = write_and_ingest(
        "b.csv",
        "eventTime,userId,eventType,category,product\r\n2024-01-01 00:00:02,u2,x,c,p\r\n",
    )
    assert first == [("a.csv", "u1", 1)] and second == [*first, ("b.csv", "u2", 2)]


def test_late_event_splits_product_session(spark, tmp_path):
    job = ProductSessionStream(spark, str(tmp_path))
    job.apply_batch(events(spark, event(-5, "first"), 0, 10, 200_000), 0)
    job.apply_batch(events(spark, event(100_000, "other")), 1)
    expected = [
        (-5, -5, "first"),
        (0, 10, "p"),
        (100_000, 100_000, "other"),
        (200_000, 200_000, "p"),
    ]
    assert values(job.result(), START, END, "product") == expected


def test_old_product_session_is_extended_and_split_without_reading_old_files(
    spark, tmp_path
):
    job = ProductSessionStream(spark, str(tmp_path))
    job.apply_batch(events(spark, event(-DAY, "first"), 0, 10, 10, 5000), 0)
    (old_partition_file,) = job.store.read(job.runs, ["2024-01-01"]).inputFiles()
    # Deliberately truncate the steps table's files so that any attempt to reread them fails.
    for path in job.store.read(job.steps).inputFiles():
        Path(urlparse(path).path).write_bytes(b"")
    job.apply_batch(events(spark, 20 * DAY + 50), 1)
    job.apply_batch(events(spark, event(20 * DAY, "other")), 2)
    assert old_partition_file in job.result().inputFiles()
    assert values(job.result(), START, END, "product", "event_count")[1:] == [
        (0, 5000, "p", 4),
        (20 * DAY, 20 * DAY, "other", 1),
        (20 * DAY + 50, 20 * DAY + 50, "p", 1),
    ]


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (TopProductStream, streams.STREAM_TOP_PRODUCTS_SQL),
        (CategoryActivityStream, streams.STREAM_CATEGORY_ACTIVITY_SQL),
    ],
    ids=["top products", "activity"],
)
def test_arrival_ordered_batches_updating_few_partitions_match_sql(
    spark, tiny_shop, tmp_path, job_type, sql
):
    job = job_type(spark, str(tmp_path))
    schema = read_table(spark, tiny_shop, "shop_events").schema
    for batch_id, batch in enumerate(
        split_into_batches(tiny_shop, "shop_events", "received_at")
    ):
        job.apply_batch(spark.createDataFrame(batch, schema), batch_id)
    assert_matches_sql(job.result(), tiny_shop, sql)


def test_checkout_is_matched_to_cart_across_midnight(spark, tmp_path):
    job = CartCheckoutStream(spark, str(tmp_path))
    job.apply_batch(events(spark, event(100, action="checkout")), 0)
    job.apply_batch(
        events(spark, event(-200, action="cart_add"), event(-201, action="cart_add")), 1
    )
    job.apply_batch(events(spark, event(-40_000, action="cart_add")), 2)
    assert values(job.result(), "cart_time", "checkout_time") == [
        (-40_000, None),
        (-201, None),
        (-200, 100),
    ]


def test_user_is_counted_once_in_windows_spanning_midnight(spark, tmp_path):
    job = CategoryActivityStream(spark, str(tmp_path))
    job.apply_batch(events(spark, 0), 0)
    job.apply_batch(events(spark, -1), 1)
    expected = [(-3600, 1, 1), (-2700, 2, 1), (-1800, 2, 1), (-900, 2, 1), (0, 1, 1)]
    assert values(job.result(), "window_start", "event_count", "users") == expected


def test_session_is_finalized_exactly_when_it_can_no_longer_change(spark, tmp_path):
    job = DeadlineSessionStream(spark, str(tmp_path))

    def apply_batch_at(batch_id: int, arrival_seconds: int, *rows: tuple) -> None:
        received_rows = [(*row, at(arrival_seconds)) for row in rows]
        job.apply_batch(
            spark.createDataFrame(
                received_rows, f"{EVENT_SCHEMA}, received_at timestamp_ntz"
            ),
            batch_id,
        )

    apply_batch_at(0, 0, event(0), event(90_000, user="fast clock"))
    apply_batch_at(1, 3600, event(0))
    apply_batch_at(2, 3900, event(299), event(300))
    apply_batch_at(3, 4200, event(None))
    assert job.finished_sessions().isEmpty()
    apply_batch_at(4, 4201, event(None))
    assert values(job.finished_sessions(), START, END, "event_count") == [(0, 300, 2)]
    assert values(job.late_events(), "event_time") == [(299,)]
    assert job.store.read(OPEN_SESSIONS).isEmpty()
    assert values(job.store.read(RECENT_EVENTS), "user_id") == [("fast clock",)]


def test_job_rejects_reset_batch_ids(spark, tmp_path):
    job = GapSessionStream(spark, str(tmp_path))
    job.apply_batch(events(spark, 0), 5)
    with pytest.raises(RuntimeError, match="behind its tables"):
        job.apply_batch(events(spark, 1), 0)


def test_job_rejects_restart_with_different_gap(spark, tmp_path):
    GapSessionStream(spark, str(tmp_path), gap=60).apply_batch(events(spark, 0), 0)
    with pytest.raises(ValueError, match="gap=60"):
        GapSessionStream(spark, str(tmp_path))
