"""Jobs that sessionize, validate, deduplicate or export event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from footfall.functions.clock import truncate_to_day
from footfall.functions.csv_fields import strip_byte_order_mark
from footfall.jobs.concurrency import run_concurrently
from footfall.jobs.session_report import load_events
from footfall.operators.gaps import aggregate_sessions
from footfall.reports.quality import distinct_events
from footfall.schema import EVENT_COLUMNS
from footfall.sources.csv_events import parse_lines
from footfall.sources.csv_exports import export_csv, write_csv
from footfall.sources.events import usable_events
from footfall.sources.files import require_disjoint_paths
from footfall.sources.scratch import checkpoint_rows
from footfall.sources.tables import replace_table

# Inactivity gap for opaque session ids: five hours, so a day's browsing with breaks stays in one session.
LONG_GAP_SECONDS = 18_000


def run_aggregate_sessions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    gap: int = LONG_GAP_SECONDS,
    single_file: bool = False,
) -> DataFrame:
    """Label the input events with opaque session ids and bounds, overwrite the CSV output, and return the result."""
    require_disjoint_paths(spark, input_path, output_path)
    events = usable_events(load_events(spark, input_path))
    return export_csv(aggregate_sessions(events, gap=gap), output_path, single_file)


def write_events_csv(
    events: DataFrame, output_path: str, single_file: bool = False
) -> None:
    """Overwrite a CSV directory with the five event columns of all rows with a non-null ``event_time``."""
    write_csv(
        events.filter(col("event_time").isNotNull()).select(*EVENT_COLUMNS),
        output_path,
        single_file,
    )


def write_deduplicated_events(events: DataFrame, output_path: str) -> DataFrame:
    """Deduplicate timestamped events, overwrite a Parquet table partitioned by ``event_day``, and return it."""
    deduped = distinct_events(events.filter(col("event_time").isNotNull()))
    return replace_table(
        deduped.withColumn("event_day", truncate_to_day("event_time")),
        output_path,
        "event_day",
    )


def quarantine_lines(lines: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into the ``events`` and ``quarantine`` Parquet tables under ``output_path`` and return both.

    ``lines`` has the columns ``file_name``, ``line_no`` and ``line_text``; line 1 is the header. The job fails if the
    combined row count of the two tables does not match the number of data lines.
    """
    data_lines = lines.filter(col("line_no") > 1)
    missing_key_reason = when(isnull("user_id"), "no_user").when(
        isnull("category"), "no_category"
    )
    headers = lines.filter(col("line_no") == 1).withColumn(
        "line_text", strip_byte_order_mark(col("line_text"))
    )
    parsed = parse_lines(data_lines, headers, "file_name")
    validated = checkpoint_rows(
        parsed.withColumn("reason", coalesce("fault", missing_key_reason))
    )
    accepted = validated.filter(isnull("reason")).select(
        "file_name", "line_no", *EVENT_COLUMNS
    )
    rejected = validated.filter(isnotnull("reason")).select(
        "file_name", "line_no", "line_text", "reason"
    )
    events, quarantine, input_count = run_concurrently(
        lines.sparkSession,
        lambda: replace_table(accepted, f"{output_path}/events"),
        lambda: replace_table(rejected, f"{output_path}/quarantine"),
        data_lines.count,
    )
    output_count = events.select("line_no").union(quarantine.select("line_no")).count()
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} lines were read, but {output_count} were accepted or rejected"
        )
    return events, quarantine
