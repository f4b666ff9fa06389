"""Queries that normalize, validate, clean and export event feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract

from footfall.functions.json_fields import extract_json_digits
from footfall.jobs import event_logs
from footfall.plans.sql_parts import EVENT, PARSED_LINES
from footfall.reports import quality
from footfall.schema import EVENT_SCHEMA
from footfall.sources.csv_exports import read_csv
from footfall.sources.events import bind_events
from footfall.sources.scratch import scratch_folder
from footfall.sources.tables import read_table

BIND_FOREIGN_EVENTS_SQL = """
SELECT 'c' || k % 3 AS category, 'p' || k AS product, user_id::VARCHAR AS user_id,
       date_trunc('second', ts) AS event_time, event_type
FROM (
    SELECT *, CASE WHEN json_valid(props) THEN props ->> '$.k' END AS code,
           CASE WHEN regexp_full_match(code, '[0-9]{1,9}') THEN code::INT END AS k
    FROM events WHERE ts IS NOT NULL)"""


def bind_foreign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the ``events`` log to the five-column event schema, parsing the product code ``k`` from its JSON ``props``."""
    product_code = regexp_extract(
        extract_json_digits("props", "k"), r"\A.{1,9}\z", 0
    ).try_cast("int")
    column_mapping = {
        "category": concat(lit("c"), col("code") % 3),
        "product": concat(lit("p"), col("code")),
        "event_time": "ts",
    }
    return bind_events(
        read_table(spark, data_dir, "events").withColumn("code", product_code),
        column_mapping,
    )


WRITE_EVENTS_CSV_SQL = """
SELECT nullif(category, '') AS category, nullif(product, '') AS product, nullif(user_id, '') AS user_id,
       date_trunc('second', event_time) AS event_time, nullif(event_type, '') AS event_type
FROM shop_events WHERE event_time IS NOT NULL"""


def write_events_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the late-arriving events to CSV, overwrite the export with the shop events, and read it back."""
    folder = folder or scratch_folder(spark, "event_export")
    for table in ("late_events", "shop_events"):
        event_logs.write_events_csv(read_table(spark, data_dir, table), folder)
    return read_csv(spark, folder, EVENT_SCHEMA, empty_as_null=True)


QUARANTINE_CSV_LINES_SQL = f"""
SELECT file_name, line_no, line_text,
       coalesce(fault, CASE WHEN user_id IS NULL THEN 'no_user' WHEN category IS NULL THEN 'no_category' END) AS reason
FROM {PARSED_LINES} WHERE reason IS NOT NULL"""


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the raw CSV lines that are valid for sessionization, and return the quarantined lines with their reasons."""
    lines = read_table(spark, data_dir, "event_csv_lines")
    _, quarantine = event_logs.quarantine_lines(
        lines, folder or scratch_folder(spark, "validated_lines")
    )
    return quarantine


DEDUPE_EVENTS_SQL = f"""
SELECT {EVENT}, min(received_at) AS first_received_at, count(*) AS copies
FROM shop_events WHERE event_time IS NOT NULL GROUP BY ALL"""


def dedupe_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the event log and store it partitioned by day, since duplicates inflate event-weighted time."""
    raw_events = read_table(spark, data_dir, "shop_events")
    return event_logs.write_deduplicated_events(
        raw_events, folder or scratch_folder(spark, "distinct_events")
    ).drop("event_day")


EVENT_QUALITY_BY_DAY_SQL = f"""
WITH marked AS (
    SELECT *, user_id IS NULL OR category IS NULL OR event_time IS NULL AS unusable,
           row_number() OVER (PARTITION BY {EVENT} ORDER BY received_at) > 1 AS repeated,
           max(event_time) OVER (PARTITION BY user_id, category ORDER BY received_at
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest
    FROM shop_events)
SELECT received_at::DATE AS received_day, count(*) AS row_count, count(*) FILTER (unusable) AS unusable_rows,
       count(*) FILTER (product IS NULL) AS null_product_rows, count(*) FILTER (repeated) AS repeated_rows,
       count(*) FILTER (received_at > event_time + INTERVAL 300 SECOND) AS late_rows,
       count(*) FILTER (received_at < event_time) AS early_rows,
       count(*) FILTER (NOT unusable AND latest > event_time) AS out_of_order_rows
FROM marked GROUP BY ALL"""


def event_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate, late and out-of-order rows in the event feed, per arrival day."""
    return quality.event_quality_by_day(read_table(spark, data_dir, "shop_events"))
