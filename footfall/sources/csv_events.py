"""Read raw CSV exports that may have a different column order in each file and may contain malformed lines."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from footfall.functions.csv_fields import (
    parse_strict_timestamp,
    field_value,
    split_raw_fields,
    strip_carriage_return,
)
from footfall.operators.joins import broadcast_if_small
from footfall.schema import EVENT_COLUMNS
from footfall.sources.csv_exports import header_name


def read_events_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read events from all files under a folder, including each event's ``file_path`` and ``file_name``.

    Columns are resolved from each file's header. Files whose header lacks an event column are skipped, as are lines
    with malformed quoting, the wrong field count or no valid timestamp. A byte-order mark before the header is ignored.
    """
    return events_from_text(text_lines(spark.read, folder))


def check_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-header lines per file that :func:`read_events_csv` would load, or skip for each error type."""

    def count_lines(error_type: str | None) -> Column:
        return count_if(col("fault").eqNullSafe(error_type))

    def count_excluding_header(error_type: str) -> Column:
        return greatest(count_lines(error_type) - 1, lit(0))

    return (
        parse_files(text_lines(spark.read, folder))
        .groupBy("file_path", "file_name")
        .agg(
            count_lines(None).alias("loaded"),
            count_excluding_header("bad_header").alias("bad_header"),
            count_lines("blank").alias("blank"),
            count_lines("malformed").alias("malformed"),
            count_excluding_header("bad_time").alias("bad_time"),
        )
    )


def text_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the lines of all files under a folder as a batch or a stream. Large files are split across tasks."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_name",
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        col("value").alias("line_text"),
    )


def events_from_text(lines: DataFrame) -> DataFrame:
    """Parse a batch of :func:`text_lines` and return the valid events."""
    return (
        parse_files(lines)
        .filter(isnull("fault"))
        .select("file_path", "file_name", *EVENT_COLUMNS)
    )


def parse_files(lines: DataFrame) -> DataFrame:
    """Apply :func:`parse_lines` to a batch of :func:`text_lines`. Valid header lines are flagged as ``bad_time``."""
    # A single task reads each split sequentially, so the lowest position in a file's first split is its header.
    # Lines that cannot be a valid header are first collapsed into one null group to avoid sorting them.
    header_candidate = when(
        col("line_text").contains(header_name("event_time")), col("line_text")
    )
    headers = (
        lines.filter("in_first_split")
        .select(
            "file_path",
            header_candidate.alias("line_text"),
            monotonically_increasing_id().alias("position"),
        )
        .groupBy("file_path", "line_text")
        .agg(F.min("position").alias("position"))
        .groupBy("file_path")
        .agg(min_by("line_text", "position").alias("line_text"))
    )
    decoded_name = url_decode(replace("file_name", lit("+"), lit("%2B")))
    return parse_lines(lines, headers, "file_path").withColumn(
        "file_name", decoded_name
    )


def parse_lines(lines: DataFrame, headers: DataFrame, file_key: str) -> DataFrame:
    """Add the five event columns and ``fault`` to every line.

    Both inputs have ``file_key`` and ``line_text``; ``headers`` has at most one row per file. ``fault`` is null for
    a valid line, and otherwise the first matching error: ``bad_header``, ``blank``, ``malformed`` or ``bad_time``.
    """
    record = strip_carriage_return(col("line_text"))
    tokenized = _with_column_evaluated_once(
        lines.join(
            broadcast_if_small(_parse_header_layouts(headers, file_key)),
            file_key,
            "left",
        ).withColumn("record", record),
        "fields",
        split_raw_fields(col("record")),
    )
    values = {
        name: field_value(get("fields", col(f"{name}_index"))) for name in EVENT_COLUMNS
    }
    parsed = _with_column_evaluated_once(
        tokenized, "event_time", parse_strict_timestamp(values.pop("event_time"))
    ).withColumns(values)
    error_type = (
        when(col("field_count").isNull(), "bad_header")
        .when(col("record") == "", "blank")
        .when(~array_size("fields").eqNullSafe(col("field_count")), "malformed")
        .when(col("event_time").isNull(), "bad_time")
    )
    return parsed.select(*lines.columns, *EVENT_COLUMNS, error_type.alias("fault"))


def _parse_header_layouts(headers: DataFrame, file_key: str) -> DataFrame:
    """Return the field count and the first index of each event column for every file with a complete header."""
    names = transform(
        split_raw_fields(strip_carriage_return(col("line_text"))), field_value
    )
    indexes = {
        f"{name}_index": (array_position("names", header_name(name)) - 1).cast("int")
        for name in EVENT_COLUMNS
    }
    return (
        headers.select(file_key, names.alias("names"))
        .withColumns({"field_count": array_size("names"), **indexes})
        .filter(least(*indexes) >= 0)
        .drop("names")
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator so that predicate pushdown does not duplicate an expensive expression."""
    return df.withColumn(name, explode(array(expr)))
