"""Write results to CSV folders and read them back losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maps column names to CSV header names, where the two differ.
HEADER_NAMES = {
    "user_id": "userId",
    "event_time": "eventTime",
    "event_type": "eventType",
    "session_id": "sessionId",
    "session_start_time": "sessionStartTime",
    "session_end_time": "sessionEndTime",
    "session_duration": "sessionDuration",
}

# Values may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 250_000

# Quotes are escaped by doubling. No other character is special, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def header_name(column: str) -> str:
    """Return the CSV header name for a column."""
    return HEADER_NAMES.get(column, column)


def write_csv(rows: DataFrame, folder: str, single_file: bool = False) -> None:
    """Overwrite the folder with CSV files that each have a header and at most ``ROWS_PER_FILE`` rows.

    Nulls are written as empty fields and empty strings as ``""``. ``single_file`` removes the row limit and writes all
    rows in one task, so it is meant for reports and small extracts.
    """
    renamed = rows.toDF(*map(header_name, rows.columns))
    if single_file:
        renamed = renamed.repartition(1)
    renamed.write.mode("overwrite").options(
        **_DIALECT, maxRecordsPerFile=0 if single_file else ROWS_PER_FILE
    ).csv(folder)


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read a folder written by :func:`write_csv`. ``schema`` must list the columns in file order."""
    # The reader converts values matching nullValue to null, so preserving empty strings needs a unique sentinel.
    null_sentinel = "" if empty_as_null else uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, nullValue=null_sentinel)
        .csv(folder)
    )


def export_csv(rows: DataFrame, folder: str, single_file: bool = False) -> DataFrame:
    """Write the rows as CSV and read them back, so that downstream actions do not recompute them."""
    write_csv(rows, folder, single_file)
    return read_csv(rows.sparkSession, folder, rows.schema)
