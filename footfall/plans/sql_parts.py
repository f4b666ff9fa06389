"""Shared subqueries for the SQL versions of the queries, written for clarity rather than scalability."""

EVENT = "category, product, user_id, event_time, event_type"
BOUNDS = "session_start_time, session_end_time"
SESSION = f"user_id, category, {BOUNDS}, event_count"
DURATION = "(date_diff('second', session_start_time, session_end_time) + 1)"
WEEK = "date_trunc('week', session_start_time)::DATE"


def usable_rows_sql(
    source: str = "shop_events", required: str = "user_id, category"
) -> str:
    """Build SQL that drops rows with a null event time or required column and truncates event times to seconds."""
    predicate = " AND ".join(
        f"{column} IS NOT NULL" for column in ["event_time", *required.split(", ")]
    )
    return f"(SELECT * REPLACE (date_trunc('second', event_time) AS event_time) FROM {source} WHERE {predicate})"


def session_bounds_sql(source: str, session_keys: str) -> str:
    """Build SQL that adds the session start and end time to each row, partitioning by ``session_keys``."""
    return f"""(
        SELECT *, min(event_time) OVER s AS session_start_time, max(event_time) OVER s AS session_end_time
        FROM {source} WINDOW s AS (PARTITION BY {session_keys}))"""


def gap_labels_sql(
    source: str, keys: str = "user_id, category", gap: int | str = 300
) -> str:
    """Build SQL that labels each event with the number ``n`` and the bounds of its gap session."""
    numbered_sql = f"""(
        SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY event_time)::BIGINT AS n
        FROM (
            SELECT *, CASE WHEN date_diff('second', lag(event_time) OVER (PARTITION BY {keys} ORDER BY event_time),
                                          event_time) <= {gap} THEN 0 ELSE 1 END AS opens
            FROM {source}))"""
    return session_bounds_sql(numbered_sql, f"{keys}, n")


def session_table_sql(labelled_events: str, keys: str = "user_id, category") -> str:
    """Build SQL that returns one row per session with its duration in ``seconds`` and event-weighted ``total``."""
    return f"""(
        SELECT {keys}, {BOUNDS}, count(*) AS event_count, {DURATION} AS seconds, count(*) * {DURATION} AS total
        FROM {labelled_events} GROUP BY {keys}, {BOUNDS})"""


def run_labels_sql(
    source: str, same_run_condition: str = "product = lag(product) OVER w"
) -> str:
    """Build SQL that labels each event with the number ``n`` and the bounds of its run of consecutive events.

    ``same_run_condition`` can reference earlier rows through window ``w``.
    """
    window = """w AS (PARTITION BY user_id
                      ORDER BY event_time, product NULLS FIRST, category NULLS FIRST, event_type NULLS FIRST)"""
    numbered_sql = f"""(
        SELECT *, sum(opens) OVER w::BIGINT AS n
        FROM (SELECT *, CASE WHEN {same_run_condition} THEN 0 ELSE 1 END AS opens FROM {source} WINDOW {window})
        WINDOW {window})"""
    return session_bounds_sql(numbered_sql, "user_id, n")


WITHIN_GAP = "date_diff('second', lag(event_time) OVER w, event_time) <= 300"

LABELLED = gap_labels_sql(usable_rows_sql())
SESSIONS = session_table_sql(LABELLED)
GLOBALLY_LABELLED = session_bounds_sql(
    f"(SELECT {EVENT}, sum(opens) OVER (ORDER BY user_id, event_time)::BIGINT AS session_id FROM {LABELLED})",
    "user_id, category, session_id",
)
RUN_LABELLED = run_labels_sql(usable_rows_sql(required="user_id"))

MOVES = f"""(
    SELECT user_id, event_time AS move_time, lag(product) OVER w AS from_product, product AS to_product
    FROM {usable_rows_sql(required="user_id, product")}
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, product)
    QUALIFY from_product <> to_product AND {WITHIN_GAP})"""

BUFFERS = """(
    SELECT * FROM (
        SELECT DISTINCT session_id, user_id, category, events,
               date_trunc('second', session_start_time) AS session_start_time,
               date_trunc('second', session_end_time) AS session_end_time
        FROM session_buffers)
    WHERE user_id IS NOT NULL AND category IS NOT NULL AND session_start_time <= session_end_time)"""

# Each CSV line after the header, with its five parsed fields and its parse error, if any.
PARSED_LINES = r"""(
    WITH records AS (
        SELECT *, regexp_replace(
            CASE WHEN line_no = 1 AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END,
            '\r$', '') AS record
        FROM event_csv_lines),
    split AS (
        SELECT *, CASE WHEN regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
            regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1),
            lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) END AS fields
        FROM records),
    bound AS (
        SELECT l.file_name, l.line_no, l.line_text, l.record, len(l.fields) = len(h.fields) AS fits,
               list_has_all(h.fields, ['category', 'product', 'userId', 'eventTime', 'eventType']) AS has_header,
               l.fields[list_position(h.fields, 'category')] AS category,
               l.fields[list_position(h.fields, 'product')] AS product,
               l.fields[list_position(h.fields, 'userId')] AS user_id,
               l.fields[list_position(h.fields, 'eventTime')] AS time_text,
               l.fields[list_position(h.fields, 'eventType')] AS event_type
        FROM split l LEFT JOIN split h ON h.file_name = l.file_name AND h.line_no = 1
        WHERE l.line_no > 1)
    SELECT *, try_cast(time_text AS TIMESTAMP) AS event_time,
           CASE WHEN has_header IS NOT TRUE THEN 'bad_header'
                WHEN record = '' THEN 'blank'
                WHEN fits IS NOT TRUE THEN 'malformed'
                WHEN (event_time::VARCHAR = time_text AND length(time_text) = 19) IS NOT TRUE THEN 'bad_time'
           END AS fault
    FROM bound)"""
