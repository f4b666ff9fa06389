"""Path analysis: the most common sequences of actions within sessions.

Paths are counted without truncating them or materializing them in full. Each is stored as segments of a few minutes,
and sessions are grouped by a 128-bit digest, the XOR of their segment hashes. Full paths are then built only for the
top-N candidates, each from one representative session.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    get,
    isnotnull,
    lag,
    left,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.arrays import remove_consecutive_duplicates
from footfall.functions.frames import full_partition_frame, preceding_rows_frame
from footfall.functions.sessions import session_duration
from footfall.operators.ranks import top_n_by_row_number
from footfall.operators.spans import (
    CELL,
    cell_of,
    event_spans,
    span_aggregates,
    join_labels,
    number_cells,
)
from footfall.schema import DEFAULT_GAP, END, SESSION_KEYS, START
from footfall.sources.scratch import checkpoint_rows

SEPARATOR = ">"

# Length of the path prefix used to break ties in session count. Remaining ties are broken by the full path.
_HEAD_CHARACTERS = 200
_DIGEST = ["digest_high", "digest_low"]
_SESSION = [*SESSION_KEYS, START]


def top_session_paths(
    events: DataFrame, n: int = 10, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Return the ``n`` most common event type sequences per category, with consecutive duplicates removed."""
    segments = checkpoint_rows(_path_segments(events, gap))
    prefix = left(
        _concat_segments(col("characters_before") <= _HEAD_CHARACTERS),
        lit(_HEAD_CHARACTERS),
    )
    rank = F.rank().over(
        Window.partitionBy("category").orderBy(desc("sessions"), "head")
    )
    candidates = (
        segments.groupBy(*_SESSION, END)
        .agg(
            prefix.alias("head"),
            *(bit_xor(digest_col).alias(digest_col) for digest_col in _DIGEST),
        )
        .groupBy("category", "head", *_DIGEST)
        .agg(
            count("*").alias("sessions"),
            F.sum(session_duration()).alias("total_seconds"),
            F.min(struct("user_id", START)).alias("example"),
        )
        .withColumn("rank", rank)
        .filter(col("rank") <= n)
        .select("category", "example.*", "sessions", "total_seconds")
    )
    paths = (
        segments.join(candidates, _SESSION)
        .groupBy(*candidates.columns)
        .agg(_concat_segments(lit(True)).alias("path"))
    )
    top_paths = top_n_by_row_number(
        paths, ["category"], [desc("sessions"), "path"], n, "path_rank"
    )
    return top_paths.select(
        "category", "path_rank", "path", "sessions", "total_seconds"
    )


def _path_segments(events: DataFrame, gap: int) -> DataFrame:
    """Return the path segment of each cell (time bucket): its ``text``, character offset and partial digest."""
    action = when(isnotnull("event_type"), struct("event_time", "event_type"))
    actions = remove_consecutive_duplicates(
        sort_array(collect_set(action))["event_type"]
    ).alias("actions")
    cells = checkpoint_rows(
        event_spans(events)
        .groupBy(*SESSION_KEYS, cell_of(START, gap))
        .agg(*span_aggregates({}), actions)
    )

    def hash_segment(seed: str) -> Column:
        def hash_token(token: Column, index: Column) -> Column:
            return xxhash64(lit(seed), col("parts_before") + index, token)

        # An event type may contain the separator, so hash the tokens of the split text rather than the actions.
        hashes = transform(split("text", SEPARATOR), hash_token)
        return aggregate(
            hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        ).alias(seed)

    return (
        join_labels(cells.drop(START, END), _places(cells, gap), SESSION_KEYS)
        .withColumn(
            "actions",
            F.slice("actions", when(col("continues"), 2).otherwise(1), size("actions")),
        )
        .filter(size("actions") > 0)
        .withColumn("text", array_join("actions", SEPARATOR))
        .select(
            *_SESSION, END, "text", "characters_before", *map(hash_segment, _DIGEST)
        )
    )


def _places(cells: DataFrame, gap: int) -> DataFrame:
    """Return each cell's session, path offsets and whether its first action repeats the previous one (``continues``).

    The action arrays are dropped before shuffling by key; only their sizes and first and last actions are needed.
    """
    session_window = Window.partitionBy(*SESSION_KEYS, "session_number").orderBy(CELL)

    def get_sizes(text: Column) -> dict[str, Column]:
        return {
            "characters": length(text) + len(SEPARATOR),
            "parts": size(split(text, SEPARATOR)),
        }

    def get_offset(unit: str) -> Column:
        segment_size = col(unit) - when(
            col("continues"), get_sizes(col("first"))[unit]
        ).otherwise(0)
        return zeroifnull(
            F.sum(segment_size).over(preceding_rows_frame(session_window))
        ).alias(f"{unit}_before")

    boundary_actions = {
        "first": get("actions", 0),
        "last": try_element_at("actions", lit(-1)),
    }
    summaries = cells.withColumns(
        {**boundary_actions, **get_sizes(array_join("actions", SEPARATOR))}
    ).drop("actions")
    return (
        number_cells(summaries, SESSION_KEYS, gap)
        .withColumns(
            {
                START: F.min(START).over(full_partition_frame(session_window)),
                END: F.max(END).over(full_partition_frame(session_window)),
            }
        )
        .filter(isnotnull("first"))
        .withColumn("continues", col("first") == lag("last").over(session_window))
        .select(
            *_SESSION,
            END,
            CELL,
            "continues",
            get_offset("characters"),
            get_offset("parts"),
        )
    )


def _concat_segments(condition: Column) -> Column:
    """Return an aggregate expression that concatenates a session's segments matching ``condition``, in path order."""
    segments = sort_array(
        collect_list(when(condition, struct("characters_before", "text")))
    )
    return array_join(segments["text"], SEPARATOR)
