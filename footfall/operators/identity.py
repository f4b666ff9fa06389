"""Resolve linked guest, cookie and account ids to persons, and build sessions per person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from footfall.operators.components import connected_components
from footfall.operators.gaps import gap_session_table
from footfall.operators.joins import join_lookup
from footfall.operators.spans import label_spans
from footfall.schema import DEFAULT_GAP, END, START


def stitch_user_ids(links: DataFrame) -> DataFrame:
    """Map each id in ``user_id`` or ``linked_user_id`` to its connected component's smallest id and id count."""
    # A link with one null endpoint still contains an id, so keep it as a self-loop.
    edges = links.select(
        coalesce("user_id", "linked_user_id").alias("a"),
        coalesce("linked_user_id", "user_id").alias("b"),
    ).filter(col("a").isNotNull())
    identity_map = connected_components(edges).toDF("user_id", "person_id")
    return join_lookup(
        identity_map,
        identity_map.groupBy("person_id").agg(count("*").alias("id_count")),
        ["person_id"],
    )


def stitch_sessions(
    events: DataFrame, identity_map: DataFrame, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Build gap sessions per person and category, with each one's distinct id count. An unlinked id is its own person.

    Each user id's session is contained in one person-level session, so this joins and merges sessions, not events.
    """
    keys = ["person_id", "category"]
    user_sessions = (
        gap_session_table(events, gap=gap)
        .withColumnsRenamed({START: "part_start", END: "part_end"})
        .join(identity_map.select("user_id", "person_id"), "user_id", "left")
        .withColumn("person_id", coalesce("person_id", "user_id"))
    )
    return (
        label_spans(user_sessions, keys, gap, "part_start", "part_end")
        .groupBy(*keys, START, END)
        .agg(
            F.sum("event_count").alias("event_count"),
            count_distinct("user_id").alias("id_count"),
        )
    )
