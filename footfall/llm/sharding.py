"""Partition documents into shards of roughly equal size using a fixed set of virtual slots.

Each document hashes to a stable slot. A small versioned map assigns slots to shards, so rebalancing or changing the
shard count updates the map and moves only the necessary slots.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.frames import preceding_rows_frame
from footfall.llm.columns import unique_column_name
from footfall.operators.joins import broadcast_if_small
from footfall.operators.scans import with_running_aggregate
from footfall.sources.files import Folder
from footfall.sources.scratch import checkpoint_rows

NUM_SLOTS = 4096
TARGET_FILE_BYTES = 32 * 1024 * 1024

_ID_BYTES = 8
# Duplicate rows are numbered in blocks of at most 2**_BLOCK_BITS rows.
_BLOCK_BITS = 14


class SlotMap(NamedTuple):
    """One version of the slot-to-shard mapping, with the measured size of each slot in bytes.

    Identical texts share a slot unless they are hot keys. ``spread`` holds the hashes of texts whose duplicates exceed
    the target shard size; these are salted with ``doc_id``. ``repeated`` holds the salted hashes of (id, text) pairs
    that still exceed it; their rows are assigned to slots round-robin.
    """

    version: int
    shards: int
    owners: list[int]
    slot_bytes: list[int]
    spread: list[int]
    repeated: Sequence[int] = ()


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return zeroifnull(octet_length("text")).cast("bigint") + _ID_BYTES


def rebalance(
    docs: DataFrame,
    folder: str,
    shards: int,
    slots: int = NUM_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Compute slot sizes from all documents, rebalance the folder's latest slot map, and save it as the next version.

    Slots are moved until shard sizes differ by at most ``tolerance`` times the mean, or no move improves the balance.
    The final difference is at most that bound or the largest slot size, whichever is greater. For an empty table,
    slots are distributed evenly.
    """
    if not 0 < shards <= slots:
        raise ValueError(f"there must be from 1 to {slots} shards, got {shards}")
    previous_map = load_slot_map(docs.sparkSession, folder) or SlotMap(
        0, 0, [-1] * slots, [], []
    )
    if len(previous_map.owners) != slots:
        raise ValueError(
            f"{folder} was built with {len(previous_map.owners)} slots, not {slots}"
        )

    records_df = checkpoint_rows(
        docs.select(
            "doc_id", xxhash64("text").alias("content"), record_size().alias("size")
        )
    )
    target_shard_bytes = (records_df.select(F.sum("size")).first()[0] or 0) / shards
    content_hash = col("content")
    salted_keys = sorted(
        {
            *previous_map.spread,
            *_find_hot_keys(records_df, content_hash, target_shard_bytes),
        }
    )
    slot_hash = _salted_hash(content_hash, salted_keys)
    round_robin_keys = sorted(
        {
            *previous_map.repeated,
            *_find_hot_keys(
                records_df.filter(content_hash.isin(*salted_keys)),
                slot_hash,
                target_shard_bytes,
            ),
        }
    )
    slotted_df = _assign_slots(records_df, slot_hash, round_robin_keys, slots, "copy")
    bytes_by_slot = dict(
        slotted_df.groupBy("virtual_slot").agg(F.sum("size")).collect()
    )
    slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(slots)]

    owners = reassign_slots(previous_map.owners, slot_bytes, shards, tolerance)
    updated_map = SlotMap(
        previous_map.version + 1,
        shards,
        owners,
        slot_bytes,
        salted_keys,
        round_robin_keys,
    )
    Folder(docs.sparkSession, folder).publish_text(
        _slot_map_path(updated_map.version), json.dumps(updated_map._asdict())
    )
    return updated_map


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load the given slot map version. By default, load the latest, or return None if the folder has no map yet."""
    files = Folder(spark, folder)
    versions = [
        int(name.removesuffix(".json"))
        for name in files.entries("maps")
        if name.endswith(".json")
    ]
    if version is None and not versions:
        return None
    return SlotMap(
        **json.loads(files.read_text(_slot_map_path(version or versions[-1])))
    )


def reassign_slots(
    owners: Sequence[int], slot_bytes: Sequence[int], shards: int, tolerance: float
) -> list[int]:
    """Assign slots without a valid owner to the least-loaded shards, largest first, then rebalance greedily."""
    # Give empty slots a small weight so that they are also distributed evenly for future documents.
    owners, weights = np.array(owners), np.array(slot_bytes) + 1 / len(owners)
    is_assigned = (owners >= 0) & (owners < shards)
    loads = np.bincount(owners[is_assigned], weights[is_assigned], shards).astype(float)
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -weights[slot]):
        owners[slot] = loads.argmin()
        loads[owners[slot]] += weights[slot]
    while np.ptp(loads) > tolerance * loads.mean():
        # Half the reduction in the sum of squared loads from moving each slot to the least-loaded shard.
        gains = weights * (loads[owners] - loads.min() - weights)
        slot = gains.argmax()
        if gains[slot] < 1:
            break
        source_shard, owners[slot] = owners[slot], loads.argmin()
        loads[source_shard] -= weights[slot]
        loads[owners[slot]] += weights[slot]
    return owners.tolist()


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns. Also works for documents not seen when the map was built.

    Null and empty texts are separate keys. Only rows matching the map's ``repeated`` keys are shuffled. The number of
    those rows per slot is deterministic, but if they differ in other columns, which row goes to which slot is not.
    """
    copy_number_col = unique_column_name(docs, "copy")
    return _add_shard_columns(docs, slot_map, copy_number_col).drop(copy_number_col)


def write_shards(
    docs: DataFrame, folder: str, slot_map: SlotMap, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write all rows to ``<folder>/shards/<version>/shard=<n>`` as Parquet and return the written data.

    Each row also gets a contiguous, 0-based ``position`` within its shard, in pseudorandom hash order. Shards are
    written in partitions of about ``file_bytes``, so no task has to hold an entire large shard.
    """
    files_per_shard = max(
        1, math.ceil(sum(slot_map.slot_bytes) / slot_map.shards / file_bytes)
    )
    partition_col, offset_col, copy_number_col = (
        unique_column_name(docs, name) for name in ("part", "before", "copy")
    )
    row_hash = xxhash64("text", "doc_id", copy_number_col)
    assigned_df = _add_shard_columns(docs, slot_map, copy_number_col).withColumn(
        partition_col,
        (col("shard") * files_per_shard + pmod(row_hash, files_per_shard)).cast("int"),
    )
    preceding_count = F.sum("count").over(
        preceding_rows_frame(Window.partitionBy("shard").orderBy(partition_col))
    )
    offsets_df = (
        assigned_df.groupBy("shard", partition_col)
        .count()
        .select(partition_col, zeroifnull(preceding_count).alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(row_hash, "doc_id")
    )
    numbered_df = (
        assigned_df.repartitionById(slot_map.shards * files_per_shard, partition_col)
        .join(broadcast_if_small(offsets_df), partition_col)
        .withColumn("position", col(offset_col) + row_number - 1)
        .drop(partition_col, offset_col, copy_number_col)
    )
    path = f"{folder}/shards/{slot_map.version:08d}"
    numbered_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(numbered_df.schema).parquet(path)


def _find_hot_keys(
    records_df: DataFrame, key: Column, target_shard_bytes: float
) -> list[int]:
    """Return keys with multiple records totalling over ``target_shard_bytes``. There are fewer such keys than shards."""
    key_stats_df = records_df.groupBy(key.alias("key")).agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    return [
        row.key
        for row in key_stats_df.filter(
            (col("size") > target_shard_bytes) & (col("rows") > 1)
        ).collect()
    ]


def _salted_hash(content_hash: Column, salted_keys: Sequence[int]) -> Column:
    return xxhash64(
        content_hash,
        when(content_hash.isin(*salted_keys), col("doc_id").cast("bigint")),
    )


def _add_shard_columns(
    docs: DataFrame, slot_map: SlotMap, copy_number_col: str
) -> DataFrame:
    slot_hash = _salted_hash(xxhash64("text"), slot_map.spread)
    owners = from_json(lit(json.dumps(slot_map.owners)), "array<int>")
    slotted_df = _assign_slots(
        docs, slot_hash, slot_map.repeated, len(slot_map.owners), copy_number_col
    )
    return slotted_df.withColumn("shard", get(owners, "virtual_slot"))


def _assign_slots(
    df: DataFrame,
    slot_hash: Column,
    round_robin_keys: Sequence[int],
    slots: int,
    copy_number_col: str,
) -> DataFrame:
    """Add ``virtual_slot`` and ``copy_number_col``, the row number per hash in ``round_robin_keys`` (otherwise null)."""

    def to_slot(value: Column) -> Column:
        return pmod(value, lit(slots)).cast("int")

    hashed_df = df.withColumns(
        {"virtual_slot": to_slot(slot_hash), copy_number_col: lit(None).cast("bigint")}
    )
    if not round_robin_keys:
        return hashed_df
    hot_rows_df = hashed_df.filter(slot_hash.isin(*round_robin_keys)).select(
        struct("*").alias("doc"), slot_hash.alias("digest")
    )
    # Checkpointing materialises the nondeterministic row ids, so they are safe to order by.
    checkpointed_df = checkpoint_rows(
        hot_rows_df.withColumn("row", monotonically_increasing_id())
    ).withColumn("one", lit(1))
    numbered_df = with_running_aggregate(
        checkpointed_df,
        "number",
        "sum",
        "one",
        ["digest"],
        ["row"],
        shiftright("row", _BLOCK_BITS),
    )
    doc, copy_number = col("doc"), col("number")
    reassigned_doc = doc.withField(
        "virtual_slot", to_slot(doc["virtual_slot"] + copy_number - 1)
    ).withField(copy_number_col, copy_number)
    return hashed_df.filter(~slot_hash.isin(*round_robin_keys)).union(
        numbered_df.select(reassigned_doc.alias("doc")).select("doc.*")
    )


def _slot_map_path(version: int) -> str:
    return f"maps/{version:08d}.json"
