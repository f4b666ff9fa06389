"""Tests for shard balance, slot map versioning and minimal data movement during rebalancing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.queries import balanced_shards
from footfall.llm.sharding import (
    assign_shards,
    reassign_slots,
    load_slot_map,
    rebalance,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    random_text,
    collect_sorted_rows,
    texts_by_id,
    with_clashing_columns,
)


def document_bytes(text):
    return len((text or "").encode()) + 8


def imbalance(rows, shards):
    shard_bytes = np.bincount(
        [row["shard"] for row in rows],
        [document_bytes(row["text"]) for row in rows],
        shards,
    )
    return np.ptp(shard_bytes) / shard_bytes.mean()


def assert_contiguous_positions(rows, column):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row["shard"]].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 9), st.integers(0, 10**12)), min_size=8, max_size=60
    ),
    st.integers(1, 8),
)
def test_shard_sizes_differ_by_at_most_largest_slot(slots, shards):
    owners, slot_bytes = zip(*slots)
    shard_bytes = np.bincount(
        reassign_slots(owners, slot_bytes, shards, tolerance=0), slot_bytes, shards
    )
    assert len(shard_bytes) == shards and np.ptp(shard_bytes) <= max(slot_bytes) + 2


def test_adding_shard_moves_minimal_data_and_retains_old_versions(spark, tmp_path):
    rng, output_dir = random.Random(0), str(tmp_path)
    docs = make_documents(
        spark, [random_text(rng, rng.randint(5, 60)) for _ in range(4000)]
    )
    initial_map, unchanged_map, expanded_map = (
        rebalance(docs, output_dir, shards) for shards in (8, 8, 9)
    )
    assert (initial_map.version, unchanged_map.version, expanded_map.version) == (
        1,
        2,
        3,
    ) and unchanged_map.owners == initial_map.owners
    assert (
        load_slot_map(spark, output_dir) == expanded_map
        and load_slot_map(spark, output_dir, 1) == initial_map
    )

    before = collect_sorted_rows(assign_shards(docs, initial_map))
    after = collect_sorted_rows(assign_shards(docs, expanded_map))
    moved = [new for old, new in zip(before, after) if old["shard"] != new["shard"]]
    assert [row["virtual_slot"] for row in before] == [
        row["virtual_slot"] for row in after
    ]
    assert {row["shard"] for row in moved} == {8} and max(
        imbalance(before, 8), imbalance(after, 9)
    ) < 0.011
    with pytest.raises(ValueError, match="4096 slots"):
        rebalance(docs, output_dir, 8, slots=100)


def test_writes_balanced_shards_with_edge_cases_and_duplicate_texts(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 20) for _ in range(2000)),
        *[random_text(rng, 20)] * 1000,
        *["a small group"] * 9,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, None),
        (3, "one"),
        (-1, random_text(rng, 3000)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    written = collect_sorted_rows(
        write_shards(
            docs, str(tmp_path), rebalance(docs, str(tmp_path), 6), file_bytes=20_000
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in written) == Counter(rows)
    assert imbalance(written, 6) < 0.011 and len(list(tmp_path.rglob("*.parquet"))) > 12
    assert len({row["shard"] for row in written if row["text"] == "a small group"}) == 1
    assert_contiguous_positions(written, "position")
    assert_clashing_columns_kept(written)


@pytest.mark.parametrize("doc_id", [7, None])
def test_writes_balanced_shards_when_many_rows_share_id_and_text(
    spark, tmp_path, doc_id
):
    rng, output_dir = random.Random(2), str(tmp_path)
    rows = [
        *enumerate(random_text(rng, 20) for _ in range(2000)),
        *[(doc_id, random_text(rng, 20))] * 1000,
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    slot_map = rebalance(docs, output_dir, 8)
    written = collect_sorted_rows(
        write_shards(
            docs.repartition(5),
            output_dir,
            load_slot_map(spark, output_dir),
            file_bytes=20_000,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in written) == Counter(rows)
    slot_bytes = np.bincount(
        [row["virtual_slot"] for row in written],
        [document_bytes(row["text"]) for row in written],
        4096,
    )
    assert slot_bytes.tolist() == slot_map.slot_bytes and imbalance(written, 8) < 0.011
    assert_contiguous_positions(written, "position")
    assert_clashing_columns_kept(written)


def test_distributes_slots_evenly_for_empty_input(spark, tmp_path):
    slot_map = rebalance(make_documents(spark, []), str(tmp_path), 4)
    assert set(Counter(slot_map.owners).values()) == {1024}
    assert write_shards(make_documents(spark, []), str(tmp_path), slot_map).count() == 0


def test_query_assigns_every_document_to_a_shard(spark, small_shop):
    assignments = collect_sorted_rows(balanced_shards(spark, small_shop))
    texts = texts_by_id(small_shop).values()
    actual = [
        {**row, "text": text} for row, text in zip(assignments, texts, strict=True)
    ]
    for row in actual:
        assert (row["size"], row["text_crc32"]) == (
            document_bytes(row["text"]),
            zlib.crc32(row["text"].encode()),
        )
    assert imbalance(actual, 24) < 0.02 and len(
        {(row["text"], row["shard"]) for row in actual}
    ) == len(set(texts))
    assert_contiguous_positions(actual, "slot")
