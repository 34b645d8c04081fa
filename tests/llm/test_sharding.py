"""Test shard assignment against a global greedy (largest-first) load balancing reference."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from songmart.llm.queries import shard_plan
from songmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support.shops import rows_of

ROW_SCHEMA = "doc_id long, family string, weight long"


def reference_shard_loads(sizes: list[int], num_shards: int) -> list[int]:
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return sorted(loads)


def compute_shard_loads(spark, sizes: list[int], num_shards: int) -> list[int]:
    df = table(spark, [(i, str(i), size) for i, size in enumerate(sizes)], ROW_SCHEMA)
    assigned = assign_shards(df, col("family"), col("weight"), num_shards)
    return sorted(load for _, load in assigned.groupBy("shard").sum("weight").collect())


def test_single_lane_matches_greedy_reference(spark):
    sizes = random.Random(1).choices(range(1, 500), k=90)
    assert compute_shard_loads(spark, sizes, 5) == reference_shard_loads(sizes, 5)


@pytest.mark.parametrize("giants", [[], [300_000, 150_000, 70_000], [5_000_000]])
@pytest.mark.parametrize("usual", [range(1, 1000), [500]], ids=["varied", "equal"])
def test_parallel_lanes_approximate_greedy_reference(large_scale, giants, usual):
    sizes = giants + random.Random(2).choices(usual, k=6000)
    assert compute_shard_loads(large_scale, sizes, 8) == pytest.approx(
        reference_shard_loads(sizes, 8), rel=0.005
    )


def test_plan_colocates_duplicate_texts_and_assigns_contiguous_slots(
    large_scale, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "é" * 500_000,
        *["hot"] * 1500,
        *(f"text {n}" for n in range(3000)),
    ]
    make_documents(large_scale, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(shard_plan(large_scale, str(tmp_path)).collect())
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for text, row in zip(texts, rows, strict=True):
        data = (text or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert (row.law, row.grown_shard) == ("bytes", None)
        shards_by_text[text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert sorted(slots_by_shard) == list(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sorted(shard_plan(large_scale, str(tmp_path)).collect()) == rows


def test_write_shards_preserves_all_rows(spark, tmp_path):
    edge_cases = [
        (None, None, None),
        (1, None, 5),
        (2, "a", 3),
        (2, "a", 3),
        (3, "b", 0),
        (4, "", 9),
    ]
    df = with_conflicting_columns(table(spark, edge_cases, ROW_SCHEMA))
    write_shards(
        assign_shards(df, col("family"), col("weight"), 3), f"{tmp_path}/shards"
    )
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert rows_of(stored.drop("shard", "slot")) == rows_of(df)
    assert Counter(row.shard for row in stored.collect()) == {0: 1, 1: 2, 2: 3}


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(
        table(spark, [], ROW_SCHEMA), col("family"), col("weight"), 4
    ).isEmpty()
