"""Tests for mixing targets against iterative reallocation and positions against schedule CDFs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from songmart.llm.columns import word_count
from songmart.llm.mixing import mix
from songmart.llm.queries import build_curriculum, mix_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support.plans import get_physical_plan
from tests.support.shops import rows_of

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sampled_source_sizes_approximate_targets(large_scale, tmp_path, stored_plans):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 30_000,
        *("w " * rng.randrange(200) for _ in range(3000)),
    ]
    names = ["big"] * 6 + ["Zed", "a", "a", "\uff21", "\U0001f3b5", "", None]
    sources = ["empty"] * 3 + rng.choices(names, k=len(texts) - 3)
    make_documents(large_scale, texts, sources=sources).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plan = mix_plan(large_scale, str(tmp_path))
    rows = sorted(plan.collect())
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for text, row in zip(texts, rows, strict=True):
        assert row.size == len(split_words(text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in targets
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", "".join(stored_plans) + get_physical_plan(plan)
    )


def test_positions_follow_the_integral_of_each_schedule(spark):
    schedules = {
        "rising": [0.0, 2.0],
        "pausing": [3.0, 0.0, 0.0, 3.0],
        "level": [1.0, 1.0],
    }
    docs = make_documents(spark, ["word"] * 2000, sources=[*schedules, "unplanned"])
    rows = (
        mix(docs, table(spark, schedules.items(), SCHEDULE_SCHEMA), word_count(), 1.2)
        .plan()
        .collect()
    )
    assert not any(row.positions for row in rows if row.source == "unplanned")
    times = np.linspace(0, 1, 60_001)
    for name, schedule in schedules.items():
        positions = sorted(
            p for row in rows if row.source == name for p in row.positions
        )
        integral = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(schedule)), schedule)
        )
        cumulative_counts = np.interp(positions, times, integral / integral[-1] * 800)
        assert np.allclose(cumulative_counts, np.arange(800) + 0.5, atol=0.1)


def test_training_order_preserves_row_values_and_is_independent_of_partitioning(spark):
    texts = [f"text {i} " * (i % 5) for i in range(200)]
    orders = []
    for num_partitions in (2, 17):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        docs = with_conflicting_columns(
            make_documents(session, texts, sources=["a", "b", None])
        )
        curriculum = build_curriculum(docs.repartition(num_partitions), word_count())
        orders.append(curriculum.in_training_order().collect())
    planned_order = sorted(
        (p, row.doc_id) for row in curriculum.plan().collect() for p in row.positions
    )
    assert orders[0] == orders[1] and set(orders[0]) <= set(docs.collect())
    assert [row.doc_id for row in orders[0]] == [doc_id for _, doc_id in planned_order]


def test_duplicate_rows_and_null_ids_are_separate_documents(spark):
    docs = make_documents(spark, ["two words"] * 8, ids=[1] * 4 + [None] * 4)
    plan = build_curriculum(docs, word_count()).plan()
    assert sorted(row.taken for row in plan.collect()) == [2] * 4 + [4] * 4


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="A schedule needs"):
        mix(
            make_documents(spark, ["w"]),
            table(spark, [("web", [1.0, -1.0])], SCHEDULE_SCHEMA),
            lit(1),
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_yields_empty_curriculum(spark, texts):
    curriculum = build_curriculum(make_documents(spark, texts), word_count())
    assert rows_of(curriculum.plan().select("target", "taken")) == [(0.0, 0)] * len(
        texts
    )
    assert curriculum.in_training_order().isEmpty()
