"""Tests for text statistics against a Python reference and for rule learning on synthetic data."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, rand

from songmart.llm import joins
from songmart.llm.decision_list import first_match, learn_rules
from songmart.llm.quality_rules import QualityRules
from songmart.llm.queries import read_table, rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support.plans import get_physical_plan
from tests.support.shops import rows_of

LABEL_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab \n#", k=rng.randrange(80))) for _ in range(200)),
        *(" ".join(unique_words[:count]) for count in (49, 50)),
        *(" ".join(unique_words[:count] + unique_words[:15]) for count in (44, 45)),
        # Enough distinct trigrams to cause collisions in the short hash.
        generate_text(rng, 400_000),
        "again " * 100_000,
    ]
    verdicts = QualityRules().verdicts(make_documents(spark, texts))
    expected = [
        (i, *counts, not counts[-1])
        for i, counts in enumerate(map(plain_counts, texts))
    ]
    assert rows_of(verdicts.select("doc_id", *COUNT_COLUMNS, "kept")) == expected


def test_learns_conjunctions_despite_label_noise(spark):
    examples = spark.range(6000).select(
        "id",
        *(rand(seed).alias(name) for seed, name in zip((10, 200, 3000, 40000), "xyzn")),
    )
    true_label = ((col("x") > 0.6) & (col("y") <= 0.5)) | (col("z") <= 0.1)
    features = {name: col(name) for name in "xyz"}
    rules = learn_rules(examples, features, true_label != (col("n") < 0.03), col("id"))
    feature_sets = {
        frozenset(condition.feature for condition in rule.conditions) for rule in rules
    }
    assert {frozenset("xy"), frozenset("z")} <= feature_sets and len(rules) <= 4
    assert (
        examples.where(first_match(rules, features).isNotNull() != true_label).count()
        < 90
    )


def test_learns_rule_for_rare_pattern_in_large_dataset(spark):
    examples = spark.range(100_000).selectExpr(
        "id", "int(id < 5000) AS x", "int(id >= 99980) AS y"
    )
    features = {name: col(name) for name in "xy"}
    rules = learn_rules(examples, features, expr("x + y > 0"), col("id"))
    assert list(map(str, rules)) == ["x > 0.5", "y > 0.5"]


def test_low_precision_pattern_does_not_mask_smaller_high_precision_pattern(spark):
    examples = spark.range(5000).selectExpr(
        "id", "int(id < 1000) AS x", "int(id >= 4980) AS y"
    )
    features = {name: col(name) for name in "xy"}
    rules = learn_rules(
        examples, features, expr("x = 1 AND id % 2 = 0 OR y = 1"), col("id")
    )
    assert list(map(str, rules)) == ["y > 0.5"]


@pytest.mark.parametrize("blocks", [1, joins.FILTER_BLOCKS])
def test_rules_reject_only_low_quality_docs_including_unlabelled(
    large_scale, stored_plans, monkeypatch, blocks
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", blocks)
    rng = random.Random(2)
    clean = [generate_text(rng, 120) for _ in range(60)]
    # Two kinds of synthetic low-quality text: symbol-heavy and uppercase.
    low_quality = [text.replace(" ", " ## ") for text in clean[:20]] + [
        t.upper() for t in clean[20:40]
    ]
    labels = [(i, int(i < 60)) for i in range(0, 100, 2)] + [
        (1, None),
        (None, 0),
        (60, 1),
    ]
    texts = clean + low_quality + clean[:1] * 2
    ids = [*range(100), 0, None]
    docs = with_conflicting_columns(make_documents(large_scale, texts, ids))
    rules = QualityRules().learn(docs, table(large_scale, labels, LABEL_SCHEMA))
    assert rows_of(rules.kept(docs)) == rows_of(
        docs.where("doc_id < 60 OR doc_id IS NULL")
    )
    reasons = {row.rejected_by for row in rules.verdicts(docs).collect()}
    assert reasons == {None, *map(str, rules.learned)}
    assert not re.search(
        "Python|Arrow|Pandas",
        "".join(stored_plans) + get_physical_plan(rules.kept(docs)),
    )
    assert "Exchange" not in get_physical_plan(rules.kept(docs))
    (text_scan_plan,) = (
        plan for plan in stored_plans if re.search(r"FileScan .*text#", plan)
    )
    assert "hashpartitioning(doc_id" not in text_scan_plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    large_scale, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", 2000)
    df = large_scale.range(-50_000, 50_000).selectExpr(
        "id AS doc_id", "1 AS block", "2 AS bits"
    )
    join_keys = large_scale.range(-50_000, 50_000, 10).selectExpr("int(id) AS doc_id")
    filtered = joins.bloom_prefilter(df, join_keys.union(join_keys), "doc_id")
    assert filtered.columns == df.columns
    assert filtered.where("doc_id % 10 = 0").count() == 10_000
    assert filtered.where("doc_id % 10 != 0").count() < 0.02 * 90_000


def test_sample_verdicts_match_labels(spark, training_dir):
    verdicts = rule_verdicts(spark, training_dir)
    labelled = verdicts.join(
        read_table(spark, training_dir, "labels"), "doc_id"
    ).toPandas()
    base_passed = labelled[~labelled.base_failed]
    assert (
        base_passed.kept == (base_passed.quality == 1)
    ).mean() >= 0.99 and not base_passed.kept.all()
    assert [dtype for _, dtype in verdicts.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2


def test_single_class_labels_yield_no_rules(spark):
    docs = make_documents(
        spark, [generate_text(random.Random(seed), 80) for seed in range(9)]
    )
    labels = table(spark, [(i, 0) for i in range(9)], LABEL_SCHEMA)
    assert QualityRules().learn(docs, labels) == QualityRules()


def test_empty_input_returns_no_verdicts(spark):
    empty_docs = make_documents(spark, [])
    assert (
        QualityRules()
        .learn(empty_docs, table(spark, [], LABEL_SCHEMA))
        .verdicts(empty_docs)
        .isEmpty()
    )
