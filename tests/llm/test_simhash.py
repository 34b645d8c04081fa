"""Test SimHash fingerprints, similar pairs and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from xxhash import xxh64_intdigest

from songmart.llm import pigeonhole
from songmart.llm.links import sparsify_edges
from songmart.llm.queries import near_copies, read_table
from songmart.llm.simhash import (
    fingerprint,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from songmart.operators.joins import fan_out
from songmart.operators.salting import HOT_KEY_MIN_ROWS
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


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_fingerprints_match_majority_vote_reference():
    long_texts = [generate_text(random.Random(1), 120_000), "a " * 70_000]
    for text in [*EDGE_CASE_TEXTS, "four words vote evenly", *long_texts]:
        assert fingerprint((text or "").encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "max_distance, parts", [(0, None), (2, None), (2, 2), (2, 1), (4, None)]
)
def test_finds_all_similar_pairs_in_clustered_data(large_scale, max_distance, parts):
    rng = random.Random(2)
    values = {0, 1, -1, -(2**63)}
    for cluster_size, num_varying_bits in ((700, 12), (150, 64), (150, 30)):
        centre, varying_bits = rng.getrandbits(64), rng.sample(
            range(64), num_varying_bits
        )
        flips = (
            rng.sample(varying_bits, rng.randrange(7)) for _ in range(cluster_size)
        )
        values |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in flips
        }
    actual = pigeonhole.find_similar_pairs(
        table(large_scale, zip(values), "a long"), max_distance, parts
    )
    pairs = combinations(sorted(values), 2)
    expected = {(a, b) for b, a in pairs if hamming_distance(a, b) <= max_distance}
    assert set(rows_of(actual)) == expected


def test_dense_cluster_is_probed_by_full_fingerprint(large_scale, monkeypatch):
    probed_parts = set()

    def fan_out_spy(probes, *args):
        probed_parts.update(
            part for (part,) in probes.select("part").distinct().collect()
        )
        return fan_out(probes, *args)

    monkeypatch.setattr(pigeonhole, "fan_out", fan_out_spy)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    values = {to_signed_int64(1 << i | 1 << j) for i in range(64) for j in range(64)}
    actual = pigeonhole.find_similar_pairs(
        table(large_scale, zip(values), "a long"), 1, parts=2
    )
    flipped = ((a, to_signed_int64(a ^ 1 << bit)) for a in values for bit in range(64))
    assert set(rows_of(actual)) == {(a, b) for a, b in flipped if a > b and b in values}
    assert 2 in probed_parts


def test_hot_duplicate_group_is_spread_across_tasks(large_scale):
    large_scale.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    docs = large_scale.range(2 * HOT_KEY_MIN_ROWS).selectExpr(
        "id AS doc_id", "'the same' AS text"
    )
    tasks = find_near_duplicate_groups(docs).withColumn("task", spark_partition_id())
    components, _, row_counts = zip(
        *tasks.groupBy("component_id", "task").count().collect()
    )
    assert set(components) == {0} and sum(row_counts) == 2 * HOT_KEY_MIN_ROWS > 3 * max(
        row_counts
    )


def test_sparsify_edges_reduces_cliques_and_chains_to_stars(spark):
    chain = random.Random(6).sample(range(-500, 0), 500)
    edges = table(
        spark, [*combinations(range(100), 2), *pairwise(chain)], "a long, b long"
    )
    star_edges = [(node, -500 if node < 0 else 0) for node in range(-499, 100) if node]
    assert rows_of(sparsify_edges(edges.coalesce(1))) == star_edges


def test_threshold_allocation_minimizes_cost_for_fixed_budget():
    costs = np.random.default_rng(3).random((50, 4, 5))
    feasible = [units for units in product(range(5), repeat=4) if sum(units) == 4]
    for row_costs, thresholds in zip(costs, pigeonhole.allocate_thresholds(costs)[0]):
        assert tuple(thresholds + 1) == min(
            feasible, key=lambda units: row_costs[range(4), units].sum()
        )


def test_thresholds_skip_part_with_hot_key():
    empty = np.array([], np.int64)
    parts = [
        pigeonhole.Part(tuple(range(22)), np.array([5]), np.array([10**6]), 0),
        pigeonhole.Part(tuple(range(22, 43)), empty, empty, 0),
        pigeonhole.Part(tuple(range(43, 64)), empty, empty, 0),
    ]
    hot, cold = pigeonhole.compute_thresholds(np.array([5, 1000]), parts, 2)[0].tolist()
    assert (hot[0], sorted(hot), cold) == (-1, [-1, 0, 1], [0, 0, 0])


def test_correlated_bits_are_grouped_in_same_part():
    bits = np.random.default_rng(4).integers(0, 2, (2000, 64))
    bits[:, [20, 41, 63]] = bits[:, [3]]
    groups = pigeonhole.group_bits(2000, bits.T @ bits, 3)
    assert sorted(sum(groups, ())) == list(range(64))
    assert any({3, 20, 41, 63} <= set(group) for group in groups)


def test_part_count_decreases_with_corpus_size():
    assert [pigeonhole.choose_part_count(10**power, 2) for power in (5, 10)] == [3, 2]


def test_sample_corpus_groups_match_brute_force(spark, training_dir):
    docs = read_table(spark, training_dir, "documents").collect()
    fingerprints = {row.doc_id: fingerprint(row.text.encode()) % 2**64 for row in docs}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if hamming_distance(fingerprints[left_id], fingerprints[right_id]) <= 2:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in fingerprints
    )
    assert rows_of(near_copies(spark, training_dir)) == expected


def test_near_duplicates_are_grouped_transitively(spark):
    rng = random.Random(5)
    versions = [generate_text(rng, 600)]
    while len(versions) < 40:
        edited = versions[-1] + " " + generate_text(rng, 5)
        if hamming_distance(
            fingerprint(edited.encode()), fingerprint(versions[-1].encode())
        ) in (1, 2):
            versions.append(edited)
    rows = rows_of(find_near_duplicate_groups(make_documents(spark, versions)))
    assert hamming_distance(rows[0][1], rows[-1][1]) > 2 and {
        row[2] for row in rows
    } == {0}


def test_deduplication_keeps_one_row_per_group(large_scale):
    texts = [
        None,
        "",
        "a b c d",
        "A  B\nc d",
        "a b c d",
        "other words here",
        "x y",
        "x y",
        "p q",
    ]
    ids = [4, 3, 9, 8, 8, 8, None, 20, None]
    docs = with_conflicting_columns(make_documents(large_scale, texts * 2, ids * 2))
    deduplicated = remove_near_duplicates(docs)
    assert (
        get_physical_plan(deduplicated).partition("FileScan")[0].count("Exchange") == 1
    )
    assert deduplicated.columns == docs.columns and set(rows_of(deduplicated)) <= set(
        rows_of(docs)
    )
    assert [row[0] for row in rows_of(deduplicated)] == [None, 3, 8, 8, 20]
    assert find_near_duplicate_groups(docs).count() == docs.count()


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
