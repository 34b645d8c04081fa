"""Check searches that prune candidate pairs against brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from songmart.operators.cooccurrence import frequent_pairs
from songmart.operators.frames import create_literal_df
from songmart.operators.similarity import SetSimilaritySearch
from songmart.operators.suggestions import recommend_unowned_items
from songmart.storage.scratch import Scratch
from tests.support.shops import rows_of
from tests.test_graphs import reference_component_roots


def make_sets(seed: int) -> dict[int, set[int]]:
    """Generate random variants of a few base sets, plus duplicate, singleton and large sets."""
    rng = random.Random(seed)
    sets = [
        {0},
        {0},
        {0, 1},
        set(range(150)),
        set(range(40, 190)),
        set(range(100)),
        set(range(90)),
    ]
    for _ in range(8):
        base_items = rng.sample(range(60), rng.randrange(2, 25))
        for _ in range(rng.randrange(1, 14)):
            sampled_items = {item for item in base_items if rng.random() < 0.8}
            sets.append({0, *sampled_items, *rng.sample(range(300), rng.randrange(4))})
    return dict(zip(rng.sample(range(-500, 500), len(sets)), sets))


def make_entries(spark, sets, schema="owner long, item long"):
    return create_literal_df(
        spark, [(owner, item) for owner in sets for item in sets[owner]], schema
    )


def reference_similar_pairs(sets, threshold):
    pairs = (
        (a, b, sets[a] & sets[b], sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, len(i), len(u)) for a, b, i, u in pairs if len(i) >= threshold * len(u)
    ]


@pytest.mark.parametrize(
    "threshold, limits",
    [
        (Fraction(1, 2), {}),
        (Fraction(1, 2), {"slice_items": 8, "tile_rows": 3}),
        (Fraction(1, 5), {"slice_items": 30}),
        (Fraction(1), {"tile_rows": 1}),
    ],
)
def test_similar_pairs_match_brute_force(spark, threshold, limits):
    sets = make_sets(1)
    with Scratch(spark) as scratch:
        search = SetSimilaritySearch(
            make_entries(spark, sets), threshold, scratch, **limits
        )
        assert rows_of(search.pairs()) == reference_similar_pairs(sets, threshold)


@pytest.mark.parametrize(
    "limits", [{}, {"tile_rows": 2}, {"tile_rows": 2, "slice_items": 8}]
)
def test_groups_match_connected_components_of_similar_pairs(spark, limits):
    sets, threshold = make_sets(2), Fraction(1, 2)
    edges = [pair[:2] for pair in reference_similar_pairs(sets, threshold)]
    with Scratch(spark) as scratch:
        search = SetSimilaritySearch(
            make_entries(spark, sets), threshold, scratch, **limits
        )
        assert rows_of(search.groups()) == reference_component_roots(edges)


@pytest.mark.parametrize("min_count, block_items", [(3, 512), (3, 8), (1, 40), (5, 20)])
def test_frequent_pairs_are_exact_for_baskets_of_any_size(
    spark, min_count, block_items
):
    baskets = make_sets(3)
    counts = Counter(item for items in baskets.values() for item in items)
    pairs = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    entries_df = make_entries(spark, baskets, "basket long, item long")
    with Scratch(spark) as scratch:
        assert rows_of(
            frequent_pairs(entries_df, min_count, scratch, block_items)
        ) == sorted(
            (a, b, n, counts[a], counts[b])
            for (a, b), n in pairs.items()
            if n >= min_count
        )


def test_recommendations_match_exhaustive_scoring(spark):
    sets, top_n = make_sets(4), 4
    popularity = Counter(item for items in sets.values() for item in items)

    def get_category(item):
        return item % 5 or None

    category_totals = Counter(get_category(item) for item in popularity.elements())

    def score(owned, item):
        owned_in_category = (
            sum(get_category(other) == get_category(item) for other in owned)
            if get_category(item)
            else 0
        )
        return (
            max(
                3 / popularity.total(),
                owned_in_category / category_totals[get_category(item)],
            )
            * popularity[item]
        )

    expected = [
        (owner, position, item)
        for owner, owned in sorted(sets.items())
        for position, item in enumerate(
            sorted(
                popularity.keys() - owned, key=lambda item: (-score(owned, item), item)
            )[:top_n],
            1,
        )
    ]
    rows = [
        (owner, item, get_category(item), 0) for owner in sets for item in sets[owner]
    ]
    owned_df = create_literal_df(
        spark, rows, "owner long, item long, own long, shared long"
    )
    with Scratch(spark) as scratch:
        recommended_df = recommend_unowned_items(
            owned_df, {"own": col("held"), "shared": lit(3)}, top_n, scratch
        )
        assert rows_of(recommended_df.select("owner", "position", "item")) == expected


def test_large_sets_sharing_few_rare_items_are_pruned(spark, monkeypatch):
    rng, threshold = random.Random(5), Fraction(1, 2)
    sets = {owner: set(rng.sample(range(6000), 600)) for owner in range(40)}
    # This pair is exactly at the threshold, and its shared items are more frequent than its others.
    sets |= {40: set(range(7000, 7600)), 41: set(range(7200, 7800))}
    candidate_pairs = set()
    original_verify = SetSimilaritySearch._verified

    def record_and_verify(search, candidates_df):
        candidate_pairs.update(rows_of(candidates_df.select("a", "b")))
        return original_verify(search, candidates_df)

    monkeypatch.setattr(SetSimilaritySearch, "_verified", record_and_verify)
    with Scratch(spark) as scratch:
        pairs = rows_of(
            SetSimilaritySearch(make_entries(spark, sets), threshold, scratch).pairs()
        )
    assert pairs == reference_similar_pairs(sets, threshold) == [(40, 41, 400, 800)]
    assert candidate_pairs == {(40, 41)}
