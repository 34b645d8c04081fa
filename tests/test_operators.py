"""Check join, numbering and other operators against brute force, with skewed keys and nulls."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    floor,
    input_file_name,
    spark_partition_id,
)
from songmart.operators.frames import digest, create_literal_df
from songmart.operators.itemsets import frequent_itemsets
from songmart.operators.joins import fan_out, null_safe_join, null_if_unknown
from songmart.operators.numbering import (
    compute_cumulative_counts,
    deduplicate_and_number_rows,
    add_row_numbers,
    rank_distinct_values,
    compute_range_boundaries,
)
from songmart.operators.ranking import top_n_per_group
from songmart.operators.salting import hot_keys, salted_lookup
from songmart.storage.scratch import Scratch
from tests.support.shops import rows_of


def test_row_numbers_are_consecutive_across_partitions(large_scale):
    rows = [
        (None if i % 50 == 0 else 7 if i % 3 == 0 else i % 97, i) for i in range(3000)
    ]
    df = create_literal_df(large_scale, rows, "key long, no long")
    with Scratch(large_scale) as scratch:
        numbered_df = add_row_numbers(
            df, [asc_nulls_last("key"), "no"], "id", scratch, first=11
        )
        hot_file_count = (
            numbered_df.filter("key = 7").select(input_file_name()).distinct().count()
        )
        actual = rows_of(numbered_df)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    assert actual == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 11)
    ]
    assert hot_file_count > 1


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_numbering_removes_duplicates(request, session):
    spark = request.getfixturevalue(session)
    rows = [(i % 7 - 3, i % 1100) for i in range(12_000)]
    df = create_literal_df(spark, rows, "key long, part long")
    for sample_df in (df, df.filter("key = 0"), df.limit(0)):
        boundaries = compute_range_boundaries(sample_df, df.columns)
        actual = rows_of(deduplicate_and_number_rows(df, df.columns, "id", boundaries))
        assert actual == [
            (row_number, *row) for row_number, row in enumerate(sorted(set(rows)), 1)
        ]


def test_numbering_scales_to_many_range_boundaries(spark):
    df = spark.range(200_000).selectExpr("id div 3 AS key", "id AS part")
    boundaries = [(part // 3, part) for part in range(0, 160_000, 2)]
    assert (
        deduplicate_and_number_rows(df, df.columns, "id", boundaries)
        .filter("id != part + 1")
        .isEmpty()
    )


def test_numbering_splits_skewed_leading_key_across_partitions(large_scale):
    df = large_scale.range(60_000).selectExpr(
        "if(id % 3 = 0, 7, id % 50) AS key", "id AS part"
    )
    numbered_df = deduplicate_and_number_rows(
        df, df.columns, "id", compute_range_boundaries(df, df.columns)
    )
    by_partition = numbered_df.withColumn("task", spark_partition_id()).groupBy("task")
    assert max(row[1] for row in by_partition.agg(F.count("id")).collect()) < 18_000


def test_distinct_values_are_ranked_across_buckets_with_nulls_last(spark):
    values = [5, -300, None, 12, 1000, -1, 999]
    df = create_literal_df(spark, zip(values), "value long")
    ranked_df = rank_distinct_values(df, "value", floor(col("value") / 10), "id")
    assert rows_of(ranked_df) == list(enumerate([-300, -1, 5, 12, 999, 1000, None], 1))


def test_cumulative_counts_are_exact(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-500_000, 500_000)) / 100 for _ in range(40)]
    rows = [(rng.choice(["a", "a", None]), rng.choice(amounts)) for _ in range(400)]
    counts_df = compute_cumulative_counts(
        create_literal_df(spark, rows, "group string, v decimal(10,2)"), "v", ["group"]
    )
    group_sizes = Counter(group for group, _ in rows)
    assert set(
        counts_df.select("group", "v", "ties", "at_most", "total").collect()
    ) == {
        (
            group,
            value,
            ties,
            sum(g == group and v <= value for g, v in rows),
            group_sizes[group],
        )
        for (group, value), ties in Counter(rows).items()
    }


def test_frequent_itemsets_match_brute_force(large_scale):
    rng = random.Random(2)
    baskets = Counter(
        tuple(sorted(rng.sample(range(-3, 4), i % 6))) for i in range(150)
    )
    df = create_literal_df(
        large_scale, baskets.items(), "items array<long>, count long"
    )
    support = Counter(
        items
        for basket in baskets.elements()
        for n in range(1, 6)
        for items in combinations(basket, n)
    )
    with Scratch(large_scale) as scratch:
        actual = rows_of(frequent_itemsets(df, 5, scratch))
    assert actual == sorted(
        (list(items), count) for items, count in support.items() if count >= 5
    )


def test_top_n_per_group_keeps_small_and_null_groups(spark):
    df = create_literal_df(
        spark, [(1, 5), (1, 9), (1, 7), (None, 2)], "group int, value int"
    )
    top_df = top_n_per_group(df, ["group"], [desc("value")], 2)
    assert rows_of(top_df) == [(None, 2, 1), (1, 7, 2), (1, 9, 1)]


def test_fan_out_matches_plain_join(spark):
    df = create_literal_df(
        spark, [(i % 3 if i else None, i) for i in range(30)], "key int, row int"
    )
    members_df = create_literal_df(
        spark, [(0 if i % 4 else 1, i) for i in range(40)], "key int, member int"
    )
    tiled_df = fan_out(df, members_df, "key", "member", tile_rows=12)
    assert rows_of(tiled_df) == rows_of(df.join(members_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, how):
    keys = [7] * 300 + [None] * 200 + list(range(20))
    df = create_literal_df(spark, enumerate(keys), "row int, key int")
    lookup_df = create_literal_df(
        spark, [(7, "hot"), (8, "cold")], "key int, name string"
    )
    skewed_keys = hot_keys(df, "key", hot_rows=100)
    assert skewed_keys == [7, None]
    salted_df = salted_lookup(df, lookup_df, "key", skewed_keys, "row", how)
    assert rows_of(salted_df.drop("salt")) == rows_of(df.join(lookup_df, "key", how))


def test_hot_key_detection_has_no_false_negatives_or_positives(spark):
    session = spark.newSession()
    df = session.range(1500 * 60).selectExpr("id % 1500 AS key")
    session.conf.set("spark.sql.shuffle.partitions", "400")
    assert sorted(hot_keys(df, "key", hot_rows=50)) == list(range(1500))
    session.conf.set("spark.sql.shuffle.partitions", "8")
    assert hot_keys(df, "key", hot_rows=50) == []


def test_null_keys_match_only_in_null_safe_join(spark):
    df = create_literal_df(
        spark, [(1, "a"), (2, "b"), (None, "c")], "key int, name string"
    )
    known_keys_df = create_literal_df(spark, [(1,), (None,)], "key int")
    assert rows_of(null_safe_join(df, known_keys_df, ["key"])) == [
        (None, "c"),
        (1, "a"),
    ]
    assert rows_of(null_if_unknown(df, known_keys_df, "key")) == [
        (None, "b"),
        (None, "c"),
        (1, "a"),
    ]


def test_digest_depends_on_content_not_row_order(spark):
    df, reordered_df, changed_df = (
        create_literal_df(spark, zip(ids), "id int") for ids in ([1, 2], [2, 1], [1, 3])
    )
    assert digest(df) == digest(reordered_df) != digest(changed_df)
