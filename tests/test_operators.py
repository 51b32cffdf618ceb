"""Test core operators against brute force, using rows spread across all partitions and skewed keys."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from rowproof.functions.draws import RowRandomGenerator
from rowproof.operators.bloom import BloomFilter
from rowproof.operators.components import assign_clusters, find_connected_components
from rowproof.operators.ordered import with_running_aggregates
from rowproof.operators.sampling import sample_exact
from rowproof.operators.skew import join_lookup, with_group_aggregates
from rowproof.operators.tally import union_and_sum
from tests.helpers import column, make_df, get_physical_plan, rows


def get_max_partition_fraction(df):
    sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(100_000, numPartitions=64).withColumn("key", key)


def test_group_aggregates_are_added_to_all_rows_with_duplicate_keys(spread_spark):
    keys = ["hot"] * 300 + ["pair", "pair", None, None, "", "single"]
    df = make_df(spread_spark, "id BIGINT, key STRING", enumerate(keys))
    result_df = with_group_aggregates(df, ["key"], "id", {"first": F.min("id")})
    expected = [
        (row_id, key, keys.index(key) if keys.count(key) > 1 else None)
        for row_id, key in enumerate(keys)
    ]
    assert rows(result_df) == expected


@pytest.mark.parametrize("hot_key", [0, None])
def test_group_aggregates_distribute_hot_key_across_partitions(spread_spark, hot_key):
    result_df = with_group_aggregates(
        make_skewed_df(spread_spark, hot_key), ["key"], "id", {"size": F.count("*")}
    )
    assert result_df.filter(col("size") == 50_000).count() == 50_000
    assert get_max_partition_fraction(result_df) < 0.2


def test_aqe_splits_partitions_still_skewed_with_64_salts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
    df = session.range(600_000, numPartitions=8).withColumn(
        "key", when(col("id") % 8 == 0, col("id"))
    )
    result_df = with_group_aggregates(df, ["key"], "id", {"first": F.min("id")}).filter(
        "id = coalesce(first, 0)"
    )
    assert sorted(row.id for row in result_df.collect()) == [0, 1]
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_without_duplicating_rows(
    spread_spark, hot_key
):
    lookup_df = make_df(
        spread_spark,
        "key BIGINT, name STRING",
        [(hot_key, "hot"), (3, "three"), (4, "unused")],
    )
    joined_df = join_lookup(make_skewed_df(spread_spark, hot_key), lookup_df, ["key"])
    assert rows(joined_df.groupBy("name").count()) == [
        ("hot", 50_000),
        ("three", 1),
        (None, 49_999),
    ]
    assert get_max_partition_fraction(joined_df) < 0.2


def test_lookup_join_matches_hot_key_when_join_key_types_differ(spread_spark):
    lookup_df = make_df(spread_spark, "key INT, name STRING", [(0, "hot")])
    assert (
        join_lookup(
            make_skewed_df(spread_spark, 0), lookup_df, ["key"], "inner"
        ).count()
        == 50_000
    )


@pytest.mark.parametrize("within", [(), ("team",)])
def test_running_aggregates_span_range_partitions(spread_spark, within):
    rng = random.Random(3)
    records = [
        (turn, rng.choice(["a", "a", "a", None, str(turn)]), rng.randrange(-5, 99))
        for turn in range(200)
    ]
    df = make_df(
        spread_spark,
        "turn INT, team STRING, points INT",
        rng.sample(records, len(records)),
    )
    points_col = col("points")
    aggregates = {
        "sums": {"total": points_col},
        "minima": {"worst": points_col},
        "maxima": {"best": points_col},
    }
    result_df = with_running_aggregates(df, ["turn"], within=within, **aggregates)
    expected = []
    for turn, team, points in records:
        preceding = [
            prev_points
            for _, prev_team, prev_points in records[:turn]
            if not within or prev_team == team
        ]
        expected.append(
            (
                turn,
                team,
                points,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    assert rows(result_df) == expected


def test_union_and_sum_returns_zero_for_missing_counts_and_null_for_missing_totals(
    spark,
):
    left_df = make_df(spark, "key STRING, rows BIGINT", [("a", 1), ("a", 2), (None, 5)])
    right_df = make_df(spark, "key STRING, total DOUBLE", [("b", 0.5), (None, 1.5)])
    assert rows(union_and_sum([left_df, right_df], ["key"])) == [
        ("a", 3, None),
        ("b", 0, 0.5),
        (None, 5, 1.5),
    ]


def test_connected_components_handle_long_chains_of_random_ids(spread_spark):
    nodes = random.Random(5).sample(range(-(2**60), 2**60), 900)
    chain = nodes[:600]
    star = nodes[600:880]
    ring = nodes[880:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring * 2),
        (7, 7),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )
    assert (
        rows(
            find_connected_components(
                make_df(spread_spark, "a BIGINT, b BIGINT", edges)
            )
        )
        == expected
    )


def test_connected_components_merge_high_degree_nodes(spread_spark):
    leaf_edges_df = spread_spark.range(10, 90_010).selectExpr(
        "id", "CAST(id DIV 30005 AS BIGINT) + 1 AS hub"
    )
    bridge_edges_df = make_df(
        spread_spark, "id BIGINT, hub BIGINT", [(10, 2), (90_009, 2)]
    )
    assert rows(
        find_connected_components(leaf_edges_df.union(bridge_edges_df))
        .groupBy("low")
        .count()
    ) == [(1, 90_002)]


def test_overlapping_groups_form_one_cluster(spread_spark):
    groups = [[1, 5, 6], [2, 6], [2, 3], [3, 9], [4, 7], [4, 7]]
    memberships = [(row_id, group[0]) for group in groups for row_id in group]
    expected = sorted(
        [(4, 4, 2), (7, 4, 2), *((row_id, 1, 6) for row_id in (1, 2, 3, 5, 6, 9))]
    )
    assert (
        rows(
            assign_clusters(
                make_df(spread_spark, "row BIGINT, first BIGINT", memberships)
            )
        )
        == expected
    )


@pytest.mark.parametrize("size", [0, 700, 5000])
def test_exact_sample_selects_rows_with_lowest_random_keys(spread_spark, size):
    population_df = spread_spark.range(5000)
    rng = RowRandomGenerator(9, "id")
    ranked_ids = [
        row_id for _, row_id in rows(population_df.select(rng.ticket("sample"), "id"))
    ]
    assert rows(sample_exact(population_df, size, 5000, rng), "place", "id") == list(
        enumerate(ranked_ids[:size])
    )


def test_random_streams_are_uniform_and_independent(spark):
    rng = RowRandomGenerator(row_id="id")
    pair_counts = Counter(
        rows(
            spark.range(32_000).select(rng.integer("a", 1, 4), rng.choice("b", "wxyz"))
        )
    )
    assert len(pair_counts) == 16
    assert all(abs(count - 2000) < 200 for count in pair_counts.values())


def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, folder
):
    keys_df = spark.range(100_000).select(
        "id", when(col("id") > 0, col("id").cast("string")).alias("key")
    )
    BloomFilter.of(keys_df.filter("id < 30000"), "key").save(folder)
    candidate_ids = column(
        BloomFilter.load(spark, folder).screen(keys_df, "key", "maybe").filter("maybe"),
        "id",
    )
    assert candidate_ids[:29_999] == list(range(1, 30_000))
    assert len(candidate_ids[29_999:]) < 0.005 * 70_000


def test_bloom_filter_matches_keys_across_integer_types(spark):
    int_keys_df = spark.range(100).select(col("id").cast("int"))
    assert (
        BloomFilter.of(spark.range(100), "id")
        .screen(int_keys_df, "id", "maybe")
        .filter("maybe")
        .count()
        == 100
    )


def test_empty_bloom_filter_matches_nothing(spark):
    assert (
        BloomFilter.of(spark.range(0), "id")
        .screen(spark.range(1000), "id", "maybe")
        .filter("maybe")
        .isEmpty()
    )


def test_exact_sample_is_complete_when_prefilter_returns_too_few_rows(spark):
    sample_df = sample_exact(
        spark.range(5000), 300, total=1_000_000, draws=RowRandomGenerator(row_id="id")
    )
    assert rows(sample_df) == rows(
        sample_exact(
            spark.range(5000), 300, total=5000, draws=RowRandomGenerator(row_id="id")
        )
    )
