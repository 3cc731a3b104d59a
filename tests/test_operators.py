"""Compare ranking, salted joins, sketches and sequences with reference results on skewed data."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.brute_force import group_by
from tests.support import assert_same_rows, to_tuples
from tillworks.operators import ranking, sketches
from tillworks.operators.as_of import as_of_join
from tillworks.operators.sequences import transitions
from tillworks.operators.skew import HotKeys, lookup_join
from tillworks.sources.files import create_local_dataframe


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are identical and a fifth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 2 THEN string(id % 997) END AS key"
    return spark.range(60_000, numPartitions=32).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS value"
    )


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((str(key), key) for key in range(0, 997, 2)),
    ]
    return create_local_dataframe(spark, rows, "key string, found int")


def test_top_k_breaks_ties_by_ascending_key_and_sorts_null_measures_last(spark):
    rows = [
        ("\U0001f600", 1),
        ("\uff5e", 1),
        ("a", None),
        (None, 1),
        ("Z", 1),
        ("b", -1),
        ("z", 2),
    ]
    df = create_local_dataframe(spark, rows, "key string, units int")
    top_df = ranking.top_k(df, ranking.desc_with_tie_breaks("units", "key"), 6)
    assert [row.key for row in top_df.collect()] == [
        "z",
        None,
        "Z",
        "\uff5e",
        "\U0001f600",
        "b",
    ]


def test_top_k_per_group_ranks_groups_independently(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("a", 3), ("a", 2), (None, 5)], "key string, units int"
    )
    top_df = ranking.top_k_per_group(df, ["key"], [desc("units")], 2)
    assert_same_rows(top_df, [("a", 3, 1), ("a", 2, 2), (None, 5, 1)])


@pytest.mark.parametrize("groups", [[], ["part"]])
def test_running_totals_match_window_sum(spark, as_if_large, groups):
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 9, 3), 0) AS part", "id % 7 - 2 AS x"
    )
    window = Window.partitionBy(*groups)
    expected_df = df.select(
        "*", F.sum("x").over(window.orderBy(desc("id"))), F.sum("x").over(window)
    )
    totals_df = ranking.running_totals(df, groups, [desc("id")], {"sum": col("x")})
    assert_same_rows(totals_df.select(*df.columns, "sum", "sum_end"), expected_df)


def test_lower_median_is_exact(skewed, as_if_large):
    rows_by_key = group_by(to_tuples(skewed), lambda row: row[0])
    expected = [
        (key, statistics.median_low(row[1] for row in rows))
        for key, rows in rows_by_key.items()
    ]
    assert_same_rows(ranking.lower_median(skewed, ["key"], "value"), expected)


def test_detects_only_skewed_keys_as_hot(skewed):
    assert HotKeys.find(skewed, "key").salts.keys() == {"hot", None}
    assert not HotKeys.find(skewed.limit(100), "key").salts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, as_if_large, how):
    assert_same_rows(
        lookup_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_duplicates_across_partitions(
    skewed, lookup, as_if_large
):
    joined_df = lookup_join(skewed, lookup.dropDuplicates(["key"]), "key", "left")
    partition_sizes = Counter(
        row[0] for row in to_tuples(joined_df.select(spark_partition_id(), "found"))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="repeat"):
        HotKeys("key", {"hot": 4}).join(skewed, lookup, "full")


def test_frequent_value_estimates_are_within_error_bound(skewed):
    exact_counts = Counter(row[0] for row in to_tuples(skewed))
    estimates = sketches.find_frequent_values(
        skewed, ["key"], min_share=0.1, error=0.02
    ).collect()
    assert {row.value for row in estimates} == {"hot", None}
    for row in estimates:
        assert row.table_rows == exact_counts.total()
        assert (
            0
            <= row.estimated_rows - exact_counts[row.value]
            <= 0.02 * exact_counts.total()
        )


def test_range_bounds_are_exact_for_small_input(spark):
    keys = {
        "id": col("id"),
        "few": expr("if(id < 3, id, NULL)"),
        "none": expr("bigint(NULL)"),
    }
    bounds_df = sketches.estimate_range_bounds(spark.range(1, 101), keys, 4)
    expected = [
        ("id", 1, 25),
        ("id", 2, 50),
        ("id", 3, 75),
        ("few", 1, 1),
        ("few", 2, 1),
        ("few", 3, 2),
    ]
    assert_same_rows(bounds_df, expected)


def test_hot_key_transitions_span_time_buckets(spark, as_if_large):
    rng = random.Random(4)
    start = datetime(2024, 1, 1)
    events = [
        (rng.choice([0, rng.randrange(500)]), start + timedelta(minutes=minute), item)
        for minute, item in zip(
            rng.choices(range(9000), k=30_000), rng.choices("abcd", k=30_000)
        )
    ]
    events += [(0, start, "b")] * 15_000
    expected = [
        (previous[2], current[2])
        for previous, current in pairwise(sorted(events))
        if previous[0] == current[0] and previous[2] != current[2]
    ]
    events_df = create_local_dataframe(
        spark, events, "owner int, time timestamp_ntz, item string"
    )
    assert HotKeys.find(events_df, "owner").salts.keys() == {0}
    assert_same_rows(transitions(events_df, "owner", "time", "item"), expected)


def test_as_of_join_uses_latest_change_including_null_values(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("a", 9), ("a", None), ("b", 9), (None, 9)]
    changes = [
        ("a", 2, "x"),
        ("a", 5, None),
        ("a", 10, "y"),
        ("a", None, "z"),
        (None, 1, "z"),
    ]
    joined_df = as_of_join(
        create_local_dataframe(spark, rows, "key string, day int"),
        create_local_dataframe(spark, changes, "key string, day int, value string"),
        ["key"],
        "day",
    )
    assert_same_rows(
        joined_df, [(*row, "x" if row == ("a", 2) else None) for row in rows]
    )
