"""Check that skew-aware operators match standard ones and spread hot keys across partitions."""

import re
from itertools import combinations, cycle, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martkit.analytics.custom import custom_group_centering
from martkit.functions.user_defined import (
    Aggregate,
    GroupFunction,
    RowFunction,
    with_group_aggregate,
    map_groups,
)
from martkit.operators.bags import pre_aggregate_duplicates
from martkit.operators.intervals import count_following_events
from martkit.operators.joins import (
    KeySalter,
    bucket_pairs,
    skew_aware_lookup_join,
    tiled_join,
)
from martkit.operators.ranking import rank_rows, running_totals
from martkit.operators.standings import rank_distribution
from martkit.session import temporary_settings
from martkit.storage import materialize
from tests.compare import assert_rows_equal, get_physical_plan, rows_of
from tests.tables import write_tables


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = [
        row[-1] for row in rows_of(df.withColumn("task", F.spark_partition_id()))
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.fixture
def skewed():
    """Return 90 (key, id) rows, half of which have the hot key 7."""
    return list(zip(cycle([7, 1, 7, 2, 7, None]), range(90)))


def test_running_totals_over_split_group_match_window_functions(spark, as_if_large):
    df = spark.range(600).selectExpr(
        "nullif(id * id - 900, 0) AS value", "id % 7 AS weight"
    )
    totals = running_totals(df, "value", ["weight"])
    window = Window.orderBy(F.asc_nulls_last("value"))
    expected = df.select(
        "value",
        F.sum("weight").over(window) - F.col("weight"),
        F.lag("value").over(window),
    )
    assert_rows_equal(
        totals.select("value", "weight_before", "previous_value"), rows_of(expected)
    )


def test_rank_rows_distributes_ties_across_partitions(spark):
    ranked = rank_rows(spark.range(45_000).selectExpr("least(id, 3) AS value"), "value")
    assert_rows_equal(
        ranked.select("place", "value"), [(i + 1, min(i, 3)) for i in range(45_000)]
    )
    assert max_partition_fraction(ranked) < 0.7


def test_rank_distribution_matches_window_functions(spark, skewed, as_if_large):
    df = spark.createDataFrame(skewed, "key int, id int").selectExpr(
        "key", "id div 4 AS value"
    )
    window = Window.partitionBy("key").orderBy("value")
    rank_cols = (
        rank.over(window) for rank in (F.percent_rank(), F.cume_dist(), F.ntile(7))
    )
    assert_rows_equal(
        rank_distribution(df, "value", ["key"], tiles=7),
        rows_of(df.select("*", *rank_cols)),
    )


def test_tiled_join_matches_inner_join(spark, skewed, as_if_large):
    left = spark.createDataFrame(skewed, "key int, a int")
    joined = tiled_join(
        left, spark.createDataFrame(skewed[:40], "key int, b int"), "key"
    )
    expected = [
        (k, a, b) for k, a in skewed for other, b in skewed[:40] if k and k == other
    ]
    assert_rows_equal(joined, expected)
    assert max_partition_fraction(joined) < 0.6


def test_bucket_pairs_emits_each_pair_once(spark, skewed, as_if_large):
    pairs = bucket_pairs(spark.createDataFrame(skewed, "key int, id int"), "key", "id")
    assert_rows_equal(
        pairs, [(a, b) for (k, a), (j, b) in combinations(skewed, 2) if k and k == j]
    )
    assert max_partition_fraction(pairs) < 0.6


def test_salting_applies_only_to_hot_keys(spark, skewed, as_if_large):
    materialized = materialize(spark.createDataFrame(skewed, "key int, id int"))
    names = spark.createDataFrame([(7, "hot"), (1, "cold")], "key int, name string")
    salter = KeySalter.measure(materialized, "key")
    joined = salter.scatter(materialized.frame).join(
        salter.replicate(names), salter.join_keys
    )
    assert salter.hot_values == (7,)
    assert_rows_equal(
        joined.select("key", "id", "name"),
        rows_of(materialized.frame.join(names, "key")),
    )


def test_pre_aggregation_collapses_duplicates_and_preserves_counts(spark):
    df = spark.range(9000, numPartitions=2).selectExpr("if(id < 3, id, NULL) AS key")
    assert_rows_equal(
        pre_aggregate_duplicates(df),
        [(0, 1), (1, 1), (2, 1), (None, 4497), (None, 4500)],
    )


def test_following_events_at_window_boundaries(spark):
    seconds = [-11, -10, -1, 0, 0, 9, 10, 20, 31]
    events = spark.createDataFrame([(s,) for s in seconds], "s long").selectExpr(
        "1 AS key", "timestamp_seconds(s) AS time"
    )
    expected = []
    for probe in set(seconds):
        delays = [event - probe for event in seconds if 0 < event - probe <= 10]
        expected.append(
            (probe, seconds.count(probe), len(delays), min(delays, default=None))
        )
    counts = count_following_events(events, events, "key", "time", 10)
    assert_rows_equal(
        counts.withColumn("time", F.unix_seconds("time")).drop("key"), expected
    )


def test_following_events_across_buckets_with_duplicates_and_nulls(spark):
    def make_df(rows):
        df = spark.createDataFrame(rows, "key long, micros long")
        return df.selectExpr("key", "timestamp_micros(micros) AS time")

    times = [second * 10**6 + micro for second in range(-9, 10) for micro in (-1, 0, 1)]
    probes = 2 * list(product([1, 2, 3, None], [*times, None]))
    events = [*product([1, 1, None], [*times, None]), *product([2, 4], times[::5])]
    expected = []
    for key, probe in product([1, 2, 3], times):
        gaps = [
            ts - probe
            for event_key, ts in events
            if event_key == key and ts is not None
        ]
        delays = [gap / 10**6 for gap in gaps if 0 < gap <= 10**6]
        expected.append((key, probe, 2, len(delays), min(delays, default=None)))
    counts = count_following_events(make_df(probes), make_df(events), "key", "time", 1)
    assert_rows_equal(counts.withColumn("time", F.unix_micros("time")), expected)
    assert_rows_equal(
        count_following_events(make_df([]), make_df(events), "key", "time", 1), []
    )


def test_following_events_limit_shuffle_size_with_skewed_timestamps(spark):
    df = spark.range(900, numPartitions=2)
    events = df.selectExpr("id % 1 AS key", "timestamp_seconds(least(id, 399)) AS time")
    counts = count_following_events(events, events, "key", "time", 10)
    assert len(counts.collect()) == 400
    plan = get_physical_plan(counts)
    window_rows, agg_rows = map(
        int, re.findall(r"ShuffleQueryStage.*rowCount=(\d+)\)", plan)
    )
    assert agg_rows == 2 * (400 + 1) and window_rows <= 1.25 * 400
    assert max(map(int, re.findall(r"Exchange\nInput \[(\d+)\]", plan))) <= 5


def test_row_function_without_vectorized_implementation(spark):
    label = RowFunction(
        lambda n: None if n is None else f"#{n}", "string", repeatable=False
    )
    label.register(spark, "label_of")
    numbers = spark.createDataFrame([(2**60 + 1,), (None,)], "n long")
    labelled = numbers.select(
        label.by_row("n"), label.by_batch("n"), F.expr("label_of(n)")
    )
    assert_rows_equal(labelled.toDF("a", "b", "c"), [[f"#{2**60 + 1}"] * 3, [None] * 3])


def test_custom_aggregate_in_sql_and_over_split_group(spark, as_if_large):
    total = Aggregate(
        int, lambda state, n: state + n, lambda a, b: a + b, int, "bigint"
    )
    total.register(spark, "own_total")
    assert_rows_equal(
        spark.sql("SELECT own_total(id) OVER () FROM range(3)"), [(3,)] * 3
    )

    df = spark.range(400).selectExpr("id", "id AS row_id", "if(id < 5, 1, NULL) AS key")
    size_fn = GroupFunction(
        lambda chunk: chunk.head(1).assign(size=len(chunk)),
        "total bigint, size bigint",
        True,
    )
    chunks = map_groups(
        with_group_aggregate(df, ["key"], "id", total, "total"), ["key"], size_fn
    )
    merged = chunks.groupBy("key", "total").agg(F.sum("size"), F.count("*"))
    assert_rows_equal(merged, [(1, 10, 5, 1), (None, sum(range(5, 400)), 395, 10)])


def test_non_splittable_group_function_receives_entire_group(
    spark, as_if_large, tmp_path
):
    trips = [
        {"pulocationid": int(fare < 5), "fare_amount": fare} for fare in range(400)
    ]
    summary_fn = GroupFunction(
        lambda group: group.head(1).assign(
            n=len(group), median=group.fare_amount.median()
        ),
        "n bigint, median double",
    )
    result = custom_group_centering(
        spark, write_tables(tmp_path, yellow_trips=trips), summary_fn
    )
    assert_rows_equal(result, [(1, None, 5, 2.0), (0, None, 395, 202.0)])


def test_lookup_join_distributes_duplicate_rows_without_broadcast(spark, as_if_large):
    df = spark.range(6000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    counts = materialize(df.groupBy("key").count()).frame
    settings = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        joined = skew_aware_lookup_join(df, counts, ["key"], "count")
        assert (
            joined.filter("count = 2000").count() == 2000
            and max_partition_fraction(joined) < 0.15
        )
