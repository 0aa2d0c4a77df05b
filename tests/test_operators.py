"""Test the shared operators against naive reference implementations."""

import datetime
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, randstr, spark_partition_id, udf, when

from countinghouse.functions.dates import OPEN_END_DATE
from countinghouse.operators import (
    counting,
    histories,
    intervals,
    joins,
    markov,
    ranking,
    skew,
)
from tests.support import parse_date, plan_text, rows, settings


@pytest.fixture
def skewed(spark, nothing_is_small):
    """Return 9,000 rows in 12 partitions, a third with key 0 and a sixth with a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 997 + 1)
    value = when(row_id % 7 != 0, row_id % 5)
    return spark.range(9000, numPartitions=12).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def names(table):
    """Return a lookup table whose key type (int) is narrower than the fact table's (bigint)."""
    return table(
        "key int, name string", *((key, f"name {key}") for key in range(0, 1200, 2))
    )


def test_hot_key_predicate_applies_to_another_table(skewed, names):
    assert rows(names.filter(skew.find_hot_keys(skewed, ["key"]))) == [(0, "name 0")]


def test_uniformly_distributed_keys_are_not_hot(skewed):
    assert skew.find_hot_keys(skewed.filter("key > 0"), ["key"]) is None


def test_tiny_input_has_no_hot_keys(table):
    assert skew.find_hot_keys(table("key int", (1,), (1,)), ["key"]) is None


@pytest.mark.parametrize("count, padding", [(3_000_000, 0), (4000, 2000)])
def test_hot_keys_are_found_regardless_of_compression_ratio(
    spark, tmp_path, count, padding
):
    single_key_df = spark.range(count).select(
        lit(7).alias("key"), randstr(padding).alias("padding")
    )
    single_key_df.write.parquet(str(tmp_path / "rows"))
    parquet_df = spark.read.parquet(str(tmp_path / "rows"))
    assert parquet_df.filter(skew.find_hot_keys(parquet_df, ["key"])).count() == count


def test_high_partition_count_causes_no_false_hot_keys(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": 9000}):
        is_hot = skew.find_hot_keys(skewed, ["key"])
    assert set(rows(skewed.filter(is_hot), "key")) == {(0,), (None,)}


def test_hot_keys_are_found_without_size_statistics(spark, skewed):
    no_stats_df = spark.createDataFrame(skewed.rdd, skewed.schema)
    assert set(
        rows(skewed.filter(skew.find_hot_keys(no_stats_df, ["key"])), "key")
    ) == {(0,), (None,)}


def test_route_hot_keys_sends_each_row_to_exactly_one_branch(skewed):
    routed_df = skew.route_hot_keys(
        skewed,
        ["key"],
        ordinary=lambda df: df.withColumn("hot", lit(False)),
        hot=lambda df: df.withColumn("hot", lit(True)),
    )
    assert rows(routed_df, "key", "value") == rows(skewed)
    assert set(rows(routed_df.filter("hot"), "key")) == {(0,), (None,)}


def test_deduplicate_hot_keys_leaves_other_keys_unchanged(skewed):
    key_counts = Counter(
        key for key, _ in rows(skew.deduplicate_hot_keys(skewed, ["key"]))
    )
    assert (key_counts.pop(0), key_counts.pop(None), key_counts.total()) == (6, 6, 4500)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, names, how):
    joined_df = joins.lookup_join(skewed, names, ["key"], how)
    assert rows(joined_df) == rows(skewed.join(names, "key", how))


def test_lookup_join_keeps_hot_key_rows_in_input_partitions(skewed, names):
    joined_df = joins.lookup_join(skewed, names, ["key"]).select(
        "key", spark_partition_id()
    )
    partition_counts = Counter(
        partition_id for key, partition_id in joined_df.collect() if key == 0
    )
    assert list(partition_counts.values()) == [250] * 12


def test_lookup_join_rejects_full_outer_join(skewed, names):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(skewed, names, ["key"], "full")


def test_lookup_join_broadcasts_tiny_lookup_with_auto_broadcast_disabled(spark, names):
    facts_df = spark.range(10**9).toDF("key")
    with settings(spark, {joins.BROADCAST_SETTING: "-1"}):
        assert "BroadcastHashJoin" in plan_text(
            joins.lookup_join(facts_df, names, ["key"])
        )


def test_lookup_join_shuffles_when_the_lookup_is_too_large(skewed, names):
    assert "SortMergeJoin" in plan_text(joins.lookup_join(skewed, names, ["key"]))


def test_fan_out_join_matches_left_join(table):
    left_df = table("key int, a int", *((n % 3, n or None) for n in range(30)))
    right_df = table("key int, b int", *((n % 2, n % 4) for n in range(20)))
    joined_df = joins.fan_out_join(left_df, right_df, "key", "a")
    assert rows(joined_df) == rows(left_df.join(right_df, "key", "left"))


def test_add_group_row_number_matches_window_despite_task_retries(skewed, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_ROWS", 100)

    @udf("boolean")
    def fail_first_attempt(value):
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 4 == 0
        ):
            raise RuntimeError("This failure is made up for the test")
        return True

    numbered_df = ranking.add_group_row_number(
        skewed.filter(fail_first_attempt("value")), ["key"], "n"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    assert rows(numbered_df) == rows(skewed.withColumn("n", row_number))


def test_detect_state_changes_skips_unchanged_rows_and_breaks_ties_by_state(table):
    events_df = table(
        "k int, d int, s int", (1, 2, 9), (1, 2, 7), (1, 1, 7), (1, 1, 7), (2, 5, None)
    )
    changes_df = histories.detect_state_changes(events_df, ["k"], "d", ["s"])
    assert rows(changes_df, "k", "d", "s", "previous.s") == [
        (1, 1, 7, None),
        (1, 2, 9, 7),
        (2, 5, None, None),
    ]


def test_forward_fill_months_fills_gaps_and_trailing_months(table):
    monthly_df = table(
        "k int, m date, v int",
        (1, parse_date("2020-11-01"), 5),
        (1, parse_date("2021-01-01"), 6),
    )
    filled_df = histories.forward_fill_months(
        monthly_df, ["k"], "m", lit(parse_date("2021-02-01"))
    )
    assert [row[2:] for row in rows(filled_df)] == [
        (5, False),
        (5, True),
        (6, False),
        (6, True),
    ]


@pytest.fixture
def periods():
    rng = random.Random(3)
    starts = [(rng.randrange(8), rng.randrange(90)) for _ in range(80)]
    closed_periods = [
        (key, _date_from_offset(n), _date_from_offset(n + rng.choice([0, 1, 4, 20])))
        for key, n in starts
    ]
    return closed_periods + closed_periods[:10]


def test_merge_periods_matches_runs_of_covered_days(table, periods):
    days = [_date_from_offset(n) for n in range(-1, 120)]
    expected = []
    for key in range(8):
        key_periods = {(start, end) for k, start, end in periods if k == key}
        covered = [
            any(start <= day <= end for start, end in key_periods) for day in days
        ]
        boundaries = [n for n in range(1, len(days)) if covered[n] != covered[n - 1]]
        for run_start, run_stop in zip(boundaries[::2], boundaries[1::2]):
            merged_count = sum(
                days[run_start] <= start < days[run_stop] for start, _ in key_periods
            )
            expected.append((key, days[run_start], days[run_stop - 1], merged_count))

    periods_df = table("k int, start_date date, end_date date", *periods)
    assert rows(intervals.merge_periods(periods_df, ["k"])) == expected


def test_join_effective_periods_matches_brute_force_search(table, periods):
    edge_cases = [
        (0, _date_from_offset(50), OPEN_END_DATE),
        (1, _date_from_offset(9), _date_from_offset(2)),
    ]
    numbered_periods = [
        (*period, number) for number, period in enumerate(periods + edge_cases)
    ]
    events = [
        (key, _date_from_offset(n))
        for key in range(9)
        for n in [*range(-3, 115), 500_000]
    ]

    def find_effective_period(key, event_date):
        matches = (
            n
            for k, start, end, n in numbered_periods
            if k == key and start <= event_date <= end
        )
        return min(matches, default=None)

    months_df = table(
        "month date", *{(event_date.replace(day=1),) for _, event_date in events}
    )
    periods_df = table(
        "k int, start_date date, end_date date, number int", *numbered_periods
    )
    effective_df = intervals.resolve_effective_periods(
        periods_df, ["k"], months_df, [asc("number")]
    )
    joined_df = intervals.join_effective_periods(
        table("k int, d date", *events), effective_df, ["k"], "d"
    )
    assert rows(joined_df, "k", "d", "number") == [
        (*event, find_effective_period(*event)) for event in events
    ]


def test_stationary_distribution_solves_balance_equations(table):
    # State 0 has no incoming transitions from other states, and state 3 has no outgoing ones.
    transitions = [(None, 0, 4), (0, 1, 3), (0, 2, 1), (1, 2, 5), (2, 1, 2), (2, 3, 2)]
    transition_matrix = np.array(
        [[0, 0.75, 0.25, 0], [0, 0, 1, 0], [0, 0.5, 0, 0.5], [0.25] * 4]
    )
    expected = np.linalg.solve(
        np.eye(4) - 0.3 * transition_matrix.T, np.full(4, 0.7 / 4)
    )

    transitions_df = table("source int, target int, count bigint", *transitions)
    actual = rows(markov.compute_stationary_distribution(transitions_df, 0.3))
    assert [row[:2] for row in actual] == [(0, 0), (1, 5), (2, 6), (3, 2)]
    assert [row[2] for row in actual] == pytest.approx(expected, abs=1e-11)


def test_stationary_distribution_converges_quickly_for_weakly_coupled_clusters(
    table, monkeypatch
):
    cluster = np.arange(30) // 10
    counts = np.random.default_rng(0).integers(1, 1000, (30, 30)) * (
        cluster[:, None] == cluster
    )
    counts[0, 10], counts[10, 20], counts[20, 0] = 300, 20, 1
    transition_matrix = counts / counts.sum(1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(30) - 0.85 * transition_matrix.T, np.full(30, 0.15 / 30)
    )
    materialize_calls = []
    original_materialize = markov.materialize
    monkeypatch.setattr(
        markov,
        "materialize",
        lambda *args: materialize_calls.append(args) or original_materialize(*args),
    )

    transitions = [
        (source, target, int(count))
        for (source, target), count in np.ndenumerate(counts)
        if count
    ]
    actual = rows(
        markov.compute_stationary_distribution(
            table("source int, target int, count bigint", *transitions)
        )
    )
    assert np.abs([row[2] for row in actual] - expected).sum() < 1e-11
    assert len(materialize_calls) <= 4


def _date_from_offset(days: int) -> datetime.date:
    return parse_date("2020-01-01") + datetime.timedelta(days)


@pytest.mark.parametrize(
    "content", [[], [("a", None), ("a", None), (None, "a"), ("", None)]]
)
def test_compute_value_counts_counts_nulls_per_column(table, content):
    df = table("one string, other string", *content)
    counts = counting.compute_value_counts(df)
    for column in df.columns:
        assert rows(counts[column]) == rows(df.groupBy(column).count())
