"""Test generic operators against brute-force results, forcing their large-data code paths."""

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from shoptrail.operators import graph, overlap, ranges, ranking, runs, sequences, walks
from tests import brute_force
from tests.comparing import assert_same_rows


def table(spark, columns: str, rows):
    names = columns.split()
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows])
    )


@pytest.mark.parametrize("slice_length", [1, 7, 1_000])
def test_sliced_measures_match_native_window_functions(spark, slice_length):
    rng = random.Random(slice_length)
    times = {
        key: rng.sample(range(-60, 60), size) for key, size in enumerate([1, 2, 9, 100])
    }
    df = table(
        spark,
        "key time value",
        [
            (key, time, rng.choice([None, None, 3, -4]))
            for key in times
            for time in times[key]
        ],
    )
    actual_df = sequences.with_window_measures(
        df,
        ["key"],
        ["time"],
        floor(col("time") / slice_length),
        before=sequences.lag_value("time"),
        after=sequences.lead_value("time"),
        total=sequences.running_sum("time"),
        last=sequences.last_non_null("value"),
    )
    window = Window.partitionBy("key").orderBy("time")
    measures = [
        lag("time"),
        lead("time"),
        F.sum("time"),
        last("value", ignorenulls=True),
    ]
    expected_df = df.select("*", *[measure.over(window) for measure in measures])
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_ends_only_measures_avoid_join(spark, capsys):
    slice_ends_df = sequences.with_window_measures(
        table(
            spark,
            "key time",
            [(1, 1), (1, 4), (1, 12), (1, 35), (1, 37), (2, 3), (None, 5)],
        ),
        ["key"],
        ["time"],
        floor(col("time") / 10),
        ends_only=True,
        before=sequences.lag_value("time"),
        after=sequences.lead_value("time"),
        total=sequences.running_sum("time"),
        in_slice=sequences.per_slice(lambda _: F.sum("time")),
    )
    expected = [(1, 4, 1, 12, 5, 5), (1, 12, 4, 35, 17, 12), (1, 37, 35, None, 89, 72)]
    slice_ends_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Sort ") == 2
    assert_same_rows(slice_ends_df.collect(), [*expected, (2, 3, None, None, 3, 3)])


@pytest.mark.parametrize(
    ("forward", "same_time", "within"),
    [(False, True, None), (False, False, 3), (True, False, 2), (True, True, 7)],
)
def test_asof_join_finds_nearest_candidate(spark, forward, same_time, within):
    rng = random.Random(2)
    rows = [(rng.randrange(4), rng.randrange(-20, 20)) for _ in range(60)]
    candidates = [(rng.randrange(3), rng.randrange(-20, 20)) for _ in range(20)]

    def find_nearest_time(key, time):
        sign = 1 if forward else -1
        distances = [
            sign * (ts - time) for right_key, ts in candidates if right_key == key
        ]
        allowed = set(distances) & set(range(0 if same_time else 1, (within or 40) + 1))
        return time + sign * min(allowed) if allowed else None

    input_dfs = [table(spark, "key time", side) for side in (rows, candidates)]
    joined_df = sequences.asof_join(
        *input_dfs,
        "key",
        "time",
        3,
        forward=forward,
        same_time=same_time,
        within=within,
    )
    expected = [(key, time, find_nearest_time(key, time)) for key, time in rows]
    assert_same_rows(joined_df.select("key", "time", "match.time").collect(), expected)


def test_interval_sum_bounds_are_inclusive(spark):
    intervals = table(
        spark, "key first last value", [(1, 0, 9, 1), (1, 9, 30, 10), (2, 0, 99, 5)]
    )
    df = table(
        spark, "key time", [(1, -1), (1, 0), (1, 9), (1, 9), (1, 10), (1, 31), (3, 5)]
    )
    actual = sequences.interval_sum(
        df, intervals, "key", "time", slice_length=4
    ).collect()
    assert [row.total for row in sorted(actual)] == [0, 1, 11, 11, 10, 0, 0]


def test_assign_runs_splits_at_gap_threshold_and_merges_overlapping_spans(spark):
    spans = [(1, 0, 0), (1, 9, 9), (1, 19, 100), (1, 50, 50), (1, 109, 109), (2, 5, 5)]
    actual_df = runs.assign_runs(table(spark, "key start end", spans), "key", pause=10)
    assert_same_rows(
        actual_df.select("key", "run_no", "run_start", "run_end").distinct().collect(),
        [(1, 1, 0, 9), (1, 2, 19, 109), (2, 1, 5, 5)],
    )


def test_explode_range_emits_all_values_across_chunks(spark):
    df = table(spark, "first last", [(3, 3), (1, 25)])
    numbers = ranges.explode_range(df, "number", "first", "last", chunk=4).select(
        "number"
    )
    assert sorted(number for (number,) in numbers.collect()) == sorted(
        [3, *range(1, 26)]
    )


def test_weighted_percentiles_use_nearest_rank(spark):
    df = table(
        spark, "key value weight", [(1, 10, 30), (1, 10, 20), (1, 20, 49), (1, 30, 1)]
    )
    actual_df = ranking.percentiles(
        df, "key", "value", "weight", {"a": 50, "b": 51, "c": 100}
    )
    assert actual_df.collect() == [(1, 100, 10, 20, 30)]


@pytest.mark.parametrize("by_similarity", [False, True])
def test_overlap_join_is_exact_when_large_groups_are_handled_separately(
    spark, by_similarity
):
    rng = random.Random(3)
    groups = [
        rng.sample(range(40), rng.choice([1, 2, 3, 3, 5, 9, 20])) for _ in range(60)
    ]
    groups += [list(range(40)), list(range(1, 40))]
    weights = [rng.choice([1, 1, 1, 2]) for _ in groups]
    members = [
        (n, item, weights[n]) for n, group in enumerate(groups) for item in group
    ]
    expanded_groups = [
        group for group, weight in zip(groups, weights) for _ in range(weight)
    ]
    sizes = Counter(item for group in expanded_groups for item in group)

    def meets_threshold(a, b, shared):
        if by_similarity:
            return (
                min(sizes[a], sizes[b]) >= 10
                and 3 * shared >= sizes[a] + sizes[b] - shared
            )
        return shared >= 6

    jaccard_threshold = overlap.jaccard_at_least(Fraction(1, 3), 10)
    threshold = jaccard_threshold if by_similarity else overlap.at_least(6)
    actual_df = overlap.find_overlapping_pairs(
        table(spark, "group item weight", members), threshold, small_group=3, tile=4
    )
    expected = [
        (a, b, shared, sizes[a], sizes[b])
        for (a, b), shared in brute_force.count_pairs(expanded_groups).items()
        if meets_threshold(a, b, shared)
    ]
    assert 20 < len(expected) < 700
    assert_same_rows(actual_df.collect(), expected)


def test_overlap_join_avoids_pair_explosion_for_skewed_groups(spark):
    """Generating all item pairs would produce five billion rows for each of the two crawlers."""
    groups = array(lit(-1), lit(-2), floor(col("item") / 2))
    members = spark.range(100_000).toDF("item").withColumn("group", explode(groups))
    assert (
        overlap.find_overlapping_pairs(members, overlap.at_least(3)).count() == 50_000
    )


@pytest.mark.parametrize(("crawlers", "visits"), [(5, 15), (20, 45)])
def test_crawler_groups_only_generate_candidates_that_can_meet_threshold(
    spark, monkeypatch, crawlers, visits
):
    """Item 0 belongs to few non-crawler groups, so it is similar to every other item."""
    candidate_counts = []

    def make_spy(match_fn):
        def spy(*args):
            pairs = match_fn(*args)
            candidate_counts.append(pairs.count())
            return pairs

        return spy

    for name in ("tiled_pairs", "_match_with_smaller_items"):
        monkeypatch.setattr(overlap, name, make_spy(getattr(overlap, name)))
    start = col("item") * visits
    exclusive_groups = sequence(
        start, start + when(col("item") == 0, 5).otherwise(visits) - 1
    )
    groups = explode(concat(exclusive_groups, sequence(lit(-crawlers), lit(-1))))
    members = spark.range(50_000).toDF("item").withColumn("group", groups)
    actual_df = overlap.find_overlapping_pairs(
        members, overlap.jaccard_at_least(Fraction(1, 5), 10)
    )
    assert actual_df.count() == 49_999 and sum(candidate_counts) <= crawlers * 49_999


def test_connected_components_handles_chain_star_and_pair(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *[(999, leaf) for leaf in range(500, 540)],
        (-1, -2),
        (-2, -1),
    ]
    actual = graph.connected_components(table(spark, "a b", edges)).collect()
    groups = brute_force.components(edges)
    assert_same_rows(
        actual, [(node, min(group), len(group)) for node, group in groups.items()]
    )


def test_page_rank_converges_on_cycles_chains_dangling_and_isolated_nodes(spark):
    edges = Counter(
        {(0, 1): 1, (1, 0): 1, (2, 0): 5, (2, 3): 1, (4, 5): 1, (5, 6): 1, (6, 2): 2}
    )
    edges.update(pairwise(range(8, 80)))
    actual_df = walks.page_rank(
        table(spark, "node", [(node,) for node in range(80)]),
        table(
            spark,
            "source target weight",
            [(*edge, weight) for edge, weight in edges.items()],
        ),
    )
    assert_same_rows(
        actual_df.collect(), brute_force.page_rank(range(80), edges).items(), 1e-3
    )


def test_absorption_converges_on_cycle_with_low_exit_probability(spark):
    exits = table(spark, "node success failure", [(0, 1, 0), (1, 0, 1)])
    edges = table(spark, "source target weight", [(0, 1, 999), (1, 0, 999)])
    expected = [(0, 1_000 / 1_999), (1, 999 / 1_999)]
    assert_same_rows(
        walks.compute_absorption_probabilities(exits, edges).collect(), expected, 1e-6
    )


@pytest.mark.parametrize("max_paths", [100, 30])
def test_absorption_probabilities_are_independent_of_max_paths(spark, max_paths):
    exits = [(0, 0, 3), (1, 1, 2), (2, 0, 0), (3, 0, 1), (4, 0, 0)]
    edges = [
        (0, 1, 2),
        (1, 0, 1),
        (1, 1, 500),
        (2, 0, 1),
        (2, 3, 1),
        (3, 4, 9),
        (4, 3, 1),
    ]
    transitions = Counter(
        {(source, target): weight for source, target, weight in edges}
    )
    for node, success, failure in exits:
        transitions.update({(node, "success"): success, (node, "failure"): failure})
    actual_df = walks.compute_absorption_probabilities(
        table(spark, "node success failure", exits),
        table(spark, "source target weight", edges),
        tolerance=5e-4,
        max_paths=max_paths,
    )
    assert_same_rows(
        actual_df.collect(),
        brute_force.absorption_probabilities(transitions).items(),
        1e-3,
    )
