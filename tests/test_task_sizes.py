"""Test that tasks stay small with large tables, skewed users and heavily duplicated rows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shoptrail.operators import overlap
from shoptrail.operators.copies import count_duplicates
from shoptrail.plans import ad_audience, quality
from tests.comparing import assert_same_rows
from tests.tables import make_action, make_actions_df, make_clicks_df, make_df, line


@pytest.mark.parametrize("other_users", [0, 5])
def test_audience_overlap_avoids_pair_explosion_for_skewed_user(
    spark, monkeypatch, other_users
):
    original_tiled_pairs = overlap.tiled_pairs
    pair_counts = []

    def tiled_pairs_spy(*args):
        pairs = original_tiled_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    for module in (overlap, ad_audience):
        monkeypatch.setattr(module, "tiled_pairs", tiled_pairs_spy, raising=False)
    ads = [str(ad) for ad in range(1_000)]
    lines = [line(user="bot", ad=ad) for ad in [*ads, "a", "b"]]
    lines += [
        line(user=f"{ad}-{user}", ad=ad) for ad in ads for user in range(other_users)
    ]
    lines += [line(user=user, ad=ad) for user in "wxyz" for ad in "ab"]
    actual = ad_audience.compute_audience_overlap(
        make_clicks_df(spark, lines)
    ).collect()
    assert_same_rows(actual, [("a", "b", 5, 5, 5, 1.0)])
    assert sum(pair_counts) <= 5


def test_clean_actions_scales_partitions_with_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    base_df = make_actions_df(session, [make_action()])
    pages_df = session.range(600_000, numPartitions=1).toDF("page_id")
    clean_df = quality.clean_actions(
        pages_df.crossJoin(base_df.drop("page_id")).select(*base_df.columns)
    )
    counts_df = clean_df.groupBy(spark_partition_id()).agg(F.sum("copies"))
    partition_counts = [count for _, count in counts_df.collect()]
    assert sum(partition_counts) == 600_000 and max(partition_counts) < 500_000


def test_heavily_duplicated_row_is_counted_exactly_before_shuffle(spark, capsys):
    """The rows ("a", None) and (None, "a") have the same fingerprint."""
    rows = [("a", None)] * 500 + [(None, "a"), ("b", "c"), ("b", "c"), (None, None)]
    counts_df = count_duplicates(
        spark.createDataFrame(rows, "x string, y string"), rows_per_task=100
    )
    counts_df.explain()
    assert "Union" in capsys.readouterr().out
    expected = [("a", None, 500), (None, "a", 1), ("b", "c", 2), (None, None, 1)]
    assert_same_rows(counts_df.collect(), expected)


def test_quality_report_repartitions_before_counting_duplicates(spark, capsys):
    dimensions = [
        make_df(spark, table, [])
        for table in ("user_info", "product_info", "city_info")
    ]
    actions = make_actions_df(spark, [make_action(0), make_action(0), make_action(1)])
    report = quality.build_quality_report(actions, *dimensions)
    report.explain()
    plan = capsys.readouterr().out
    full_row_operators = re.findall(r"(HashAggregate|Exchange).*session_id", plan)
    assert full_row_operators[-1] == "Exchange"
    assert ("repeated_row", 1, 3) in report.collect()
