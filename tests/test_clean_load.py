"""Tests that the clean load limits source scans and handles invalid and heavily duplicated rows."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, when, xxhash64

from shoptrail.jobs import loads
from shoptrail.operators.copies import estimate_duplicate_stats, count_duplicates
from shoptrail.plans import quality
from shoptrail.workspace import materialise_observed
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.measuring import work_done
from tests.tables import make_action, make_actions_df, write_tables

VALID_ACTIONS = [
    make_action(),
    make_action(),
    make_action(date=None, click_product_id=-1),
    make_action(86_400, session=""),
]
# Synthetic rows that fail validation.
INVALID_ACTIONS = [
    make_action(session=None),
    make_action(page=None),
    make_action(action_time="2024-02-30 00:00:00"),
    {},
]


def test_scans_source_twice_on_initial_load_and_three_times_on_reload(spark, tmp_path):
    rows = [make_action(offset_s) for offset_s in range(1_000)] + INVALID_ACTIONS
    source_dir = write_tables(tmp_path / "source", user_visit_action=rows)
    for expected_scans in (2, 3):
        with work_done(spark) as metrics:
            loads.action_clean_load(spark, source_dir, str(tmp_path / "out"))
        assert metrics["rows_read"] // len(rows) == expected_scans


@pytest.mark.parametrize("usable", [VALID_ACTIONS, []], ids=["usable", "no usable"])
@pytest.mark.parametrize(
    "unusable", [INVALID_ACTIONS * 2, []], ids=["unusable", "no unusable"]
)
def test_routes_every_row_to_clean_or_quarantine_table(
    spark, tmp_path, usable, unusable
):
    source_dir = write_tables(tmp_path / "source", user_visit_action=usable + unusable)
    clean_df = loads.action_clean_load(spark, source_dir, str(tmp_path / "out"))
    assert_matches_definition(clean_df, "action_clean_load", source_dir)
    expected_df = make_actions_df(spark, unusable)
    quarantine_df = spark.read.schema(expected_df.schema).parquet(
        str(tmp_path / "out" / "quarantine")
    )
    assert_same_rows(
        quarantine_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


def test_duplicate_stats_are_computed_on_cleaned_valid_rows(spark):
    actions_df = make_actions_df(spark, VALID_ACTIONS[:3] + INVALID_ACTIONS * 5)
    _, observed_metrics = materialise_observed(
        quality.get_rejected_actions(actions_df, "usable"), "usable"
    )
    assert observed_metrics == {
        "census": {"total": 3, "most_copies": 3},
        "days": ["2024-03-10"],
    }


@pytest.mark.parametrize("frequent_rows", [1, 2, 10])
def test_duplicate_stats_limit_shuffle_for_heavily_duplicated_rows(
    spark, frequent_rows
):
    value = when(col("id") < 0, col("id")).otherwise(col("id") % frequent_rows)
    skewed_df = spark.range(-5_000, 2_000 * frequent_rows).select(value.alias("value"))
    (duplicate_stats,) = (
        skewed_df.select(xxhash64("value").alias("hash"))
        .agg(estimate_duplicate_stats("hash"))
        .first()
    )
    with work_done(spark) as metrics:
        duplicate_counts = count_duplicates(
            skewed_df, rows_per_task=1_000, census=duplicate_stats.asDict()
        ).collect()
    assert (
        sorted(row.copies for row in duplicate_counts)
        == [1] * 5_000 + [2_000] * frequent_rows
    )
    assert metrics["rows_shuffled"] < 7_000


def test_ml_inference_works_in_same_session_after_load(spark, tmp_path):
    session = spark.newSession()
    loads.action_clean_load(
        session, write_tables(tmp_path, user_visit_action=VALID_ACTIONS)
    )
    labels_df = session.range(2).toDF("label")
    features_df = VectorAssembler(inputCols=["label"], outputCol="features").transform(
        labels_df
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(features_df)
            .transform(features_df)
            .collect()
        )
        == 2
    )
