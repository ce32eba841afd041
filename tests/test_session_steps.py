"""Test that numbered session steps are only repartitioned when an hour is skewed."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shoptrail import reports
from shoptrail.plans import views
from tests.comparing import assert_matches_definition
from tests.measuring import work_done
from tests.tables import make_action, make_actions_df, write_tables

# Synthetic malformed rows.
INVALID_VIEWS = [
    make_action(session=None),
    make_action(page=None),
    make_action(action_time="2024-02-30 00:00:00"),
    {},
]


def test_views_are_read_once_and_shuffled_twice(spark, tmp_path):
    rows = [make_action(second) for second in range(1_000)]
    source = write_tables(tmp_path, user_visit_action=rows)
    with work_done(spark) as metrics:
        assert len(reports.session_page_steps(spark, source).collect()) == len(rows)
    assert (
        metrics["rows_read"] == len(rows) and metrics["rows_shuffled"] // len(rows) == 2
    )


@pytest.mark.parametrize("copies", [3, 60_000])
def test_steps_match_reference_with_and_without_skew(spark, tmp_path, copies):
    rows = [
        make_action(0),
        make_action(0),
        make_action(3_600, 2),
        make_action(3_601, 4),
        make_action(90_000, 5),
    ]
    rows += [make_action(3_601, 3)] * copies + [make_action(session="")] + INVALID_VIEWS
    source = write_tables(tmp_path, user_visit_action=rows)
    steps = reports.session_page_steps(spark, source)
    assert_matches_definition(steps, "session_page_steps", source)


def test_steps_of_heavily_duplicated_view_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(600_000).crossJoin(
        make_actions_df(spark, [make_action()])
    )
    counts_df = (
        views.build_session_steps(duplicates_df)
        .groupBy(spark_partition_id())
        .agg(F.count("step_no"))
    )
    partition_counts = [count for _, count in counts_df.collect()]
    assert sum(partition_counts) == 600_000 and max(partition_counts) < 200_000
