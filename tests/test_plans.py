"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from shoptrail import reports
from shoptrail.operators.sequences import lead_value
from shoptrail.parameters import DateRange, JobParameters
from shoptrail.plans import categories, views
from shoptrail.sources.actions import read_actions

LAZY_REPORTS = [
    reports.ad_area_hopping_users,
    reports.ad_order_attribution,
    reports.action_quality_report,
    reports.blacklist_threshold_sweep,
    reports.daily_active_users,
    reports.hot_categories_by_condition,
    reports.page_flow_conversion,
    reports.page_flow_strict_funnel,
    reports.search_keyword_click_through,
    reports.session_page_steps,
    reports.session_purchase_funnel,
]


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("report", LAZY_REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_python_udfs_and_non_equi_joins(spark, shops, capsys, report):
    plan = get_query_plan(report(spark, shops["sample"]), capsys)
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, shops, capsys):
    parameters = JobParameters(DateRange("2024-03-01", "2024-03-02"))
    plan = get_query_plan(
        reports.page_average_dwell(spark, shops["sample"], parameters), capsys
    )
    assert (
        "GreaterThanOrEqual(date,2024-03-01), LessThanOrEqual(date,2024-03-02)" in plan
    )
    assert (
        "struct<date:string,session_id:string,page_id:bigint,action_time:string>"
        in plan
    )


def test_top_n_limits_apply_before_shuffle(spark, shops, capsys):
    plan = get_query_plan(
        categories.rank_top_sessions(read_actions(spark, shops["sample"])), capsys
    )
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin LeftSemi" in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_sliced_window_scans_and_shuffles_input_once(spark, shops, capsys):
    dwell_df = reports.page_average_dwell(spark, shops["sample"])
    dwell_df.collect()
    final_plan = get_query_plan(dwell_df, capsys).partition("Initial Plan")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan


def test_skewed_session_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    crawler_views_df = session.range(200_000).select(
        lit("crawler").alias("session_id"),
        (col("id") * 5).alias("second"),
        (col("id") % 7).alias("page_id"),
    )
    hops_df = views.scan_sessions(crawler_views_df, next_page=lead_value("page_id"))
    counts_df = hops_df.groupBy(spark_partition_id()).agg(F.count("next_page"))
    partition_counts = [count for _, count in counts_df.collect()]
    assert sum(partition_counts) == 199_999 and max(partition_counts) < 40_000
