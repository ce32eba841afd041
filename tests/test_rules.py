"""Test the business rules of the core analyses on small, manually verifiable inputs."""

from shoptrail.parameters import DateRange
from shoptrail.plans import ad_abuse, ad_traffic, categories, flows, funnels, pages
from shoptrail.sources.actions import filter_by_date_range
from tests.comparing import assert_same_rows
from tests.tables import (
    START_MS,
    make_action,
    make_actions_df,
    make_clicks_df,
    make_df,
    line,
)


def test_category_counts_use_one_metric_per_row_and_count_each_list_item(spark):
    rows = [
        make_action(click_category_id=1, order_category_ids="2", pay_category_ids="3"),
        make_action(
            click_category_id=-1, order_category_ids="2,2,, 2,", pay_category_ids="3"
        ),
        make_action(order_category_ids="\t", pay_category_ids="3"),
        make_action(order_category_ids=",,", pay_category_ids="3"),
    ]
    counts = categories.count_category_events(make_actions_df(spark, rows)).collect()
    assert_same_rows(
        counts, [("1", 1, 0, 0), ("2", 0, 2, 0), (" 2", 0, 1, 0), ("3", 0, 0, 1)]
    )


def test_categories_rank_by_clicks_orders_payments_then_string_id(spark):
    rows = [make_action(click_category_id=category) for category in (5, 5, 7, 8, 9, 10)]
    rows += [make_action(order_category_ids="8"), make_action(pay_category_ids="7,7")]
    ranked = categories.rank_hot_categories(
        make_actions_df(spark, rows), size=4
    ).collect()
    assert {row.rank: row.category_id for row in ranked} == {
        1: "5",
        2: "8",
        3: "7",
        4: "10",
    }


def test_top_sessions_come_from_hot_categories_only(spark):
    clicks = [("a_1", 1), ("b", 1), ("b", 1), ("c", 1), (None, 1), ("a_1", 2)]
    rows = [
        make_action(session=session, click_category_id=category)
        for session, category in clicks
    ]
    top_df = categories.rank_top_sessions(
        make_actions_df(spark, rows), categories=1, sessions=2
    )
    assert_same_rows(top_df.collect(), [("1", 1, "b", 2), ("1", 2, "a_1", 1)])


def test_date_bounds_are_inclusive_and_optional(spark):
    dates = ["2024-03-01", "2024-03-02", "2024-03-03", None]
    actions = make_actions_df(spark, [{"date": date} for date in dates])
    assert (
        filter_by_date_range(actions, DateRange("2024-03-02", "2024-03-03")).count()
        == 2
    )
    assert filter_by_date_range(actions, DateRange(" ", "2024-03-01")).count() == 1
    assert filter_by_date_range(actions, DateRange("", None)).count() == 4


def test_conversion_divides_direct_hops_by_all_views(spark):
    rows = [
        make_action(second, page, "direct") for second, page in enumerate([1, 2, 2, 1])
    ]
    rows += [
        make_action(second, page, "detour") for second, page in enumerate([1, 9, 2])
    ]
    rows += [make_action(page=1, session=None), make_action(2, 2, "detour")]
    rates = flows.compute_hop_conversion(
        make_actions_df(spark, rows), [1, 2, 2, 3]
    ).collect()
    assert_same_rows(rates, [("1-2", 1, 2, 1, 4, 0.25), ("2-2", 2, 2, 2, 4, 0.5)])
    assert flows.compute_hop_conversion(make_actions_df(spark, rows), [1]).isEmpty()


def test_average_dwell_spans_midnight_and_rounds_down(spark):
    rows = [
        make_action(second, page) for second, page in [(-1, 1), (0, 1), (1, 1), (3, 2)]
    ]
    assert pages.compute_average_dwell(make_actions_df(spark, rows)).collect() == [
        (1, 3, 1333)
    ]


def test_strict_funnel_matches_sequences_within_and_across_hours(spark):
    noise = [2, 3] * 20
    within_hour = [
        make_action(second, page, "a")
        for second, page in enumerate([*noise, 1, 2, 1, 3, *noise])
    ]
    page_sequence = enumerate(
        [*noise, 1, 2, 2, 1, 9, *noise], start=3_600 - len(noise) - 2
    )
    across_hours = [make_action(second, page, "b") for second, page in page_sequence]
    funnel = funnels.compute_strict_funnel(
        make_actions_df(spark, within_hour + across_hours), [1, 2, 1, 3]
    ).collect()
    assert funnel == [(1, 1, 2, None), (2, 2, 2, 1.0), (3, 1, 2, 1.0), (4, 3, 1, 0.5)]


def test_click_limit_applies_per_ad_and_day(spark):
    lines = [line(user=f"u{count}") for count in (99, 100, 101) for _ in range(count)]
    lines += [line(user="two_ads", ad=ad) for ad in "12" for _ in range(60)]
    lines += [line(ms, "two_days") for ms in (-1, 0) for _ in range(60)]
    clicks = make_clicks_df(spark, lines)
    offenders_df = ad_abuse.find_offenders(ad_traffic.compute_user_totals(clicks))
    assert_same_rows(offenders_df.collect(), [("u100",), ("u101",)])
    assert (
        ad_abuse.drop_blocked(
            clicks, make_df(spark, "ad_blacklist", [("u99",)])
        ).count()
        == 441
    )


def test_top_ads_document_is_ordered_by_rank(spark):
    counts = {"1": 7, "9": 2, "5": 9, "10": 2}
    clicks = make_clicks_df(
        spark, [line(ad=ad) for ad in counts for _ in range(counts[ad])]
    )
    ranked = ad_traffic.rank_top_ads(
        ad_traffic.count_daily_clicks(clicks, "area", "adid")
    )
    assert ad_traffic.build_top_ads_documents(ranked).collect() == [
        ("2024-03-10", "North", "top3_ads_per_day:2024-03-10", '{"5":9,"1":7,"10":2}')
    ]


def test_click_trend_buckets_by_event_time_within_arrival_windows(spark):
    trend = ad_traffic.compute_click_trend(
        make_clicks_df(spark, [line(-1), line(0), line(9_999)])
    )
    buckets = [("2024-03-09 23:59:50", 1), ("2024-03-10 00:00:00", 2)]
    expected = [
        (START_MS - offset, *bucket)
        for offset in (0, 20_000, 40_000)
        for bucket in buckets
    ]
    assert_same_rows(trend.collect(), expected)
