"""Test reports on small inputs with manually computed expected results."""

import pytest

from shoptrail import reports
from shoptrail.plans.ad_audience import compute_audience_overlap
from tests.comparing import assert_same_rows
from tests.tables import make_action, make_clicks_df, line, log, write_tables

DAY_S = 86_400


@pytest.fixture
def run(spark, tmp_path):
    return lambda report, **tables: report(
        spark, write_tables(tmp_path, **tables)
    ).collect()


def test_blacklist_evidence_reports_first_violation_and_peak_clicks(run):
    lines = (
        [line(ad="2")] * 100 + [line(DAY_S * 1_000)] * 120 + [line(user="close")] * 99
    )
    actual = run(
        reports.ad_blacklist_evidence, ad_click_log=log(lines), ad_blacklist=[("old",)]
    )
    expected = [
        ("u", False, 2, "2024-03-10", "2", 120),
        ("old", True, 0, None, None, None),
    ]
    assert_same_rows(actual, expected)


def test_order_credit_is_split_across_clicks_in_preceding_24_hours(run):
    clicks = [
        (0, "1"),
        (0, "1"),
        (1, "1"),
        (2, "2"),
        (-1, "2"),
        (DAY_S * 1_000 + 1, "3"),
    ]
    actual = run(
        reports.ad_shared_order_credit,
        ad_click_log=log(line(ms, "7", ad) for ms, ad in clicks),
        user_visit_action=[make_action(DAY_S, user_id=7, order_category_ids="1")] * 2,
    )
    assert_same_rows(actual, [("1", 3, 3, 0.75), ("2", 2, 1, 0.25), ("3", 1, 0, 0.0)])


def test_search_refinement_requires_short_gap_and_no_intervening_click(run):
    rows = [make_action(5, session="clicked", click_category_id=1)]
    for session, gap_s in {
        "quick": 10,
        "just": 120,
        "slow": 121,
        "clicked": 10,
    }.items():
        rows.append(make_action(0, session=session, search_keyword="Boot"))
        rows.append(make_action(gap_s, session=session, search_keyword="red boot"))
    assert run(reports.search_refinements, user_visit_action=rows) == [
        ("boot", "red boot", 2, 2)
    ]


def test_repeat_purchases_exclude_same_day_purchases(run):
    payments = [(1, 0, "5,6"), (1, 2, "5"), (1, 7, "5"), (2, 0, "5"), (2, 0, "5")]
    rows = [
        make_action(
            day * DAY_S, user_id=user, pay_category_ids="1", pay_product_ids=products
        )
        for user, day, products in payments
    ]
    actual = run(reports.product_repeat_purchases, user_visit_action=rows)
    assert_same_rows(actual, [(5, 2, 1, 3.5), (6, 1, 0, None)])


def test_guest_actions_are_attributed_to_next_signed_in_user(run):
    rows = [
        make_action(0),
        make_action(1, order_category_ids="1"),
        make_action(2, user_id=7),
    ]
    rows += [
        make_action(3),
        make_action(4, user_id=8),
        make_action(5),
        make_action(0, session="never signed in"),
    ]
    actual = run(reports.user_guest_activity, user_visit_action=rows)
    assert_same_rows(actual, [(7, 1, 2, 1), (8, 1, 1, 0)])


def test_audience_overlap_counts_light_and_heavy_users(spark):
    ads = {"light": "ab", "other": "bc", "heavy": "abcd"}
    clicks = make_clicks_df(
        spark, [line(user=user, ad=ad) for user in ads for ad in ads[user] * 2]
    )
    actual = compute_audience_overlap(clicks, min_shared=2, tile=2).collect()
    assert_same_rows(actual, [("a", "b", 2, 3, 2, 2 / 3), ("b", "c", 3, 2, 2, 2 / 3)])
