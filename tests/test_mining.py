"""Test graph, pattern mining, sketch and sampling reports against brute-force references."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import array, concat, explode, format_string, lit

from shoptrail.plans import ad_abuse, ad_audience, ad_rings, paths, sessions
from shoptrail.sources.actions import read_actions
from shoptrail.sources.clicks import parse_clicks, read_clicks
from tests import brute_force
from tests.brute_force import group_by_key, select
from tests.comparing import FUNCTIONS, assert_same_rows
from tests.tables import (
    make_action,
    make_actions_df,
    make_clicks_df,
    make_df,
    line,
    log,
    write_tables,
)


def check_linked_user_groups(rows, source):
    visits = select(
        source, "SELECT session_id, user_id FROM actions WHERE user_id IS NOT NULL"
    )
    linked_users = [
        users for session, users in group_by_key(visits).items() if session is not None
    ]
    groups = brute_force.components(
        brute_force.count_pairs(linked_users), [user for _, user in visits]
    )
    assert_same_rows(
        rows, [(user, min(group), len(group)) for user, group in groups.items()]
    )


def check_ad_click_rings(rows, source):
    slots = select(
        source, "SELECT list(userid) FROM clicks GROUP BY adid, area, city, ms // 1000"
    )
    pair_counts = brute_force.count_pairs(users for (users,) in slots)
    rings = brute_force.components(
        pair for pair, count in pair_counts.items() if count >= 3
    )
    blacklist = {user for (user,) in select(source, "FROM ad_blacklist")}
    expected = [
        (user, min(ring), len(ring), len(ring & blacklist))
        for user, ring in rings.items()
    ]
    assert_same_rows(rows, expected)


def check_product_click_importance(rows, source):
    sequences = select(
        source,
        """
        SELECT list(click_product_id ORDER BY sec, click_product_id) FROM actions
        WHERE session_id IS NOT NULL AND ts IS NOT NULL AND click_product_id <> -1
        GROUP BY session_id
        """,
    )
    edges = Counter((a, b) for (seq,) in sequences for a, b in pairwise(seq) if a != b)
    scores = brute_force.page_rank(
        {product for (seq,) in sequences for product in seq}, edges
    )
    in_degree = Counter(target for _, target in edges.elements())
    assert_same_rows(
        rows, [(node, scores[node], in_degree[node]) for node in scores], 1e-3
    )


def check_page_order_probability(rows, source):
    sequences = select(
        source,
        """
        SELECT list(page_id ORDER BY step_no), list(sec ORDER BY step_no),
            min(sec) FILTER (kind = 'order')
        FROM page_views GROUP BY session_id
        """,
    )
    transitions = Counter()
    for pages, seconds, ordered_at in sequences:
        path = [
            page
            for page, ts in zip(pages, seconds)
            if ordered_at is None or ts < ordered_at
        ]
        transitions.update(
            pairwise([*path, "failure" if ordered_at is None else "success"])
        )
    out_degree = Counter(page for page, _ in transitions.elements())
    probs = brute_force.absorption_probabilities(transitions)
    assert_same_rows(
        rows, [(page, out_degree[page], probs[page]) for page in probs], 1e-6
    )


def check_frequent_category_sets(rows, source):
    orders = select(
        source, "SELECT order_category_ids FROM actions WHERE kind = 'order'"
    )
    baskets = [
        basket for (ids,) in orders if (basket := sorted(set(ids.split(",")) - {""}))
    ]
    counts = Counter(
        items for basket in baskets for items in brute_force.subsequences(basket, 4)
    )
    expected = [
        (",".join(items), len(items), count, count / len(baskets))
        for items, count in counts.items()
        if count >= 3 and 1000 * count >= 3 * len(baskets)
    ]
    assert_same_rows(rows, expected)


def check_frequent_page_sequences(rows, source):
    query = "SELECT list(page_id ORDER BY step_no) FROM page_views GROUP BY session_id"
    sequences = select(source, query)
    support = Counter(page for (seq,) in sequences for page in set(seq))
    pruned = [
        [page for page in seq if 50 * support[page] >= len(sequences)]
        for (seq,) in sequences
    ]
    counts = Counter(
        pages for seq in pruned for pages in brute_force.subsequences(seq, 3)
    )
    expected = [
        (">".join(map(str, pages)), len(pages), count, count / len(sequences))
        for pages, count in counts.items()
        if count >= 5 and 50 * count >= len(sequences)
    ]
    assert_same_rows(rows, expected)


def check_approx_ad_reach_by_area(rows, source):
    exact_query = """
        SELECT if(area IS NULL, 'all', 'area'), adid, area, count(*), count(DISTINCT userid)
        FROM clicks GROUP BY adid, ROLLUP (area)
    """
    assert_same_rows(rows, select(source, exact_query))


def check_approx_category_weekly_visitors(rows, source):
    exact_query = """
        WITH visits AS (
            SELECT click_category_id AS category, ts::DATE AS seen_on, user_id FROM actions
            WHERE kind = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL
        )
        SELECT category, today::VARCHAR, count(*) FILTER (seen_on = today),
            count(DISTINCT user_id) FILTER (seen_on = today), count(DISTINCT user_id)
        FROM (SELECT DISTINCT category, seen_on AS today FROM visits) JOIN visits USING (category)
        WHERE seen_on BETWEEN today - 6 AND today GROUP BY category, today
    """
    assert_same_rows(rows, select(source, exact_query))


def check_approx_heavy_ad_clickers(rows, source):
    exact_query = """
        SELECT click_date, userid, count(*) AS own,
            (sum(count(*)) OVER (PARTITION BY click_date))::BIGINT AS total
        FROM clicks GROUP BY click_date, userid QUALIFY own >= 0.0025 * total
    """
    allowed = set(select(source, exact_query))
    assert (
        {row for row in allowed if row[2] >= 0.005 * row[3]}
        <= set(map(tuple, rows))
        <= allowed
    )


def check_session_sample_by_hour(rows, source):
    population = select(
        source,
        """
        SELECT min(action_time)[:13], session_id, count(*) FROM actions
        WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY session_id
        """,
    )
    sizes = Counter(hour for hour, _, _ in population)
    expected = [
        (hour, i + 1, n) for hour, n in sizes.items() for i in range(math.ceil(n / 20))
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    sampled = {(row.start_hour, row.session_id, row.actions) for row in rows}
    assert len(sampled) == len(rows) and sampled <= set(population)


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in globals().items()
    if name.startswith("check_")
}


@pytest.fixture(scope="module")
def results(spark, shops, side_by_side):
    def run_report(name, shop):
        return FUNCTIONS[name](spark, shops[shop]).collect()

    return side_by_side("test_report_agrees_with_brute_force", run_report)


@pytest.mark.parametrize(
    ("name", "shop"),
    [(name, shop) for shop in ("odd", "sample", "empty") for name in CHECKS],
)
def test_report_agrees_with_brute_force(results, shops, name, shop):
    CHECKS[name](results[name, shop].result(), shops[shop])


def test_sample_depends_on_seed_but_not_row_order(spark, shops):
    actions = read_actions(spark, shops["sample"])

    def sample(df, seed):
        return set(sessions.sample_by_hour(df, seed).collect())

    assert sample(actions.repartition(5), 1) == sample(actions, 1) != sample(actions, 2)


def test_compacted_sessions_yield_same_frequent_sequences(spark, shops):
    result = paths.mine_frequent_sequences(
        read_actions(spark, shops["odd"]), longest_kept_whole=0
    )
    check_frequent_page_sequences(result.collect(), shops["odd"])


def test_session_of_infrequent_pages_only_affects_support_denominator(spark):
    rows = [make_action(page, page, f"s{n}") for n in range(3) for page in (1, 2)]
    rows += [make_action(page, page, "crawl") for page in range(100, 5_000)]
    actual = paths.mine_frequent_sequences(
        make_actions_df(spark, rows), min_sessions=3
    ).collect()
    assert actual == [("1>2", 2, 3, 0.75)]


def test_rings_are_exact_when_all_slots_are_treated_as_hot_keys(spark, tmp_path):
    rng = random.Random(5)
    lines = [
        line(slot * 1_000, f"u{n}")
        for n in range(70)
        for slot in rng.sample(range(17), 4)
    ]
    source = write_tables(tmp_path, ad_click_log=log(lines))
    blacklist = make_df(spark, "ad_blacklist", [])
    rings = ad_rings.detect_click_rings(
        read_clicks(spark, source), blacklist, crowd=1
    ).collect()
    assert len({row.ring_id for row in rings}) > 2
    check_ad_click_rings(rings, source)


def test_botnet_and_linked_user_form_one_ring_without_pairwise_join(spark):
    bots = spark.range(30_000).select(concat(lit("bot"), "id").alias("userid"))
    templates = [line(second * 1_000, "%s") for second in range(4)]
    bot_lines = explode(
        array(*[format_string(template, "userid") for template in templates])
    )
    bot_clicks = parse_clicks(bots.select(bot_lines.alias("value")))
    lines = [
        line(second * 1_000, user)
        for second in (7, 8, 9)
        for user in ("bot77", "fringe")
    ]
    non_members = {"early": (0, 1, 20), "late": (2, 3, 20)}
    lines += [
        line(second * 1_000, user)
        for user in non_members
        for second in non_members[user]
    ]
    clicks = bot_clicks.unionByName(
        make_clicks_df(spark, lines).select(bot_clicks.columns)
    )
    blacklist = make_df(spark, "ad_blacklist", [("bot5",)])
    rings = ad_rings.detect_click_rings(clicks, blacklist)
    assert rings.groupBy(*rings.columns[1:]).count().collect() == [
        ("bot0", 30_001, 1, 30_001)
    ]


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 300,000 clicks on one ad, with too many distinct users for a sketch to stay exact."""
    return spark.range(300_000).selectExpr(
        "0 AS day",
        "'1' AS adid",
        "string(id % 2) AS area",
        "if(id % 200 = 0, 'heavy', if(id % 410 = 1, 'light', string(id div 2))) AS userid",
    )


def test_reach_estimates_are_within_tolerance_and_ignore_duplicates_and_partitioning(
    crowd,
):
    def collect_estimates(clicks):
        return {
            row.area: row.approx_users
            for row in ad_audience.estimate_reach(clicks).collect()
        }

    actual = collect_estimates(crowd)
    assert actual == pytest.approx(
        {"0": 148_501, "1": 149_269, None: 150_000}, rel=0.04
    )
    assert collect_estimates(crowd.union(crowd).repartition(3)) == actual


def test_detects_heavy_clickers_at_high_cardinality(crowd):
    (actual,) = ad_abuse.find_heavy_clickers(crowd).collect()
    assert actual.userid == "heavy" and abs(actual.approx_clicks - 1_500) <= 750
