"""Test that models beat simple baselines on held-out data without target leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from shoptrail import reports
from shoptrail.models import (
    anomalies,
    fitting,
    forecasting,
    fraud,
    kmeans,
    segments,
    shoppers,
)
from shoptrail.reports import FORECAST_CUTOFF, SHOP_CUTOFF
from shoptrail.sources.actions import read_actions
from shoptrail.sources.clicks import read_clicks
from shoptrail.sources.tables import read_table
from tests.brute_force import group_by_key, select
from tests.comparing import assert_same_rows
from tests.tables import make_action, make_actions_df, make_clicks_df, line

CUTOFF = f"TIMESTAMP '{SHOP_CUTOFF}'"

# Map each model to its non-predicted output columns and the SQL query for their expected values.
REFERENCE_QUERIES = {
    "session_order_propensity": (
        "session_id ordered",
        f"""
        SELECT session_id, coalesce(max(sec) FILTER (kind = 'order') >= min(sec) + 120, false)
        FROM actions WHERE session_id IS NOT NULL GROUP BY session_id HAVING min(ts) >= {CUTOFF}
        """,
    ),
    "user_return_prediction": (
        "user_id days_absent returned",
        f"""
        SELECT user_id, date_diff('day', max(ts::DATE) FILTER (ts < {CUTOFF}), {CUTOFF}),
            bool_or(ts >= {CUTOFF} AND ts < {CUTOFF} + INTERVAL 7 DAYS)
        FROM actions WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(ts) < {CUTOFF}
        """,
    ),
    "next_page_prediction": (
        "session_id step_no page_id next_page",
        f"""
        SELECT session_id, step_no, page_id, next_page FROM page_views
        WHERE ts >= {CUTOFF} AND next_page IS NOT NULL
        """,
    ),
    "product_recommendations": (
        "user_id rank",
        f"""
        WITH seen AS (
            SELECT DISTINCT user_id, click_product_id FROM actions
            WHERE user_id IS NOT NULL AND click_product_id <> -1 AND ts < {CUTOFF}
        )
        SELECT user_id, unnest(generate_series(
            1, least(10, (SELECT count(DISTINCT click_product_id) FROM seen) - count(*))))
        FROM seen GROUP BY user_id
        """,
    ),
    "user_interest_segments": (
        "user_id click_count",
        """
        SELECT user_id, count(*) FROM actions WHERE kind = 'click' AND user_id IS NOT NULL
        GROUP BY user_id HAVING count(*) >= 20
        """,
    ),
    "search_keyword_topics": (
        "keyword",
        """
        SELECT DISTINCT asked.keyword
        FROM actions AS asked JOIN actions AS answer USING (session_id)
        WHERE asked.keyword IS NOT NULL AND answer.kind = 'click'
            AND answer.sec - asked.sec BETWEEN 1 AND 120
        """,
    ),
    "session_anomaly_scores": (
        "session_id views",
        "SELECT session_id, count(*) FROM page_views GROUP BY session_id",
    ),
    "ad_fraud_scores": (
        "userid click_count held_out",
        "SELECT userid, count(*), right(userid, 1) IN ('0', '1', '2') FROM clicks GROUP BY userid",
    ),
    "area_hourly_click_forecast": (
        "area hour_start_ms actual_clicks",
        f"""
        WITH hourly AS (
            SELECT area, ms - ms % 3600000 AS hour_ms, count(*) AS clicked,
                epoch_ms(TIMESTAMP '{FORECAST_CUTOFF}') AS cutoff_ms
            FROM clicks GROUP BY ALL
        )
        SELECT area, hour_ms, coalesce(clicked, 0) FROM (
            SELECT area, cutoff_ms + 3600000 * unnest(range(48)) AS hour_ms FROM hourly
            WHERE cutoff_ms - hour_ms BETWEEN 1 AND 7 * 86400000
            GROUP BY area, cutoff_ms HAVING sum(clicked) >= 50
        ) LEFT JOIN hourly USING (area, hour_ms)
        """,
    ),
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def results(spark, shops, side_by_side):
    def run_report(name, shop):
        return getattr(reports, name)(spark, shops[shop]).toArrow().to_pandas()

    futures = side_by_side("test_the_right_rows_get_a_prediction", run_report)
    return lambda *case: (
        futures[case].result() if case in futures else run_report(*case)
    )


@pytest.mark.parametrize(
    ("name", "shop"),
    [(name, shop) for shop in ("odd", "sample", "empty") for name in REFERENCE_QUERIES],
)
def test_the_right_rows_get_a_prediction(results, shops, name, shop):
    columns, query = REFERENCE_QUERIES[name]
    result = results(name, shop)
    actual = result[columns.split()].itertuples(index=False)
    assert_same_rows(actual, select(shops[shop], query))
    assert not result.isna().any(axis=None)
    for column in {"probability", "fraud_score"} & set(result.columns):
        assert result[column].between(0, 1).all()


def test_order_propensity_meets_holdout_auc_threshold(results):
    sessions = results("session_order_propensity", "sample")
    assert area_under_curve(sessions.ordered, sessions.probability) >= 0.6


def test_return_prediction_meets_holdout_auc_threshold(results):
    users = results("user_return_prediction", "sample")
    assert area_under_curve(users.returned, users.probability) >= 0.75


def test_fraud_scores_meet_holdout_auc_threshold(results, shops):
    labels = pd.read_parquet(f"{shops['sample']}/ad_fraud_labels.parquet").dropna()
    users = results("ad_fraud_scores", "sample").query("held_out").merge(labels)
    assert area_under_curve(users.is_fraud == 1, users.fraud_score) >= 0.9


def test_next_page_prediction_beats_first_order_markov_baseline(results, shops):
    query = f"SELECT page_id, mode(next_page) FROM page_views WHERE ts < {CUTOFF} GROUP BY page_id"
    views = results("next_page_prediction", "sample")
    baseline = views.page_id.map(dict(select(shops["sample"], query)))
    assert (views.predicted_page == views.next_page).sum() > (
        baseline == views.next_page
    ).sum()


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    results, shops
):
    query_prefix = """
        SELECT DISTINCT user_id, click_product_id FROM actions
        WHERE user_id IS NOT NULL AND click_product_id <> -1 AND ts
    """
    train = group_by_key(select(shops["sample"], f"{query_prefix} < {CUTOFF}"))
    holdout = group_by_key(select(shops["sample"], f"{query_prefix} >= {CUTOFF}"))
    popularity = Counter(product for products in train.values() for product in products)
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    hits = baseline_hits = 0
    for user, rows in results("product_recommendations", "sample").groupby("user_id"):
        assert rows.product_id.is_unique and not set(rows.product_id) & set(train[user])
        assert rows.sort_values("rank").score.is_monotonic_decreasing
        baseline = [
            product for product in ranked_products if product not in train[user]
        ][:10]
        hits += not set(holdout[user]).isdisjoint(rows.product_id)
        baseline_hits += not set(holdout[user]).isdisjoint(baseline)
    assert hits >= 1.1 * baseline_hits


def test_segments_are_compact_and_assign_users_to_nearest_centroid(results, shops):
    users = results("user_interest_segments", "sample")
    query = "SELECT user_id, click_category_id FROM actions WHERE kind = 'click'"
    clicks = pd.DataFrame(select(shops["sample"], query), columns=["user", "category"])
    shares = pd.crosstab(clicks.user, clicks.category, normalize="index")
    profiles = shares.loc[users.user_id].to_numpy()
    centroids = np.array(
        [profiles[users.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    inertia = distances[range(len(users)), users.segment].sum()
    assert inertia <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_forecast_beats_seasonal_naive_baseline(results, shops):
    last_day_filter = f"click_date::DATE = DATE '{FORECAST_CUTOFF}' - 1"
    query = f"SELECT area, ms // 3600000 % 24 FROM clicks WHERE {last_day_filter}"
    click_counts = Counter(select(shops["sample"], query))
    hourly = results("area_hourly_click_forecast", "sample")
    baseline = [
        click_counts[key]
        for key in zip(hourly.area, hourly.hour_start_ms // 3_600_000 % 24)
    ]
    error = (hourly.actual_clicks - hourly.forecast_clicks).abs().sum()
    assert error <= (hourly.actual_clicks - baseline).abs().sum()


def test_keywords_leading_to_same_products_share_topic(spark):
    keyword_categories = {"boot": 1, "Shoe ": 1, "sandal": 1, "pan": 2, "pot": 2}
    rows = []
    for keyword, category in keyword_categories.items():
        for visit in range(len(keyword)):
            session = f"{keyword}{visit}"
            product = category * 10 + visit % 2
            rows.append(make_action(0, session=session, search_keyword=keyword))
            rows.append(
                make_action(
                    5, 2, session, click_category_id=category, click_product_id=product
                )
            )
    topics = segments.keyword_topics(make_actions_df(spark, rows), topics=2).collect()
    by_label = group_by_key(sorted((row.label, row.keyword) for row in topics))
    assert by_label == {"sandal": ["boot", "sandal", "shoe"], "pan": ["pan", "pot"]}


def test_clustering_separates_profiles_by_rare_features(spark):
    common_df = spark.range(300).selectExpr(
        "-1 AS key", "id AS feature", "50 AS weight"
    )
    rare_df = spark.range(80).selectExpr(
        "id AS key", "1000 + id div 2 AS feature", "1 AS weight"
    )
    clusters = fitting.cluster_profiles(
        common_df.union(rare_df), "key", clusters=41
    ).collect()
    members = group_by_key(sorted((row.cluster, row.key) for row in clusters))
    assert sorted(members.values()) == [
        [-1],
        *[[key, key + 1] for key in range(0, 80, 2)],
    ]


def test_high_dimensional_clustering_uses_all_features_without_dense_centroids(
    spark, monkeypatch
):
    monkeypatch.setattr(
        fitting, "KMeans", lambda **_: pytest.fail("the centres would be dense")
    )
    common_df = spark.range(20_000).selectExpr(
        "-1 AS key", "id AS feature", "50 AS weight"
    )
    rare_df = spark.range(80).selectExpr(
        "id AS key", "-1 - id div 2 AS feature", "1 + id AS weight"
    )
    clusters = fitting.cluster_profiles(
        common_df.union(rare_df), "key", clusters=45
    ).collect()
    members = group_by_key(sorted((row.cluster, row.key) for row in clusters))
    assert sorted(members.values()) == [
        [-1],
        *[[key, key + 1] for key in range(0, 80, 2)],
    ]
    assert list(members) == list(range(41))


def test_sparse_kmeans_assigns_profiles_to_nearest_centroid(spark):
    rng = np.random.default_rng(0)
    counts = rng.poisson(np.repeat(np.eye(3), 4, axis=1)[np.arange(60) % 3] * 0.7 + 0.1)
    counts = counts[counts.any(axis=1)]
    rows = [
        (*map(int, index), int(count))
        for index, count in np.ndenumerate(counts)
        if count
    ]
    weights_df = spark.createDataFrame(rows, "key long, dimension int, weight long")
    actual = sorted(kmeans.sparse_kmeans(weights_df, 3, 0, 2, 60, 1e-3).collect())
    assert [(row.key, row.total) for row in actual] == list(
        enumerate(counts.sum(axis=1))
    )
    profiles = counts / counts.sum(axis=1)[:, None]
    labels = np.array([row.cluster for row in actual])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()


def test_forecast_uses_full_history_and_is_robust_to_single_spike(spark):
    daily_counts = [900, *[30] * 6, *[60] * 8]
    lines = [
        line(-86_400_000 * lag)
        for lag, n in enumerate(daily_counts, 1)
        for _ in range(n)
    ]
    hourly = forecasting.hourly_click_forecast(
        make_clicks_df(spark, lines), "2024-03-10"
    )
    assert [row.forecast_clicks for row in sorted(hourly.collect())] == [
        60,
        *[0] * 23,
    ] * 2


def test_crawler_and_stuck_client_have_highest_anomaly_scores(spark, shops):
    stuck_actions = [
        make_action(second, 7, "stuck", pay_category_ids="1") for second in range(200)
    ]
    actions = read_actions(spark, shops["sample"]).unionByName(
        make_actions_df(spark, stuck_actions)
    )
    scores = (
        anomalies.session_anomalies(actions)
        .toArrow()
        .to_pandas()
        .set_index("session_id")
    )
    assert set(scores.anomaly_score.nlargest(2).index) == {
        "stuck",
        scores.views.idxmax(),
    }
    assert scores.anomaly_score.median() < 1.5


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, shops, results):
    flipped = when(col("userid").rlike("[012]$"), 1 - col("is_fraud"))
    labels = read_table(spark, shops["sample"], "ad_fraud_labels")
    labels = labels.withColumn("is_fraud", flipped.otherwise(col("is_fraud")))
    scores = fraud.fraud_scores(read_clicks(spark, shops["sample"]), labels).collect()
    assert_same_rows(
        scores, results("ad_fraud_scores", "sample").itertuples(index=False), 0
    )


def test_future_actions_do_not_leak_into_return_probability(spark, shops, results):
    history_df = read_actions(spark, shops["sample"]).where(
        col("action_time") < SHOP_CUTOFF
    )
    users_df = read_table(spark, shops["sample"], "user_info")
    actual = (
        shoppers.return_propensity(history_df, users_df, SHOP_CUTOFF)
        .drop("returned")
        .collect()
    )
    full_result = results("user_return_prediction", "sample").drop(columns="returned")
    assert_same_rows(actual, full_result.itertuples(index=False), 0)


def test_future_actions_do_not_leak_into_order_probability(spark, shops, results):
    history_df = read_actions(spark, shops["sample"]).where(
        col("action_time") < "2024-03-13 20:02"
    )
    actual = (
        shoppers.order_propensity(history_df, SHOP_CUTOFF).drop("ordered").collect()
    )
    query = "SELECT session_id FROM actions GROUP BY ALL HAVING min(ts) <= '2024-03-13 20:00:00'"
    session_ids = {session for (session,) in select(shops["sample"], query)}
    full_result = results("session_order_propensity", "sample").drop(columns="ordered")
    expected = full_result[full_result.session_id.isin(session_ids)].itertuples(
        index=False
    )
    assert_same_rows(
        [row for row in actual if row.session_id in session_ids], expected, 0
    )


def test_future_clicks_do_not_leak_into_forecast(spark, shops, results):
    full_result = results("area_hourly_click_forecast", "sample").drop(
        columns="actual_clicks"
    )
    history_df = read_clicks(spark, shops["sample"]).where(
        col("ms") < int(full_result.hour_start_ms.min())
    )
    actual = forecasting.hourly_click_forecast(history_df, FORECAST_CUTOFF).drop(
        "actual_clicks"
    )
    assert_same_rows(actual.collect(), full_result.itertuples(index=False), 0)
