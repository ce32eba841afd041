"""Read-only reports that connect each analysis to its input tables.

Every function takes a SparkSession and a source (a directory of tables, or ``catalog:<database>``)
and returns a DataFrame. ``python -m shoptrail report NAME`` runs the function of that name.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    anomalies,
    forecasting,
    fraud,
    recommending,
    segments,
    shoppers,
)
from shoptrail.parameters import DEFAULT_PARAMETERS, JobParameters
from shoptrail.plans import (
    ad_abuse,
    ad_audience,
    ad_delivery,
    ad_rings,
    ad_traffic,
    affinity,
    attribution,
    categories,
    flows,
    funnels,
    pages,
    paths,
    products,
    quality,
    search,
    sessions,
    users,
    views,
)
from shoptrail.sources.actions import read_actions
from shoptrail.sources.clicks import read_clicks
from shoptrail.sources.tables import read_table

# Default train/test split dates. Models train on earlier days and are evaluated from the cutoff on.
SHOP_CUTOFF = "2024-03-11"
FORECAST_CUTOFF = "2024-03-16"


# Categories


def category_metrics(
    spark: SparkSession, source: str, parameters: JobParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Count clicks, orders and payments for every category, not just the top ten."""
    return categories.count_category_events(
        read_actions(spark, source, parameters.dates)
    )


def category_action_events(spark: SparkSession, source: str) -> DataFrame:
    """Build the base table for category reports: one event per clicked, ordered or paid category."""
    return categories.explode_category_events(
        read_actions(spark, source),
        keep=["date", "user_id", "session_id", "action_time"],
    )


def hot_categories_by_condition(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten categories for each stored parameter set."""
    return categories.rank_hot_categories_per_condition(
        read_actions(spark, source), read_table(spark, source, "job_conditions")
    )


def hot_categories_by_demographic(spark: SparkSession, source: str) -> DataFrame:
    """Return the three most clicked categories for each gender and age band."""
    return categories.rank_hot_categories_per_demographic(
        read_actions(spark, source), read_table(spark, source, "user_info")
    )


def category_weekly_rank_moves(spark: SparkSession, source: str) -> DataFrame:
    """Compute week-over-week changes in each category's clicks and rank."""
    return categories.compute_weekly_rank_changes(read_actions(spark, source))


def category_session_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute session conversion from click to order and payment for each category."""
    return categories.compute_session_conversion(read_actions(spark, source))


# Pages and paths


def page_flow_conversion(
    spark: SparkSession, source: str, parameters: JobParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Compute single-hop conversion rates between consecutive pages of the target flow."""
    return flows.compute_hop_conversion(
        read_actions(spark, source, parameters.dates), parameters.flow
    )


def page_average_dwell(
    spark: SparkSession, source: str, parameters: JobParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Compute average dwell time per page, measured up to the visitor's next action."""
    return pages.compute_average_dwell(read_actions(spark, source, parameters.dates))


def page_flow_by_condition(spark: SparkSession, source: str) -> DataFrame:
    """Compute single-hop conversion rates for each stored parameter set."""
    return flows.compute_hop_conversion_per_condition(
        read_actions(spark, source), read_table(spark, source, "job_conditions")
    )


def page_flow_strict_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the sessions that reach each checkout funnel step with no other pages in between."""
    return funnels.compute_strict_funnel(read_actions(spark, source))


def approx_page_dwell_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of dwell time per page."""
    return pages.compute_dwell_quantiles(read_actions(spark, source))


def page_transition_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of next pages for each page."""
    return pages.compute_transition_shares(read_actions(spark, source))


def page_entry_exit_bounce(spark: SparkSession, source: str) -> DataFrame:
    """Compute entry, exit and bounce metrics for each page."""
    return pages.compute_entry_exit_bounce(read_actions(spark, source))


def page_order_probability(spark: SparkSession, source: str) -> DataFrame:
    """Compute the probability that a visitor on each page goes on to order."""
    return pages.compute_order_probability(read_actions(spark, source))


def top_paths_to_first_order(spark: SparkSession, source: str) -> DataFrame:
    """Return the 50 most common three-page paths to a session's first order."""
    return paths.rank_paths_to_first_order(read_actions(spark, source))


def frequent_page_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent sequences of two or three pages across sessions."""
    return paths.mine_frequent_sequences(read_actions(spark, source))


# Sessions


def session_sample_by_hour(
    spark: SparkSession, source: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of sessions, stratified proportionally by hour."""
    return sessions.sample_by_hour(read_actions(spark, source), seed)


def session_page_steps(spark: SparkSession, source: str) -> DataFrame:
    """Return each session as numbered steps, with the previous page, next page and dwell time."""
    return views.build_session_steps(read_actions(spark, source))


def session_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each session's time span and its search, click, order and payment counts."""
    return sessions.summarise_sessions(read_actions(spark, source))


def session_length_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of sessions across duration and action count buckets."""
    return sessions.compute_length_distribution(read_actions(spark, source))


def session_purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily session funnel from search to click to order to payment."""
    return funnels.compute_purchase_funnel(read_actions(spark, source))


def order_to_pay_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact percentiles of order-to-payment latency for each area."""
    cities = read_table(spark, source, "city_info")
    return funnels.compute_payment_latency_percentiles(
        read_actions(spark, source), cities
    )


# Users


def user_visits_by_inactivity(spark: SparkSession, source: str) -> DataFrame:
    """Sessionise each user's actions into visits using a 30-minute inactivity timeout."""
    return users.visits(read_actions(spark, source))


def daily_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Count active, new and trailing seven-day active users per day."""
    return users.count_active_users(read_actions(spark, source))


def weekly_retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return users.compute_retention_cohorts(read_actions(spark, source))


def buyer_recency_frequency_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each buyer from 1 to 5 on purchase recency, frequency and volume."""
    return users.score_buyers(read_actions(spark, source))


def user_guest_activity(spark: SparkSession, source: str) -> DataFrame:
    """Attribute to each user the anonymous actions they took before signing in."""
    return users.attribute_guest_activity(read_actions(spark, source))


def linked_user_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find groups of accounts connected by shared sessions."""
    return users.find_linked_user_groups(read_actions(spark, source))


# Products and search


def product_action_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks, orders and payments per product, even if it is unlisted or has no activity."""
    return products.compute_product_metrics(
        read_actions(spark, source), read_table(spark, source, "product_info")
    )


def area_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the three most clicked products per area, each with its top city."""
    return products.rank_top_products_per_area(
        read_actions(spark, source),
        read_table(spark, source, "city_info"),
        read_table(spark, source, "product_info"),
    )


def paid_products_by_area_and_seller(spark: SparkSession, source: str) -> DataFrame:
    """Count paid products and buyers by area and seller type, with subtotals."""
    return products.aggregate_payments_by_area_and_seller(
        read_actions(spark, source),
        read_table(spark, source, "city_info"),
        read_table(spark, source, "product_info"),
    )


def product_repeat_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Compute repeat buyers and days to repurchase for each product."""
    return products.compute_repeat_purchases(read_actions(spark, source))


def product_click_importance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's PageRank in the graph of consecutive clicks."""
    return products.compute_product_pagerank(read_actions(spark, source))


def products_ordered_together(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of products that are ordered together, with confidence and lift."""
    return affinity.find_products_ordered_together(read_actions(spark, source))


def approx_similar_products(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of products that are clicked in largely the same sessions."""
    return affinity.find_similar_products(read_actions(spark, source))


def frequent_category_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of two to four categories ordered together."""
    return affinity.mine_category_itemsets(read_actions(spark, source))


def daily_top_search_keywords(spark: SparkSession, source: str) -> DataFrame:
    """Return each day's top ten search keywords by session count."""
    return search.rank_top_keywords(read_actions(spark, source))


def search_refinements(spark: SparkSession, source: str) -> DataFrame:
    """Find the follow-up queries to searches that get no click."""
    return search.find_query_refinements(read_actions(spark, source))


def search_keyword_click_through(spark: SparkSession, source: str) -> DataFrame:
    """Compute click-through rate and time to click for each search keyword."""
    return search.compute_click_through_rate(read_actions(spark, source))


# Ad traffic and audiences


def ad_hourly_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Detect hourly spikes in each ad's clicks relative to the preceding day."""
    return ad_traffic.detect_hourly_spikes(read_clicks(spark, source))


def ad_reach_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Compute reach and click frequency for each ad."""
    return ad_audience.compute_reach_and_frequency(read_clicks(spark, source))


def approx_ad_reach_by_area(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct users for each ad, per area and overall."""
    return ad_audience.estimate_reach(read_clicks(spark, source))


def ad_audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise audience overlap between ads."""
    return ad_audience.compute_audience_overlap(read_clicks(spark, source))


def ad_audience_by_profession(spark: SparkSession, source: str) -> DataFrame:
    """Show which professions are overrepresented in each ad's clicks relative to all ads."""
    return ad_audience.compute_audience_by_profession(
        read_clicks(spark, source), read_table(spark, source, "user_info")
    )


def ad_order_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each order to the user's last ad click within a 24-hour lookback window."""
    return attribution.attribute_orders(
        read_actions(spark, source), read_clicks(spark, source)
    )


def ad_shared_order_credit(spark: SparkSession, source: str) -> DataFrame:
    """Compute each ad's order credit using linear attribution with a one-day lookback window."""
    return attribution.compute_linear_attribution(
        read_actions(spark, source), read_clicks(spark, source)
    )


# Click abuse


def ad_blacklist_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the blacklist from the stored log, with the violations behind each entry."""
    blacklist = read_table(spark, source, "ad_blacklist")
    return ad_abuse.blacklist_evidence(read_clicks(spark, source), blacklist)


def ad_traffic_net_of_blacklist(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily billable ad traffic, excluding clicks from blacklisted users."""
    return ad_abuse.net_traffic(
        read_clicks(spark, source), read_table(spark, source, "ad_blacklist")
    )


def blacklist_threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compare candidate blacklist thresholds by the users they would block."""
    return ad_abuse.evaluate_click_limits(
        read_clicks(spark, source), read_table(spark, source, "ad_fraud_labels")
    )


def ad_rolling_limit_breaches(spark: SparkSession, source: str) -> DataFrame:
    """Find users who reach 100 ad clicks in any rolling 24-hour window."""
    return ad_abuse.find_rolling_limit_breaches(read_clicks(spark, source))


def ad_area_hopping_users(spark: SparkSession, source: str) -> DataFrame:
    """Find users whose ad clicks imply impossible travel between areas."""
    return ad_abuse.find_impossible_travel_users(read_clicks(spark, source))


def ad_click_rings(spark: SparkSession, source: str) -> DataFrame:
    """Detect click rings: groups of accounts with synchronised ad clicks."""
    return ad_rings.detect_click_rings(
        read_clicks(spark, source), read_table(spark, source, "ad_blacklist")
    )


def approx_heavy_ad_clickers(spark: SparkSession, source: str) -> DataFrame:
    """Find the users with the most ad clicks each day, with approximate counts."""
    return ad_abuse.find_heavy_clickers(read_clicks(spark, source))


# Data quality


def action_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the actions that fail each format, referential integrity and duplicate check."""
    return quality.build_quality_report(
        read_actions(spark, source),
        read_table(spark, source, "user_info"),
        read_table(spark, source, "product_info"),
        read_table(spark, source, "city_info"),
    )


def ad_log_delivery_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report lost and redelivered records in each partition of the ad click topic."""
    return ad_delivery.audit_delivery(read_table(spark, source, "ad_click_log"))


def ad_click_lateness_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile how late ad clicks arrive, to help choose a watermark for streaming counts."""
    return ad_delivery.compute_lateness_profile(read_clicks(spark, source))


# Models


def session_order_propensity(
    spark: SparkSession, source: str, cutoff: str = SHOP_CUTOFF
) -> DataFrame:
    """Predict order probability from a session's first two minutes and the user's history."""
    return shoppers.order_propensity(read_actions(spark, source), cutoff)


def user_return_prediction(
    spark: SparkSession, source: str, cutoff: str = SHOP_CUTOFF
) -> DataFrame:
    """Predict the probability that each known user returns in the next week."""
    user_info = read_table(spark, source, "user_info")
    return shoppers.return_propensity(read_actions(spark, source), user_info, cutoff)


def next_page_prediction(
    spark: SparkSession, source: str, cutoff: str = SHOP_CUTOFF
) -> DataFrame:
    """Predict a visitor's most likely next page, for prefetching and navigation hints."""
    return shoppers.next_pages(read_actions(spark, source), cutoff)


def product_recommendations(
    spark: SparkSession, source: str, cutoff: str = SHOP_CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per user, based on all users' click history."""
    return recommending.recommend_products(read_actions(spark, source), cutoff)


def user_interest_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster active users into six segments by their distribution of category clicks."""
    return segments.interest_segments(read_actions(spark, source))


def search_keyword_topics(spark: SparkSession, source: str) -> DataFrame:
    """Group search keywords into topics by the clicks that follow them."""
    return segments.keyword_topics(read_actions(spark, source))


def session_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute an anomaly score for each session from its action rate, page path and action mix."""
    return anomalies.session_anomalies(read_actions(spark, source))


def ad_fraud_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every user with ad clicks for fraud, using a model trained on the labelled subset."""
    labels = read_table(spark, source, "ad_fraud_labels")
    return fraud.fraud_scores(read_clicks(spark, source), labels)


def area_hourly_click_forecast(
    spark: SparkSession, source: str, cutoff: str = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast hourly ad clicks per area two days ahead, for capacity and budget planning."""
    return forecasting.hourly_click_forecast(read_clicks(spark, source), cutoff)
