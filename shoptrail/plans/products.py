"""Click, order and payment metrics by product and area.

Actions are aggregated before being joined to the product catalogue. The catalogue can grow large,
so it is never given a broadcast hint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.actions import has_id
from shoptrail.functions.aggregates import weighted_argmax
from shoptrail.functions.text import UNKNOWN, list_ids, normalised
from shoptrail.functions.times import MINUTE_S, period_index
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sequences import with_window_measures, lead_value
from shoptrail.operators.walks import page_rank
from shoptrail.sources.actions import parse_action_times
from shoptrail.workspace import materialise

# Level names for the cube over area and seller, indexed by grouping id.
_GROUPING_LEVELS = ["area_seller", "area", "seller", "all"]
_CLICK_BUCKET_S = 20 * MINUTE_S


def compute_product_metrics(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Count clicks, orders and payments for every product in the catalogue or the actions."""
    ids_by_metric = {
        "click_count": when(has_id("click_product_id"), array("click_product_id")),
        "order_count": list_ids("order_product_ids"),
        "pay_count": list_ids("pay_product_ids"),
    }
    counts = (
        actions.select(posexplode(array(*ids_by_metric.values())).alias("kind", "ids"))
        .select("kind", explode("ids").alias("product_id"))
        .groupBy("product_id")
        .agg(
            *[
                count_if(col("kind") == pos).alias(name)
                for pos, name in enumerate(ids_by_metric)
            ]
        )
    )
    catalogue = products.select(
        "product_id", lit(True).alias("in_catalogue"), "product_name"
    )
    return (
        catalogue.join(counts, "product_id", "full")
        .fillna({"in_catalogue": False, **dict.fromkeys(ids_by_metric, 0)})
        .withColumn("pay_rate", try_divide("pay_count", "order_count"))
    )


def rank_top_products_per_area(
    actions: DataFrame, cities: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank the most clicked products in each area, with each product's top city by clicks."""
    top_city = weighted_argmax(struct("city_id", "city_name"), "clicks")
    counts = (
        actions.filter(has_id("click_product_id"))
        .groupBy("city_id", col("click_product_id").alias("product_id"))
        .agg(count("*").alias("clicks"))
        .join(cities, "city_id")
        .groupBy("area", "product_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            top_city["city_name"].alias("top_city"),
            (F.max("clicks") / F.sum("clicks")).alias("top_city_share"),
        )
    )
    return (
        top_per_group(counts, ["area"], [desc("click_count"), "product_id"], top_n)
        .join(products, "product_id", "left")
        .select(
            "area",
            "rank",
            "product_id",
            "product_name",
            "click_count",
            "top_city",
            "top_city_share",
        )
    )


def aggregate_payments_by_area_and_seller(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Count paid products and distinct buyers by area and seller type, with subtotals and total."""
    sellers = products.select("product_id", normalised("extend_info").alias("seller"))
    payments = (
        actions.filter(col("pay_product_ids").isNotNull())
        .select(
            "city_id",
            "user_id",
            explode(list_ids("pay_product_ids")).alias("product_id"),
        )
        .groupBy("city_id", "user_id", "product_id")
        .agg(count("*").alias("paid"))
        .join(cities, "city_id", "left")
        .join(sellers, "product_id", "left")
        .fillna(UNKNOWN, ["area", "seller"])
    )
    level = lit(_GROUPING_LEVELS)[grouping_id().cast("int")]
    return (
        payments.cube("area", "seller")
        .agg(
            level.alias("level"),
            F.sum("paid").alias("paid_products"),
            count_distinct("user_id").alias("buyers"),
        )
        .select("level", "area", "seller", "paid_products", "buyers")
    )


def compute_repeat_purchases(actions: DataFrame) -> DataFrame:
    """Compute repeat buyer counts and the average days between purchases for each product.

    A repeat buyer is a user who paid for the product on more than one day.
    """
    interval_count = F.sum(col("days") - 1)
    return (
        parse_action_times(actions, "user_id", "pay_product_ids")
        .select(
            "user_id", "day", explode(list_ids("pay_product_ids")).alias("product_id")
        )
        .groupBy("product_id", "user_id")
        .agg(
            count_distinct("day").alias("days"),
            (F.max("day") - F.min("day")).alias("span"),
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("buyers"),
            count_if(col("days") > 1).alias("repeat_buyers"),
            try_divide(F.sum("span"), interval_count).alias("avg_days_between"),
        )
    )


def compute_product_pagerank(actions: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the graph of consecutive product clicks in a session."""
    clicks = (
        parse_action_times(actions.filter(has_id("click_product_id")), "session_id")
        .select("session_id", "second", col("click_product_id").alias("source"))
        .distinct()
    )
    time_bucket = period_index("second", _CLICK_BUCKET_S)
    transitions = materialise(
        with_window_measures(
            clicks,
            ["session_id"],
            ["second", "source"],
            time_bucket,
            target=lead_value("source"),
        )
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    edges = transitions.filter(col("source") != col("target"))
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        page_rank(transitions.select(col("source").alias("node")).distinct(), edges)
        .join(in_weights, "node", "left")
        .fillna({"in_weight": 0})
        .withColumnRenamed("node", "product_id")
    )
