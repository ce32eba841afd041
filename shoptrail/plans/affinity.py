"""Product and category co-occurrence in baskets and sessions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    lit,
    md5,
    size,
    sort_array,
    try_divide,
    unhex,
)

from shoptrail.functions.actions import has_id, is_order
from shoptrail.functions.text import list_ids, list_items
from shoptrail.operators.overlap import (
    at_least,
    jaccard,
    jaccard_at_least,
    find_overlapping_pairs,
)
from shoptrail.operators.patterns import mine_frequent_subsequences, compute_min_support
from shoptrail.operators.ranking import scalar_aggregate
from shoptrail.workspace import materialise


def find_products_ordered_together(
    actions: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in baskets, with lift and confidence in both directions."""
    baskets = materialise(
        actions.filter(col("order_product_ids").isNotNull())
        .groupBy(
            sort_array(array_distinct(list_ids("order_product_ids"))).alias("items")
        )
        .agg(count("*").alias("weight"))
    ).filter(size("items") > 0)
    memberships = baskets.withColumn(
        "group", unhex(md5(array_join("items", ",")))
    ).select("group", "weight", explode("items").alias("item"))
    confidence_ab = col("shared") / col("groups_a")
    support_b = col("groups_b") / scalar_aggregate(baskets, F.sum("weight"))
    return find_overlapping_pairs(memberships, at_least(min_baskets)).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("baskets"),
        confidence_ab.alias("confidence_ab"),
        (col("shared") / col("groups_b")).alias("confidence_ba"),
        (confidence_ab / support_b).alias("lift"),
    )


def find_similar_products(
    actions: DataFrame,
    min_similarity: Fraction = Fraction(1, 5),
    min_sessions: int = 10,
) -> DataFrame:
    """Find all product pairs whose sets of click sessions meet a Jaccard similarity threshold.

    At such a low threshold, hash-based methods produce too many false candidates once a crawler
    has clicked every product. The overlap join is exact, and generates pairs from such sessions
    only for products that appear in enough of them to reach the threshold from those alone.
    """
    memberships = (
        actions.filter(has_id("click_product_id") & col("session_id").isNotNull())
        .select(col("session_id").alias("group"), col("click_product_id").alias("item"))
        .distinct()
    )
    return find_overlapping_pairs(
        memberships, jaccard_at_least(min_similarity, min_sessions)
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("shared_sessions"),
        jaccard().alias("jaccard"),
    )


def mine_category_itemsets(
    actions: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(3, 1000),
    max_itemset_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of two to ``max_itemset_size`` categories from orders.

    Every subset of a sorted basket is also a subsequence. Subsequence mining enforces the size
    limit, whereas FP-growth would enumerate every subset of a few large, similar baskets.
    """
    items = sort_array(array_distinct(list_items("order_category_ids")))
    baskets = materialise(actions.filter(is_order()).select(items.alias("items")))
    baskets = baskets.filter(size("items") > 0)
    basket_count = baskets.count()
    min_support_count = compute_min_support(basket_count, min_baskets, min_support)
    return mine_frequent_subsequences(
        baskets, basket_count, min_support_count, max_itemset_size
    ).select(
        array_join("pattern", ",").alias("categories"),
        size("pattern").alias("set_size"),
        col("holders").alias("baskets"),
        try_divide("holders", lit(basket_count)).alias("support"),
    )
