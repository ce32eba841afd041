"""Exact overlap join: find pairs of items whose shared groups meet a threshold.

A self-join within each group is too expensive for large groups, such as a crawler's session.
Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids it: items that share ``n`` groups must
share one outside the ``n - 1`` largest groups of either. Each item therefore defers as many of its
largest groups as it can while staying below the overlap required with an item of the same size,
and candidates are generated from the rest. Matches with smaller items require less overlap and are
found through equivalence classes of items with the same counts. Deferred groups are probed only
for candidate pairs. There are no false negatives and all counts are exact.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shoptrail.operators.sequences import with_window_measures, running_sum
from shoptrail.workspace import Store, materialise_sized, scratch_tables

# Up to this many members, self-joining a group is cheaper than probing it afterwards.
SMALL_GROUP_SIZE = 32
# Members per side of each tile used to distribute a large group's self-join.
TILE_SIZE = 512
# Groups of similar size are hashed into this many buckets to reduce skew from popular items.
_HASH_BUCKETS = 64
_PAIR_COLUMNS = ("item_a", "item_b", "groups_a", "groups_b")


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum group count per item and minimum overlap per pair.

    ``shared`` takes both items' group counts. ``shared_with_any`` takes one item's group count and
    must return a lower bound on its overlap with any qualifying item.
    """

    groups: int
    shared: Callable[[Column, Column], Column]
    shared_with_any: Callable[[Column], Column]


def at_least(shared: int) -> OverlapThreshold:
    """Build a threshold requiring at least ``shared`` groups in common."""
    return OverlapThreshold(shared, lambda _a, _b: lit(shared), lambda _: lit(shared))


def jaccard_at_least(min_similarity: Fraction, min_groups: int) -> OverlapThreshold:
    """Build a Jaccard similarity threshold for items in at least ``min_groups`` groups."""
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator

    def shared(size_a: Column, size_b: Column) -> Column:
        return ceil((size_a + size_b) * numerator / (numerator + denominator))

    def shared_with_any(size: Column) -> Column:
        return greatest(
            ceil(size * numerator / denominator), shared(size, lit(min_groups))
        )

    return OverlapThreshold(min_groups, shared, shared_with_any)


def jaccard() -> Column:
    """Return the Jaccard similarity expression for the output of ``find_overlapping_pairs``."""
    return col("shared") / (col("groups_a") + col("groups_b") - col("shared"))


def find_overlapping_pairs(
    members: DataFrame,
    threshold: OverlapThreshold,
    small_group: int = SMALL_GROUP_SIZE,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return qualifying pairs ``item_a < item_b`` with ``shared``, ``groups_a`` and ``groups_b``.

    ``members`` has one row per ``group`` and ``item``. An optional ``weight`` column gives the
    number of identical groups that a group represents.
    """
    if "weight" not in members.columns:
        members = members.withColumn("weight", lit(1))
    with scratch_tables(members.sparkSession) as store:
        members = store(members.select("group", "item", "weight"))
        group_sizes = members.groupBy("group").agg(count("*").alias("group_size"))
        large_groups = store(group_sizes.filter(col("group_size") > small_group))
        items = members.groupBy("item").agg(F.sum("weight").alias("groups"))
        members = members.join(
            store(items.filter(col("groups") >= threshold.groups)), "item"
        )
        large_group_members = store(
            _mark_deferred_groups(members.join(large_groups, "group"), threshold)
        )
        small_group_members = members.join(large_groups, "group", "left_anti")

        candidates = store(
            _generate_candidate_pairs(
                small_group_members, large_group_members, threshold, tile
            )
            .unionByName(
                _match_with_smaller_items(large_group_members, threshold, store)
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.max("shared").alias("shared"))
        )
        return materialise_sized(
            candidates.join(
                _compute_deferred_overlap(candidates, large_group_members),
                ["item_a", "item_b"],
                "left",
            )
            .withColumn("shared", col("shared") + coalesce("shared_aside", lit(0)))
            .filter(col("shared") >= _min_overlap(threshold))
            .select("item_a", "item_b", "shared", "groups_a", "groups_b")
        )


def tiled_pairs(members: DataFrame, *carried: str) -> DataFrame:
    """Return all pairs ``item_a < item_b`` per ``group``, suffixing ``carried`` columns likewise.

    Each group is hashed into ``tiles`` buckets, and each pair of buckets is a separate join key.
    """

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return members.select(
            "group",
            *[col(name).alias(f"{name}_{suffix}") for name in ("item", *carried)],
            pmod(xxhash64("item"), "tiles").alias(f"tile_{suffix}"),
            explode(sequence(lit(0), col("tiles") - 1)).alias(f"tile_{other_suffix}"),
        )

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["group", "tile_a", "tile_b"]
    )
    return pairs.filter(col("item_a") < col("item_b"))


def _min_overlap(threshold: OverlapThreshold) -> Column:
    return threshold.shared(col("groups_a"), col("groups_b"))


def _mark_deferred_groups(
    large_group_members: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Add cumulative weight ``up_to`` per item (largest groups first) and deferral flag ``aside``."""
    sort_bucket = pmod(F.hash("group"), lit(_HASH_BUCKETS)) - _HASH_BUCKETS * floor(
        2 * log2("group_size")
    )
    bucketed = large_group_members.withColumn("place", sort_bucket)
    cumulative = with_window_measures(
        bucketed,
        ["item"],
        ["place", "group"],
        col("place"),
        up_to=running_sum("weight"),
    )
    is_deferred = col("up_to") < threshold.shared(col("groups"), col("groups"))
    return cumulative.withColumn("aside", is_deferred).drop("place")


def _generate_candidate_pairs(
    small_group_members: DataFrame,
    large_group_members: DataFrame,
    threshold: OverlapThreshold,
    tile: int,
) -> DataFrame:
    """Return candidate pairs with the total weight of shared groups that neither item deferred."""
    num_tiles = ceil(col("group_size") / tile).alias("tiles")
    prefix_members = large_group_members.filter(~col("aside")).select(
        *small_group_members.columns, num_tiles
    )
    prefix_members = prefix_members.unionByName(
        small_group_members.withColumn("tiles", lit(1))
    )
    deferred_weights = (
        large_group_members.filter("aside")
        .groupBy("item")
        .agg(F.sum("weight").alias("slack"))
    )
    prefix_members = prefix_members.join(deferred_weights, "item", "left").fillna(
        {"slack": 0}
    )
    return (
        tiled_pairs(prefix_members, "groups", "slack", "weight")
        .filter(least("groups_a", "groups_b") >= _min_overlap(threshold))
        .groupBy(*_PAIR_COLUMNS, "slack_a", "slack_b")
        .agg(F.sum("weight_a").alias("shared"))
        # Any uncounted overlap lies entirely within the deferred groups of one of the two items.
        .filter(
            col("shared") + greatest("slack_a", "slack_b") >= _min_overlap(threshold)
        )
        .select(*_PAIR_COLUMNS, "shared")
    )


def _match_with_smaller_items(
    large_group_members: DataFrame, threshold: OverlapThreshold, store: Store
) -> DataFrame:
    """Find pairs that may qualify even though the larger item deferred all their shared groups.

    The cumulative weight at their last shared group must meet the threshold on both sides. This
    depends only on the items' counts, so it is checked per equivalence class, and only qualifying
    classes are expanded into item pairs.
    """

    def build_join_side(df: DataFrame, suffix: str) -> DataFrame:
        renamed = [
            col(name).alias(f"{name}_{suffix}") for name in ("groups", "up_to", "item")
        ]
        return df.select("group", *renamed)

    can_qualify = col("up_to") >= threshold.shared_with_any(col("groups"))
    larger = build_join_side(
        large_group_members.filter(col("aside") & can_qualify), "a"
    )
    smaller = build_join_side(large_group_members.filter(~col("aside")), "b")
    class_pairs = (
        larger.drop("item_a")
        .distinct()
        .join(smaller.drop("item_b").distinct(), "group")
    )
    class_pairs = store(
        class_pairs.filter(least("up_to_a", "up_to_b") >= _min_overlap(threshold))
    )
    pairs = larger.join(class_pairs, larger.columns[:-1]).join(
        smaller, smaller.columns[:-1]
    )

    item_structs = [
        expr(f"struct(item_{suffix} AS item, groups_{suffix} AS groups)")
        for suffix in "ab"
    ]
    low = least(*item_structs)
    high = greatest(*item_structs)
    ordered = pairs.select(
        low["item"], high["item"], low["groups"], high["groups"], lit(0)
    )
    return ordered.toDF(*_PAIR_COLUMNS, "shared")


def _compute_deferred_overlap(
    candidates: DataFrame, large_group_members: DataFrame
) -> DataFrame:
    """Sum the weight of shared groups deferred by either item for each candidate pair."""
    directed_pairs = array(
        struct(col("item_a").alias("item"), col("item_b").alias("partner")),
        struct(col("item_b").alias("item"), col("item_a").alias("partner")),
    )
    partners = large_group_members.select(
        "group", col("item").alias("partner"), col("aside").alias("partner_aside")
    )
    dedup_condition = ~col("partner_aside") | (col("item") < col("partner"))
    return (
        candidates.select("item_a", "item_b", inline(directed_pairs))
        .join(
            large_group_members.filter("aside").select("item", "group", "weight"),
            "item",
        )
        .join(partners, ["group", "partner"])
        .filter(dedup_condition)
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("shared_aside"))
    )
