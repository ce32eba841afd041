"""Click ring detection: groups of accounts with coordinated ad clicks.

A slot is a combination of ad, location and one-second interval. Two users who share enough slots
are connected by an edge, and a ring is a connected component of the resulting graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    xxhash64,
)

from shoptrail.functions.times import SECOND_MS, period_index
from shoptrail.operators.graph import connected_components
from shoptrail.operators.overlap import at_least, find_overlapping_pairs
from shoptrail.workspace import materialise, materialise_sized

# In slots with more users than this, each user is first compared with a single hub user.
LARGE_SLOT_THRESHOLD = 100


def click_slot_key() -> Column:
    """Build a click's space-delimited slot key. Fields contain no spaces, so keys cannot collide."""
    return concat_ws(" ", "adid", "area", "city", period_index("ms", SECOND_MS))


def detect_click_rings(
    clicks: DataFrame,
    blacklist: DataFrame,
    min_slots: int = 3,
    crowd: int = LARGE_SLOT_THRESHOLD,
) -> DataFrame:
    """Assign each connected user to a ring, with its size and count of blacklisted members."""
    rings = connected_components(
        _build_spanning_edges(
            _get_slot_memberships(clicks, min_slots), min_slots, crowd
        )
    )
    rings = rings.select("node", "component", "size").toDF(
        "userid", "ring_id", "ring_size"
    )
    blacklisted_counts = (
        rings.join(blacklist, "userid")
        .groupBy("ring_id")
        .agg(count("*").alias("blacklisted_members"))
    )
    return (
        rings.join(blacklisted_counts, "ring_id", "left")
        .fillna({"blacklisted_members": 0})
        .select(*rings.columns, "blacklisted_members")
    )


def _get_slot_memberships(clicks: DataFrame, min_slots: int) -> DataFrame:
    """Return distinct slot memberships, pruning the many slots and users that cannot form an edge."""
    memberships = materialise(
        clicks.select(click_slot_key().alias("slot"), "userid").distinct()
    )
    slot_sizes = memberships.groupBy("slot").agg(count("*").alias("users"))
    shared_slots = materialise_sized(slot_sizes.filter(col("users") > 1))
    shared_memberships = materialise_sized(memberships.join(shared_slots, "slot"))
    candidate_users = (
        shared_memberships.groupBy("userid").count().filter(col("count") >= min_slots)
    )
    return shared_memberships.join(candidate_users, "userid").drop("count")


def _build_spanning_edges(
    memberships: DataFrame, min_slots: int, large_slot_threshold: int
) -> DataFrame:
    """Build a subset of edges that preserves the connected components.

    A botnet of n accounts has O(n^2) edges, but O(n) are enough to connect it. Users in each large
    slot are first compared only with its hub (the minimum user ID), so the overlap join processes
    only the unresolved memberships.
    """
    large_slot_memberships = memberships.filter(col("users") > large_slot_threshold)
    if large_slot_memberships.isEmpty():
        return _build_all_edges(memberships, min_slots)

    hubs = materialise_sized(
        large_slot_memberships.groupBy("slot").agg(F.min("userid").alias("a"))
    )
    hub_pair_counts = (
        large_slot_memberships.join(hubs, "slot")
        .groupBy("a", col("userid").alias("b"))
        .count()
    )
    hub_edges = materialise_sized(
        hub_pair_counts.filter(col("count") >= min_slots).drop("count")
    )
    return hub_edges.unionByName(
        _build_all_edges(
            _prune_connected_memberships(memberships, hub_edges), min_slots
        )
    )


def _prune_connected_memberships(
    memberships: DataFrame, known_edges: DataFrame
) -> DataFrame:
    """Drop memberships that cannot add connectivity beyond the known edges.

    Removes slots whose users are all in one component, then keeps one representative user per
    component and set of remaining slots. Slot sets are compared by a 128-bit hash.
    """
    components = connected_components(known_edges).withColumnRenamed("node", "userid")
    component_id = coalesce("component", "userid").alias("part")
    labelled = materialise(
        memberships.join(components, "userid", "left").select(
            "slot", "userid", component_id
        )
    )
    component_counts = labelled.groupBy("slot").agg(
        count_distinct("part").alias("parts")
    )
    labelled = labelled.join(
        materialise_sized(component_counts.filter(col("parts") > 1)), "slot"
    )

    hash_aggs = [
        bit_xor(xxhash64(lit(salt), "slot")).alias(salt) for salt in ("high", "low")
    ]
    slot_set_hashes = labelled.groupBy("part", "userid").agg(*hash_aggs)
    representatives = slot_set_hashes.groupBy("part", "high", "low").agg(
        F.min("userid").alias("userid")
    )
    return labelled.join(representatives.select("userid"), "userid")


def _build_all_edges(slot_memberships: DataFrame, min_slots: int) -> DataFrame:
    memberships = slot_memberships.select("slot", "userid").toDF("group", "item")
    pairs = find_overlapping_pairs(memberships, at_least(min_slots))
    return pairs.select("item_a", "item_b").toDF("a", "b")
