"""Random walks on weighted graphs: PageRank and Markov chain absorption probabilities.

``edges`` always has one row per ``source`` and ``target``, with a positive ``weight``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from shoptrail.workspace import Store, cached, materialise_sized, scratch_tables

# Number of steps executed as one query plan between materialisations.
STEPS_PER_PASS = 6
# The transition matrix is squared only while the self-join produces at most this many rows.
MAX_PATHS = 50_000_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, normalised to sum to 1.

    Dangling nodes teleport to any node. Changes shrink by at least the ``damping`` factor at each
    step, and iteration stops once the total remaining relative change in every score is within
    ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    damped_edges = edges.join(out_weights, "source").select(
        col("source").alias("sender"),
        col("target").alias("node"),
        (damping * col("weight") / col("leaving")).alias("share"),
    )
    with scratch_tables(nodes.sparkSession) as store:
        transitions = store(_with_self_loops(damped_edges, nodes))
        # Shuffle the edges once. Partitions lost with an executor are reread from the stored table.
        with cached(
            transitions.repartition("sender").sortWithinPartitions("sender")
        ) as by_sender:
            convergence_threshold = tolerance * (1 - damping) / damping
            return materialise_sized(
                _iterate_until_converged(by_sender, convergence_threshold, store)
            )


def _iterate_until_converged(
    transitions: DataFrame, convergence_threshold: float, store: Store
) -> DataFrame:
    teleport_probs = transitions.groupBy(col("sender").alias("node")).agg(
        (1 - F.sum("share")).alias("jumps")
    )
    teleport_probs = store(teleport_probs)
    ranks = teleport_probs.withColumns({"rank": lit(1.0), "rank_before": lit(0.0)})
    while True:
        total_rank, mean_teleport_mass, max_change = ranks.agg(
            F.sum("rank"),
            avg(col("rank") * col("jumps")),
            F.max(F.abs(1 - col("rank_before") / col("rank"))),
        ).first()
        if total_rank is None or max_change <= convergence_threshold:
            return ranks.select(
                "node", (col("rank") / (total_rank or 1.0)).alias("score")
            )
        # Each step adds one unit of teleport mass to every node. Rescaling the ranks so that the
        # outgoing teleport mass matches removes the slowest-decaying error component.
        ranks = ranks.withColumn("rank", col("rank") / mean_teleport_mass)
        for _ in range(STEPS_PER_PASS):
            ranks = _propagate_values(transitions, ranks, "rank").withColumn(
                "rank", col("rank") + 1
            )
        ranks = store(ranks.join(teleport_probs, "node"))


def compute_absorption_probabilities(
    exits: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-7,
    max_paths: int = MAX_PATHS,
) -> DataFrame:
    """Compute the probability (``chance``) that a walk from each ``node`` ends in success.

    ``exits`` has one row per node with the weights of its ``success`` and ``failure`` exits. The
    chain is iterated on the cluster until each probability's relative error is within ``tolerance``.
    """
    # Self-loops only delay absorption and do not affect its probability.
    edges = edges.filter(col("source") != col("target")).withColumnRenamed(
        "source", "node"
    )
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("onward"))
    total_weight = col("success") + col("failure") + col("onward")
    with scratch_tables(exits.sparkSession) as store:
        nodes = store(exits.join(out_weights, "node", "left").fillna(0, ["onward"]))
        transitions = edges.join(nodes, "node").select(
            col("target").alias("sender"),
            "node",
            (col("weight") / total_weight).alias("share"),
        )
        initial_bounds = nodes.select(
            "node",
            (col("success") / total_weight).alias("chance"),
            (col("onward") / total_weight).alias("walking"),
        )
        transitions = store(_with_self_loops(transitions, nodes))
        return materialise_sized(
            _iterate_markov_chain(
                initial_bounds, transitions, tolerance, max_paths, store
            )
        )


def _iterate_markov_chain(
    bounds: DataFrame,
    transitions: DataFrame,
    tolerance: float,
    max_paths: int,
    store: Store,
) -> DataFrame:
    """Iterate until the probability bounds ``chance`` and ``chance + walking`` converge.

    Each iteration advances one stride. Squaring the transition matrix doubles the stride, so even a
    cycle with a one-in-a-million exit probability converges in a few dozen iterations.
    """
    stride_bounds = bounds
    can_square = True
    prev_nonzero_count = None
    while True:
        stride_probs = stride_bounds.select("node", col("chance").alias("in_stride"))
        propagated = _propagate_values(transitions, bounds, "chance", "walking").join(
            stride_probs, "node"
        )
        success_prob = (col("chance") + col("in_stride")).alias("chance")
        bounds = store(propagated.select("node", success_prob, "walking"))
        nonzero_count, unconverged_count = (
            bounds.filter(col("chance") > 0)
            .agg(count("*"), count_if(col("walking") > tolerance * col("chance")))
            .first()
        )
        if nonzero_count == prev_nonzero_count:
            if not unconverged_count:
                return bounds.drop("walking")
            # No additional nodes can reach success, so treat walks from the rest as failures.
            residual_prob = when(col("chance") > 0, col("walking")).otherwise(0.0)
            bounds = bounds.withColumn("walking", residual_prob)
        prev_nonzero_count = nonzero_count
        if can_square := can_square and _count_two_hop_paths(transitions) <= max_paths:
            transitions = store(_square_transitions(transitions))
            stride_bounds = bounds


def _count_two_hop_paths(transitions: DataFrame) -> int:
    endpoints = transitions.select(
        posexplode(array("node", "sender")).alias("side", "via")
    )
    path_count = count_if(col("side") == 0) * count_if(col("side") == 1)
    return (
        endpoints.groupBy("via")
        .agg(path_count.alias("paths"))
        .agg(F.sum("paths"))
        .first()[0]
        or 0
    )


def _square_transitions(transitions: DataFrame) -> DataFrame:
    next_hop = transitions.withColumnsRenamed({"node": "via", "share": "onward"})
    return (
        transitions.withColumnRenamed("sender", "via")
        .join(next_hop, "via")
        .groupBy("sender", "node")
        .agg(F.sum(col("share") * col("onward")).alias("share"))
    )


def _with_self_loops(transitions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add zero-weight self-loops so that each step retains every node and its previous value."""
    self_loops = nodes.select(
        col("node").alias("sender"), "node", lit(0.0).alias("share")
    )
    return transitions.unionByName(self_loops)


def _propagate_values(
    transitions: DataFrame, values: DataFrame, *value_cols: str
) -> DataFrame:
    """Return each node's weighted sum of incoming values along with its previous values."""
    sender_values = values.select(col("node").alias("sender"), *value_cols)
    is_self_loop = col("sender") == col("node")
    return (
        transitions.join(sender_values, "sender")
        .groupBy("node")
        .agg(
            *[F.sum(col("share") * col(name)).alias(name) for name in value_cols],
            *[
                F.max(when(is_self_loop, col(name))).alias(f"{name}_before")
                for name in value_cols
            ],
        )
    )
