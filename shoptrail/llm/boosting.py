"""Gradient-boosted trees, trained and scored using only DataFrame operations.

Features are small non-negative integers. One aggregation per tree level sums the logistic loss
gradients by node, feature and value. Splits are chosen from that histogram, whose size does not
depend on the row count. Each tree is evaluated as a SQL ``CASE`` expression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, posexplode


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: maximum tree count and depth, learning rate and L2 leaf regularisation."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    regularisation: float = 5.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node n routes a row to 2n if feature <= threshold."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql, node: int = 1) -> str:
        """Build a SQL expression that evaluates ``leaf_sql(n)`` for the leaf n a row reaches."""
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_sql, 2 * node)
        right = self.sql(leaf_sql, 2 * node + 1)
        return f"CASE WHEN `{feature}` <= {threshold} THEN {left} ELSE {right} END"


@dataclass
class BoostedTrees:
    """An additive tree ensemble with ``base`` as its initial log-odds."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns."""
        tree_exprs = [
            tree.sql(lambda node: f"{tree.values[node]!r}D") for tree in self.trees
        ]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.base!r}D", *tree_exprs]))))


def fit_boosted_trees(
    counts_df: DataFrame, features: Sequence[str], settings: BoostingParams
) -> BoostedTrees:
    """Fit a model on materialised ``rows`` and ``positives`` counts per feature combination."""
    num_rows, num_positives = (
        counts_df.agg(F.sum("rows"), F.sum("positives")).fillna(0).first()
    )
    model = BoostedTrees(math.log((num_positives + 1) / (num_rows - num_positives + 1)))
    for _ in range(settings.trees):
        probability = col("chance")
        gradients_df = counts_df.withColumn("chance", model.probability()).withColumns(
            {
                "gradient": col("positives") - col("rows") * probability,
                "curvature": col("rows") * probability * (1 - probability),
            }
        )
        tree = _grow_tree(gradients_df, features, settings)
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _grow_tree(
    gradients_df: DataFrame, features: Sequence[str], settings: BoostingParams
) -> Tree:
    tree = Tree()
    for level in range(settings.depth):
        histogram_df = (
            gradients_df.withColumn("node", expr(tree.sql(str)))
            .filter(col("node") >= 2**level)
            .select("*", posexplode(array(*features)).alias("feature", "value"))
            .groupBy("node", "feature", "value")
            .agg(
                F.sum("gradient").alias("gradient"),
                F.sum("curvature").alias("curvature"),
            )
        )
        for node, bins in groupby(
            sorted(histogram_df.collect()), key=lambda row: row.node
        ):
            if split := _find_best_split(list(bins), settings.regularisation):
                feature_index, threshold, leaf_weights = split
                tree.splits[node] = features[feature_index], threshold
                for child, weight in enumerate(leaf_weights, start=2 * node):
                    tree.values[child] = round(settings.learning_rate * weight, 9)
    return tree


def _find_best_split(bins: list[Row], l2_reg: float) -> tuple | None:
    """Return the highest-gain split as (feature index, threshold, Newton leaf weights), or None."""
    best_split, best_gain = None, 1e-6
    for feature_index, rows in groupby(bins, key=lambda row: row.feature):
        _, _, values, grads, hessians = zip(*rows)
        grad_sum, hess_sum = sum(grads), sum(hessians)
        parent_score = grad_sum**2 / (hess_sum + l2_reg)
        for value, left_grad, left_hess in zip(
            values[:-1], accumulate(grads), accumulate(hessians)
        ):
            right_grad = grad_sum - left_grad
            weights = left_grad / (left_hess + l2_reg), right_grad / (
                hess_sum - left_hess + l2_reg
            )
            gain = left_grad * weights[0] + right_grad * weights[1] - parent_score
            # The tolerance breaks ties in favour of the first split, regardless of summation order.
            if gain > best_gain * (1 + 1e-6):
                best_split = (feature_index, value, weights)
                best_gain = gain
    return best_split
