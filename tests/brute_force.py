"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from shoptrail.definitions import with_input_ctes
from tests.comparing import run_sql


def select(source: str, query: str) -> list[tuple]:
    """Query a source's parsed inputs (``actions``, ``page_views``, ``clicks``) and return rows."""
    table = run_sql(source, with_input_ctes(query))
    return list(zip(*[column.to_pylist() for column in table.columns]))


def group_by_key(pairs) -> dict:
    """Group (key, value) pairs by key, preserving the order of values."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def components(edges, nodes=()) -> dict:
    """Map each node to the set of nodes in its connected component."""
    members = {node: {node} for node in nodes}
    for a, b in edges:
        merged = members.get(a, {a}) | members.get(b, {b})
        members.update(dict.fromkeys(merged, merged))
    return members


def count_pairs(groups) -> Counter:
    """Count the groups in which each sorted pair of items co-occurs."""
    return Counter(
        pair for group in groups for pair in combinations(sorted(set(group)), 2)
    )


def subsequences(items: list, max_length: int, prefix: tuple = ()):
    """Yield all distinct subsequences of length 2 to ``max_length``."""
    for item in set(items):
        pattern = (*prefix, item)
        if prefix:
            yield pattern
        if len(pattern) < max_length:
            yield from subsequences(items[items.index(item) + 1 :], max_length, pattern)


def page_rank(nodes, edges: Counter, damping: float = 0.85) -> dict:
    """Compute PageRank by solving the linear system directly."""
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in edges.items():
        weights[node_index[target], node_index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    damped_transitions = damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damped_transitions, np.ones(len(node_index))
    )
    return dict(zip(node_index, (scores / scores.sum()).tolist()))


def absorption_probabilities(transitions: Counter) -> dict:
    """Approximate each source state's probability of absorption in 'success' by a matrix power."""
    sources = {source for source, _ in transitions}
    state_index = {state: i for i, state in enumerate(["success", "failure", *sources])}
    weights = np.zeros((len(state_index), len(state_index)))
    weights[0, 0] = weights[1, 1] = 1
    for (source, target), weight in transitions.items():
        weights[state_index[source], state_index[target]] = weight
    limiting_matrix = np.linalg.matrix_power(
        weights / weights.sum(axis=1, keepdims=True), 2**20
    )
    return {state: float(limiting_matrix[state_index[state], 0]) for state in sources}
