"""Tests that connected components do not depend on how edges are partitioned into tiles."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from shoptrail.llm.components import find_connected_components
from shoptrail.llm.staging import staging
from tests import brute_force
from tests.llm.corpora import table


@pytest.mark.parametrize("tile_links", [30, 1_000])
def test_finds_components_of_chain_clique_and_self_loop(session, tile_links):
    chain = pairwise(random.Random(1).sample(range(30), 30))
    edges = [*chain, *combinations(range(50, 60), 2), (99, 99)]
    with staging(session) as store:
        edges_df = table(session, edges, a=pa.int64(), b=pa.int64())
        actual = find_connected_components(edges_df, store, tile_links).collect()
    members = brute_force.group_by_key((row.component, row.node) for row in actual)
    assert {
        row.node: set(members[row.component]) for row in actual
    } == brute_force.components(edges)
    assert len(actual) == 41 and all(
        component in members[component] for component in members
    )
