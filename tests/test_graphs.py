"""Tests for connected components and PageRank against brute-force results."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from airledger.operators.graph import connected_components
from airledger.plans.airspace.flow import airspace_cell_rank
from airledger.session import temporary_settings
from tests.rows import make_df


@pytest.mark.parametrize("edges_per_batch", [10, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, edges_per_batch):
    chain = [(37 * n) % 101 for n in range(101)]
    star = range(200, 300)
    cycle = [400, 401, 402, 400]
    edges = [*pairwise(chain), *((250, leaf) for leaf in star), *pairwise(cycle)]
    edges += [(401, 400), (500, 500)]
    Random(3).shuffle(edges)
    edges_df = make_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        labels = connected_components(edges_df, edges_per_batch).collect()

    members = defaultdict(list)
    for node, component in labels:
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        sorted(chain),
        list(star),
        cycle[:3],
        [500],
    ]
    assert all(component in nodes for component, nodes in members.items())
