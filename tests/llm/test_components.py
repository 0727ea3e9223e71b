"""Connected components of small graphs, each on its own, since the last turn is decided by the whole graph."""

import random

import pytest

from zscorer.llm.components import components


@pytest.mark.parametrize("middle", [1, 2, 3])
def test_three_nodes_in_a_chain_are_one_group(spark, middle):
    links = [(middle, other) for other in (1, 2, 3) if other != middle]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1)]


def test_linked_stars_are_one_group(spark):
    nodes = random.Random(2).sample(range(-1000, 1000), 20)
    links = [(nodes[0], n) for n in nodes[1:10]] + [(nodes[10], n) for n in nodes[9:] if n != nodes[10]]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(n, min(nodes)) for n in sorted(nodes)]
