"""Groups and chain ends against plain Python, and the reports that use them. Graphs and accounts are made up for the tests."""

import json
import random
from collections import defaultdict

import pytest
from wagerlake.operators.graph import chain_heads, components


def groups(edges):
    """Each node's smallest reachable node."""
    near, found = defaultdict(set), {}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def heads(next_of):
    found = {}
    for node in next_of:
        path = [node]
        while (onward := next_of[path[-1]]) in next_of and onward != path[-1] and onward not in path:
            path.append(onward)
        found[node] = min(path[path.index(onward):]) if onward in path and onward != path[-1] else path[-1]
    return found


PICK = random.Random(4)
SHUFFLED = PICK.sample(range(300), 300)
GRAPHS = {
    "chain": [(i, i + 1) for i in range(200)], "shuffled chain": list(zip(SHUFFLED, SHUFFLED[1:])),
    "hub": [(500, i) for i in range(300)], "random": [(PICK.randrange(400), PICK.randrange(400)) for _ in range(250)], "none": [(1, 1)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, name):
    edges = GRAPHS[name]
    got = components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r.node: r.component for r in got} == groups(edges) and len(got) == len(groups(edges))


def test_chain_heads(spark):
    next_of = {i: i - 1 for i in range(100, 150)} | {1: 1, 2: 1, 3: None, 4: 3, 5: 77777}
    next_of |= {20: 21, 21: 22, 22: 20, 30: 22, 9: 30} | {60: 61, 61: 60}  # loops, one with a tail whose end is below them
    for node in range(1000, 1200):
        next_of[node] = PICK.randrange(1000, 1200)
    got = chain_heads(spark.createDataFrame(list(next_of.items()), "node long, next long")).collect()
    assert {r.node: r.head for r in got} == heads(next_of) and len(got) == len(next_of)
