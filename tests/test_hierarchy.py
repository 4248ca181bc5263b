"""Tests for hierarchy traversal by pointer jumping, using a naive parent walk as the reference."""

import random

import pytest

from sheetmill.operators.hierarchy import roll_up, find_roots
from tests.support.compare import assert_rows_equal


def make_random_parent_map(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, *range(80)]) for node in range(80)}


HIERARCHY_SHAPES = {
    "empty": {},
    "chain": {node: node - 1 for node in range(130)},
    "star": {0: None} | dict.fromkeys(range(1, 50), 0),
    "loop with a tail": {n: (n + 1) % 37 for n in range(37)}
    | {-n: 1 - n for n in range(1, 20)},
    "loops of even length": {n: n // 8 * 8 + (n + 1) % 8 for n in range(16)}
    | {20: 20, 21: 20},
    "random": make_random_parent_map(1),
    "random again": make_random_parent_map(2),
}


def trace_ancestors(node, parent_map):
    path = []
    while node in parent_map and node not in path:
        path.append(node)
        node = parent_map[node]
    return path, node in path


@pytest.mark.parametrize("shape", HIERARCHY_SHAPES)
def test_find_roots_returns_root_and_depth(spark, shape):
    parent_map, expected = HIERARCHY_SHAPES[shape], []
    for node in parent_map:
        path, has_cycle = trace_ancestors(node, parent_map)
        expected.append(
            (node, None, None) if has_cycle else (node, path[-1], len(path) - 1)
        )
    nodes = spark.createDataFrame(list(parent_map.items()), "id long, up long")
    assert_rows_equal(find_roots(nodes, "id", "up"), expected)


@pytest.mark.parametrize("shape", HIERARCHY_SHAPES)
def test_roll_up_counts_each_node_once(spark, shape):
    parent_map = HIERARCHY_SHAPES[shape]
    rows = [
        (node, parent, node**2 if node % 5 else None)
        for node, parent in parent_map.items()
    ]
    totals = dict.fromkeys(parent_map, 0)
    for node, _, value in rows:
        for ancestor in trace_ancestors(node, parent_map)[0]:
            totals[ancestor] += value or 0
    nodes = spark.createDataFrame(rows, "id long, up long, value long")
    assert_rows_equal(
        roll_up(nodes, "id", "up", ["value"]), [(*row, totals[row[0]]) for row in rows]
    )
