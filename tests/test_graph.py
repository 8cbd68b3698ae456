"""Totals over all ways through a graph, compared with walking every way."""

from __future__ import annotations

import math
import random

import pytest

from strata.operators.graph import path_totals

DDL = "parent string, item string, quantity double"


def walked(links):
    """Every way from every parent, given up once it comes back to a node."""
    below = {}
    for parent, item, quantity in links:
        below.setdefault(parent, []).append((item, quantity))
    reach = {}
    for root in below:
        levels, frontier = {}, [root]
        while frontier:
            depth = 1 + max(levels.values(), default=0)
            frontier = list({i for node in frontier for i, _ in below.get(node, []) if i not in levels})
            levels.update(dict.fromkeys(frontier, depth))
        reach[root] = levels
    loops = {n for n in reach if n in reach[n]}
    found = {}
    for root, levels in reach.items():
        totals = dict.fromkeys(levels, 0.0)

        def walk(node, so_far):
            for item, quantity in below.get(node, []):
                amount = math.nan if quantity is None else so_far * quantity
                totals[item] += amount
                walk(item, amount)

        endless = {i for i in levels if any((c == root or c in levels) and (c == i or i in reach[c]) for c in loops)}
        if not endless:
            walk(root, 1.0)
        else:  # only the part without loops can be walked
            kept = {p: [(i, q) for i, q in own if i not in loops] for p, own in below.items() if p not in loops}
            below, whole = kept, below
            walk(root, 1.0)
            below = whole
        for item, level in levels.items():
            total = None if item in endless or math.isnan(totals[item]) else totals[item]
            found[root, item] = (level, total, item not in below)
    return found


@pytest.mark.parametrize("seed, loops", [(1, False), (2, True), (3, True)])
def test_totals_match_all_ways(spark, seed, loops):
    random.seed(seed)
    links = []
    for _ in range(45):
        a, b = random.sample(range(18), 2)
        links.append((f"n{a}", f"n{b}", random.choice([1.0, 2.0, 0.5, 3.0, 0.1])) if loops and random.random() < 0.08 else (f"n{min(a, b)}", f"n{max(a, b)}", random.choice([1.0, 2.0, 0.5, None, 3.0]) if random.random() < 0.3 else 2.0))
    links += [links[0], ("self", "self", 1.0), ("self", "n17", 1.0)]
    found = {(r.parent, r["item"]): (r.min_level, r.total_quantity, r.is_leaf) for r in path_totals(spark.createDataFrame(links, DDL)).collect()}
    expected = walked(links)
    assert found.keys() == expected.keys()
    for pair, (level, total, leaf) in expected.items():
        assert (found[pair][0], found[pair][2]) == (level, leaf), pair
        assert found[pair][1] == (None if total is None else pytest.approx(total)), pair


def test_no_links(spark):
    assert path_totals(spark.createDataFrame([], DDL)).collect() == []
