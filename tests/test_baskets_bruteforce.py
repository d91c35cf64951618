"""Basket operators and the distributed rank against plain-Python brute force
on generated baskets (hot products, repeated lines, NULL quantities)."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from tillwise.operators import graph, itemsets, ranking

FACT_SCHEMA = "OrderID bigint, ProductID bigint, Quantity double, CustomerID bigint"


def make_lines(seed: int, orders: int = 120):
    rnd = random.Random(seed)
    lines = []
    for o in range(orders):
        size = rnd.choice([1, 1, 2, 2, 3, 4, 6])
        for _ in range(size):
            product = 1 if rnd.random() < 0.3 else rnd.randint(2, 15)   # product 1 is hot
            q = None if rnd.random() < 0.05 else float(rnd.choice([1, 1, 2, 3, 5]))
            lines.append((o, product, q, o % 7))
        if o % 8 == 0:   # a cluster bought together, so that larger sets are frequent too
            lines.extend((o, p, 2.0, o % 7) for p in (20, 21, 22, 23))
    lines.append((1000, 40, 1.0, 1))   # an order with a single product never bought with another
    return lines


@pytest.fixture(scope="module", params=[1, 2])
def lines(request):
    return make_lines(request.param)


@pytest.fixture(scope="module")
def fact(spark, lines):
    return spark.createDataFrame(lines, FACT_SCHEMA)


def brute_pairs(lines):
    per_order = defaultdict(set)
    for o, p, _, _ in lines:
        per_order[o].add(p)
    counts = Counter()
    for items in per_order.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return counts, per_order


def brute_correlation(lines):
    by_order = defaultdict(list)
    for o, p, q, _ in lines:
        if q is not None:
            by_order[o].append((p, q))
    points = defaultdict(list)
    for rows in by_order.values():
        for (pa, qa), (pb, qb) in itertools.product(rows, rows):
            if pa < pb:
                points[(pa, pb)].append((qa, qb))
    out = {}
    for pair, pts in points.items():
        n = len(pts)
        xs, ys = [x for x, _ in pts], [y for _, y in pts]
        mx, my = sum(xs) / n, sum(ys) / n
        vx = sum((x - mx) ** 2 for x in xs)
        vy = sum((y - my) ** 2 for y in ys)
        if n >= 2 and vx > 0 and vy > 0:
            out[pair] = (n, sum((x - mx) * (y - my) for x, y in pts) / math.sqrt(vx * vy))
    return out


def test_frequent_itemsets_of_every_size(fact, lines):
    _, per_order = brute_pairs(lines)
    threshold = itemsets.support_threshold(len(per_order), 0.05)
    universe = sorted({p for items in per_order.values() for p in items})
    expected = {}
    for size in range(1, 7):
        for combo in itertools.combinations(universe, size):
            support = sum(1 for items in per_order.values() if set(combo) <= items)
            if support >= threshold:
                expected[combo] = support
    got = {tuple(r["items"]): (r["size"], r["orders"]) for r in itemsets.frequent_itemsets(fact, 0.05).collect()}
    assert {k: v[1] for k, v in got.items()} == expected
    assert all(size == len(k) for k, (size, _) in got.items())
    assert any(len(k) >= 3 for k in expected)


def test_components_match_union_find(fact, lines):
    _, per_order = brute_pairs(lines)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for items in per_order.values():
        items = sorted(items)
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
        find(items[0])
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.ProductID: (r.component_id, r.component_size)
           for r in graph.product_copurchase_components(fact).collect()}
    assert got == expected
    assert got[40] == (40, 1)


def test_chain_needs_several_rounds(spark):
    # A long chain 1-2, 2-3, ... so labels must travel far.
    chain = [(i, i, 1.0, 0) for i in range(1, 30)] + [(i, i + 1, 1.0, 0) for i in range(1, 30)]
    fact = spark.createDataFrame(chain, FACT_SCHEMA)
    got = {r.ProductID: (r.component_id, r.component_size)
           for r in graph.product_copurchase_components(fact).collect()}
    assert got == {p: (1, 30) for p in range(1, 31)}


@pytest.mark.parametrize("descending", [False, True])
def test_count_strictly_before_with_a_hot_value(spark, descending):
    rnd = random.Random(7)
    values = [5.0] * 300 + [rnd.choice([1.0, 2.0, 3.5, 9.0, 10.0]) for _ in range(200)] + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.v: (r.before, r.total, r.max_value)
           for r in ranking.count_strictly_before(df, "v", descending=descending).collect()}
    present = [v for v in values if v is not None]
    for v, (before, total, top) in got.items():
        expect = sum(1 for x in present if (x > v if descending else x < v))
        assert (before, total, top) == (expect, len(present), max(present))
    assert set(got) == set(present)
