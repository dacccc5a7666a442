"""Connected components against union-find, including a chain far longer
than any fixed number of propagation rounds would follow."""

import random

from kontor.operators.graph import components


def _union_find(edges):
    parent, owner = {}, {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for item, key in edges:
        find(item)
        if key in owner:
            a, b = find(item), find(owner[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[key] = item
    return {x: find(x) for x in parent}


def test_long_chain_and_hot_key(spark):
    n = 400
    # Chain whose smallest id sits at the far end, so labels must travel n hops.
    edges = [(f"i{n - k:04d}", f"k{k}") for k in range(n)] + [(f"i{n - k - 1:04d}", f"k{k}") for k in range(n - 1)]
    # One key shared by many items, and some small components.
    edges += [(f"h{j:03d}", "hot") for j in range(150)]
    rnd = random.Random(7)
    for c in range(40):
        edges += [(f"x{c:02d}_{j}", f"m{c}") for j in range(rnd.randint(1, 3))]
    df = spark.createDataFrame(edges, "item string, key string")
    got = {r.item: r.component for r in components(df).collect()}
    assert got == _union_find(edges)
