"""Groups of linked rows, on small graphs."""

from __future__ import annotations

import random

from curato.llm import components


def test_long_chains_take_few_rounds(spark, monkeypatch):
    written = []
    staged = components.staged
    monkeypatch.setattr(components, "staged", lambda df, label: written.append(label) or staged(df, label))
    order = list(range(1000))
    random.Random(5).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {tuple(r) for r in components.connected_components(edges).collect()} == {(v, 0) for v in order}
    assert written.count("parents") <= 20


def test_components_match_a_plain_search(spark):
    rng = random.Random(8)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(7, 7), (3, 9), (9, 3), (3, 9)]
    group = {v: v for p in pairs if p[0] != p[1] for v in p}
    while any(group[a] != group[b] for a, b in pairs if a != b):
        for a, b in pairs:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    got = components.connected_components(spark.createDataFrame(pairs, "a long, b long"))
    assert {r.v: r.root for r in got.collect()} == group


def test_no_edges_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a binary, b binary")).isEmpty()
