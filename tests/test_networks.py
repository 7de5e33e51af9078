"""Label graphs and the mention network against hand-computed and brute-force results."""

from __future__ import annotations

import random
from itertools import combinations, permutations

import pytest
from tidepool.operators.mentions import influence, mention_links, mention_network


def through_each(nodes: list[str], links: set[tuple[str, str]]) -> dict[str, float]:
    """Betweenness by listing every path between every pair of nodes."""
    joined = links | {(b, a) for a, b in links}
    found = dict.fromkeys(nodes, 0.0)
    for s, t in combinations(nodes, 2):
        between = [n for n in nodes if n not in (s, t)]
        for size in range(len(between) + 1):
            paths = [p for p in permutations(between, size) if all(x in joined for x in zip((s, *p), (*p, t)))]
            if paths:
                for p in paths:
                    for n in p:
                        found[n] += 1 / len(paths)
                break
    pairs = (len(nodes) - 1) * (len(nodes) - 2) / 2
    return {n: v / pairs if pairs else 0.0 for n, v in found.items()}


def test_influence_follows_the_definition(spark):
    one = spark.createDataFrame([("a", "b", 3)], "src string, dst string, weight long")
    assert {r["handle"]: round(r["influence"], 4) for r in influence(one).collect()} == {"a": 0.3509, "b": 0.6491}

    links = [("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("c", "d", 3), ("e", "d", 1)]
    names, rank = "abcde", dict.fromkeys("abcde", 0.2)
    for _ in range(300):
        out = {n: sum(w for s, _, w in links if s == n) for n in names}
        idle = sum(rank[n] for n in names if not out[n])
        rank = {n: 0.03 + 0.85 * (idle / 5 + sum(rank[s] * w / out[s] for s, d, w in links if d == n)) for n in names}
    got = {r["handle"]: r["influence"] for r in influence(spark.createDataFrame(links, one.schema)).collect()}
    assert got == pytest.approx(rank, rel=1e-6) and sum(got.values()) == pytest.approx(1)


def test_mentions_count_once_per_post(spark):
    posts = spark.createDataFrame([("a", "@b hello @b and @a"), ("a", "again @b"), ("b", None), ("c", "no one"),
                                   (None, "@a")], "handle string, content string")
    links = mention_links(posts)
    assert [tuple(r) for r in links.collect()] == [("a", "b", 2)]
    rows = {r["handle"]: (r["mentions"], r["mentioned_by"], r["posts_received"]) for r in mention_network(links).collect()}
    assert rows == {"a": (1, 0, 0), "b": (0, 1, 2)}
    assert mention_network(links.limit(0)).count() == 0
