"""Louvain on planted graphs: known partitions, nested levels, exact modularity."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import graph, louvain


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, w) for a, b, w in pairs], "src string, dst string, weight bigint")


def _vertices(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id string")


def _final(levels):
    assigned = louvain.assign_communities(levels).collect()
    return {r["id"]: r["community"] for r in assigned}, {r["id"]: r["intermediate"] for r in assigned}


def test_two_triangles_joined_by_one_edge(spark):
    pairs = [("a", "b", 1), ("a", "c", 1), ("b", "c", 1), ("d", "e", 1), ("d", "f", 1), ("e", "f", 1),
             ("c", "d", 1)]
    edges = _edges(spark, pairs)
    final, _ = _final(louvain.louvain(_vertices(spark, "abcdef"), edges))
    assert final == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d"}
    mods = graph.community_modularity(
        edges, spark.createDataFrame(list(final.items()), "id string, community string")).collect()
    assert len(mods) == 2
    for r in mods:
        assert abs(r["modularity"] - (3 / 7 - 1 / 4)) < 1e-12


def test_planted_cliques_are_recovered_and_levels_nest(spark):
    groups = [[f"g{g}v{i:02d}" for i in range(8)] for g in range(5)]
    pairs = []
    for members in groups:
        pairs += [(a, b, 5) for a, b in itertools.combinations(members, 2)]
    for g in range(5):  # one weak link from each clique to the next
        pairs.append((groups[g][0], groups[(g + 1) % 5][1], 1))
    isolated = ["zz_alone"]
    levels = louvain.louvain(_vertices(spark, [v for m in groups for v in m] + isolated), _edges(spark, pairs))
    final, first = _final(levels)
    for members in groups:
        assert len({final[v] for v in members}) == 1
        assert final[members[0]] == min(members)
    assert len({final[m[0]] for m in groups}) == 5
    assert final["zz_alone"] == "zz_alone"
    # Every first-level community lies inside one final community.
    by_first = {}
    for v, c in first.items():
        by_first.setdefault(c, set()).add(final[v])
    assert all(len(s) == 1 for s in by_first.values())


def test_no_edges_leaves_every_vertex_alone(spark):
    levels = louvain.louvain(_vertices(spark, ["x", "y"]), _edges(spark, []))
    rows = {r["id"]: r["community"] for r in levels.collect()}
    assert rows == {"x": "x", "y": "y"}


def test_result_does_not_depend_on_partitioning(spark):
    groups = [[f"h{g}v{i}" for i in range(6)] for g in range(3)]
    pairs = [(a, b, 3) for m in groups for a, b in itertools.combinations(m, 2)]
    pairs += [(groups[0][0], groups[1][0], 1), (groups[1][1], groups[2][1], 1)]
    e = _edges(spark, pairs)
    v = _vertices(spark, [x for m in groups for x in m])
    one, _ = _final(louvain.louvain(v.repartition(1), e.repartition(1)))
    many, _ = _final(louvain.louvain(v.repartition(7), e.repartition(5, F.col("dst"))))
    assert one == many


def random_graph(random: np.random.Generator, size: int, groups: int) -> dict[tuple[str, str], int]:
    """Weighted edges, more of them inside a few groups than between."""
    names, of = [f"v{i:03d}" for i in range(size)], random.integers(0, groups, size)
    return {(names[i], names[j]): int(random.integers(1, 9)) for i in range(size) for j in range(i + 1, size)
            if random.random() < (0.35 if of[i] == of[j] else 0.06)}


def modularity(edges: dict, community: dict) -> int:
    two_m, inside, total = 2 * sum(edges.values()), 0, Counter()
    for (a, b), w in edges.items():
        inside += 2 * w * (community[a] == community[b])
        total[community[a]] += w
        total[community[b]] += w
    return two_m * inside - sum(t * t for t in total.values())


@pytest.mark.parametrize("group", [500_000, 150])
def test_no_single_move_improves_the_result(spark, monkeypatch, group):
    """At the first level no vertex, and at the last no community of the level before, would be better off elsewhere."""
    monkeypatch.setattr(louvain, "GROUP", group)
    edges = random_graph(np.random.default_rng(8), 90, 5)
    levels = louvain.louvain(_vertices(spark, ["v000"]), _edges(spark, [(a, b, w) for (a, b), w in edges.items()]))
    found = defaultdict(dict)
    for r in levels.collect():
        found[r["level"]][r["id"]] = r["community"]
    below = {v: v for v in found[0]}
    for level in sorted(found):
        now, reached = found[level], modularity(edges, found[level])
        for part in set(below.values()):
            members = [v for v in now if below[v] == part]
            for target in {*now.values(), "alone"}:
                assert modularity(edges, now | dict.fromkeys(members, target)) <= reached
        below = now
    assert len(set(below.values())) < 12
