"""Multi-level weighted Louvain community detection on DataFrames.

Blondel et al., "Fast unfolding of communities in large networks" (2008).  One level:

1. every vertex starts in its own community;
2. the vertices are dealt to groups, new ones in every round, each with about ``GROUP`` adjacency rows.  A task moves the
   vertices of its group one after the other to where modularity gains most, and looks again at the neighbours of
   those it moved, until no move of the group helps while all other vertices stay where they are;
3. moves of one group raise modularity for sure.  Those of several groups together may not, so they are taken only if they do;
   otherwise half of the groups move, a quarter, and at last one;
4. when no vertex of any group can gain, communities collapse into vertices (internal weight kept as a self-loop) and the
   next level starts.  The last level is the one whose vertices all stay alone.

Gains are whole numbers, ``2m·k_ic − k_i·tot_c`` for a vertex i and a community c without it, so they compare exactly.
Within a group, links to other groups' vertices are summed per community, and a vertex with very many
neighbours costs its task no more rows than there are communities and members.  Every round is written to the shared
work folder.  A community is named by the smallest original vertex id inside it.
"""

from __future__ import annotations

import logging
from collections import defaultdict, deque
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir

log = logging.getLogger(__name__)

DEC = "decimal(38,0)"
#: Adjacency rows that a task should hold.
GROUP = 500_000


def settle(home: list[int], degree: list[int], inside: list[list[tuple[int, int]]], outside: list[dict[int, int]], total: dict[int, int],
           two_m: int) -> list[int]:
    """Move vertices until none gains; returns their communities.

    ``home`` and ``degree`` describe the vertices, ``inside`` their links among each other, ``outside`` their weight to
    fixed vertices by community, and ``total`` the degree of every community they may join.  Ties go to the smaller community;
    a vertex that is best off alone gets a community numbered below 0.
    """
    home, moved = list(home), True
    while moved:  # totals changed, so vertices without a moved neighbour are looked at once more
        moved, waiting = False, deque(range(len(home)))
        queued = [True] * len(home)
        while waiting:
            v = waiting.popleft()
            queued[v] = False
            weights = defaultdict(int, outside[v])
            for u, w in inside[v]:
                weights[home[u]] += w
            k, own = degree[v], home[v]
            total[own] -= k
            stay = two_m * weights.pop(own, 0) - k * total[own]
            gain, target = min(((k * total[c] - two_m * w, c) for c, w in weights.items()), default=(0, own))
            if stay < 0 and gain >= 0 and total[own]:
                gain, target = 0, -1 - v
            if -gain > stay:
                home[v], moved = target, True
                for u, _ in inside[v]:
                    if not queued[u]:
                        queued[u] = True
                        waiting.append(u)
            total[home[v]] = total.get(home[v], 0) + k
    return home


def _settle_group(rows: pa.Table, two_m: int) -> pa.Table:
    """Moves (id, target) of one group.

    ``kind`` tells its rows apart: 0 for a vertex with its community, 1 for a link to another vertex of the group, 2 for the
    weight of a vertex towards a community outside it.
    """
    def numbers(name: str) -> np.ndarray:
        return rows[name].fill_null(-1).to_numpy()

    texts = pa.concat_arrays([x for name in ("id", "dst", "c") for x in rows[name].chunks]).dictionary_encode()
    names = texts.dictionary.to_pylist()
    place = np.empty(len(names) + 1, np.int64)
    place[np.array(sorted(range(len(names)), key=names.__getitem__), np.int64)] = np.arange(len(names))
    place[-1] = -1
    names.sort()
    ids, dst, c = np.split(place[texts.indices.fill_null(len(names)).to_numpy()], 3)
    weight, total, kind = numbers("w"), numbers("tot"), numbers("kind")
    vertices = np.flatnonzero(kind == 0)
    vertices = vertices[np.argsort(ids[vertices])]
    at = {v: i for i, v in enumerate(ids[vertices].tolist())}
    inside, outside = [[] for _ in at], [{} for _ in at]
    for i in np.flatnonzero(kind == 1):
        inside[at[ids[i]]].append((at[dst[i]], int(weight[i])))
    for i in np.flatnonzero(kind == 2):
        outside[at[ids[i]]][int(c[i])] = int(weight[i])
    for links in inside:
        links.sort()
    home = c[vertices].tolist()
    totals = dict(zip(c[kind != 1].tolist(), total[kind != 1].tolist(), strict=True))
    settled = settle(home, weight[vertices].tolist(), inside, outside, totals, two_m)
    # A vertex on its own takes a name that no community bears: its id with a mark.
    moves = [(names[ids[v]], names[new] if new >= 0 else f"{names[ids[v]]}\x00{names[old]}")
             for v, old, new in zip(vertices, home, settled, strict=True) if old != new]
    return pa.table({"id": pa.array([m[0] for m in moves], pa.string()), "target": pa.array([m[1] for m in moves], pa.string())})


def _propose(adj: DataFrame, state: DataFrame, groups: int, seed: int, two_m: int) -> DataFrame:
    """Moves (id, target, g) of all groups, each found as if the others stayed."""
    state = state.withColumn("g", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(groups)))
    total = state.groupBy("c").agg(F.sum("k").alias("tot"))
    links = (adj.where("src != dst").join(state.select(F.col("id").alias("src"), "g"), "src")
             .join(state.select(F.col("id").alias("dst"), "c", F.col("g").alias("other")), "dst"))
    none = F.lit(None).cast("string")
    inside = links.where("g = other").select("g", F.lit(1).alias("kind"), F.col("src").alias("id"), "dst", none.alias("c"), "w", F.lit(None).cast("long").alias("tot"))
    outside = (links.where("g != other").groupBy("g", "src", "c").agg(F.sum("w").alias("w")).join(total, "c")
               .select("g", F.lit(2).alias("kind"), F.col("src").alias("id"), none.alias("dst"), "c", "w", "tot"))
    vertices = state.join(total, "c").select("g", F.lit(0).alias("kind"), "id", none.alias("dst"), "c", F.col("k").alias("w"), "tot")

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        moves = _settle_group(rows, two_m)
        return moves.append_column("g", pa.array([key[0].as_py()] * len(moves), pa.int64()))

    return vertices.unionByName(inside).unionByName(outside).groupBy("g").applyInArrow(run, "id string, target string, g long")


def quality(adj: DataFrame, state: DataFrame, two_m: int) -> int:
    """Modularity as the whole number ``4m²·Q = 2m·Σ in_c − Σ tot_c²``."""
    ends = adj.join(state.select(F.col("id").alias("src"), F.col("c").alias("a")), "src").join(state.select(F.col("id").alias("dst"), F.col("c").alias("b")), "dst")
    inside = ends.where("a = b").agg(F.sum("w")).first()[0] or 0
    squares = state.groupBy("c").agg(F.sum("k").cast(DEC).alias("tot")).agg(F.sum((F.col("tot") * F.col("tot")).cast(DEC))).first()[0] or 0
    return two_m * int(inside) - int(squares)


def louvain(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Communities of every vertex at every level: (id, level, community).

    ``vertices`` has ``id`` (text); ``edges`` has ``src``, ``dst``, ``weight`` (integer, undirected, each pair once).  Endpoints
    missing from ``vertices`` are added.  Level 0 is the first level; the last level is the final partition, which no
    move of a single vertex of its level improves.
    """
    spark = edges.sparkSession
    folder, names = new_run_dir(spark, "louvain"), count()

    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(names)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    e = edges.where("src != dst").select("src", "dst", F.col("weight").cast("bigint").alias("w"))
    adj = stored(e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")).groupBy("src", "dst").agg(F.sum("w").alias("w")))
    degrees = adj.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("k"))
    node = stored(vertices.select("id").distinct().join(degrees, "id", "full").fillna({"k": 0}))
    size = adj.agg(F.sum("w").alias("w"), F.count("*").alias("n")).first()
    two_m, rows = int(size["w"] or 0), size["n"]
    member = node.select("id", F.col("id").alias("node"))
    levels: list[DataFrame] = []
    for level in count():
        groups = -(-rows // GROUP) or 1
        state, moved_any, best = node.select("id", F.col("id").alias("c"), "k"), False, None
        for turn in count():
            moves = stored(_propose(adj, state, groups, level * 1000 + turn, two_m))
            movers = [r["g"] for r in moves.select("g").distinct().collect()]
            if not movers:
                break
            if len(movers) > 1 and best is None:
                best = quality(adj, state, two_m)
            while True:
                chosen = moves.where(F.col("g").isin(movers)).select("id", "target")
                trial = stored(state.join(chosen, "id", "left").select("id", F.coalesce("target", "c").alias("c"), "k"))
                reached = quality(adj, trial, two_m) if groups > 1 else None
                if len(movers) == 1 or reached > best:
                    break
                movers = movers[: len(movers) // 2]
            log.info("level %d turn %d: %d of %d groups moved", level, turn, len(movers), groups)
            state, best, moved_any = trial, reached, True
        if not moved_any:
            break
        # Name each community by its smallest original member, then collapse it.
        at_level = member.join(state.select(F.col("id").alias("node"), "c"), "node")
        named = at_level.groupBy("c").agg(F.min("id").alias("name"))
        to_name = stored(state.join(named, "c").select("id", "name", "k"))
        member = stored(at_level.join(named, "c").select("id", F.col("name").alias("node")))
        levels.append(member.select("id", F.lit(level).alias("level"), F.col("node").alias("community")))
        ends = [to_name.select(F.col("id").alias(end), F.col("name").alias(f"{end}_name")) for end in ("src", "dst")]
        adj = stored(adj.join(ends[0], "src").join(ends[1], "dst").groupBy(F.col("src_name").alias("src"), F.col("dst_name").alias("dst"))
                     .agg(F.sum("w").alias("w")))
        node, rows = stored(to_name.groupBy(F.col("name").alias("id")).agg(F.sum("k").alias("k"))), adj.count()
    return reduce(DataFrame.unionByName, levels) if levels else member.select("id", F.lit(0).alias("level"), F.col("node").alias("community"))


def assign_communities(levels: DataFrame) -> DataFrame:
    """Each vertex's final community and its first-level community."""
    last = levels.agg(F.max("level").alias("last"))
    final = levels.join(last, levels["level"] == last["last"]).select("id", F.col("community").alias("community"))
    first = levels.where(F.col("level") == 0).select("id", F.col("community").alias("intermediate"))
    return final.join(first, "id")
