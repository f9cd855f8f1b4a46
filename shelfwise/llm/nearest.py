"""Approximate nearest neighbours by inner product: multi-probe hashing with p-stable projections.

Candidates are dealt to ranges of similar length.  Within a range, largest inner product becomes smallest
Euclidean distance by one more component that gives all candidates the length of the longest.  Gaussian projections, which are stable for that distance, cut space
into cells in several tables.  A query visits its own cell and then the neighbouring ones in the
order in which they are likely to hold a neighbour: by how far the query is from their border.
What the tables find is merged and scored exactly on the original vectors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tables
from shelfwise.llm.vectors import MATCHES, best, match_in_blocks, matrix, merged, products, ranked, sample_of, usable


@dataclass(frozen=True)
class Hashing:
    """Cells of the hash tables.  ``width`` is in units of the spread of the projections.

    The defaults suit vectors whose neighbours are hardly closer than the rest, where few wide cells and
    many probes find over nine in ten.  Clustered vectors need fewer probes, or more projections.
    """

    tables: int = 3
    projections: int = 4
    width: float = 1.6
    probes: int = 28
    seed: int = 11


#: Lengths of the vectors of one range lie within this factor.
RANGE = 1.5


class _Tables:
    """``lengths`` holds the greatest length of each range; positions are in units of it."""

    def __init__(self, hashing: Hashing, dimensions: int, middle: float, lengths: dict[int, float]):
        random = np.random.default_rng(hashing.seed)
        self.hashing, self.middle, self.lengths = hashing, middle, lengths
        self.directions = random.normal(size=(hashing.tables, dimensions + 1, hashing.projections))
        self.shifts = random.uniform(0, hashing.width, (hashing.tables, 1, hashing.projections))
        self.steps = np.array(list(itertools.product((0, -1, 1), repeat=hashing.projections)))

    def places(self, vectors: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
        """Positions in units of cells, of each vector in each table; queries, of which only the direction matters, have no ``lengths``."""
        own = vectors / (np.linalg.norm(vectors, axis=1) if lengths is None else lengths)[:, None]
        whole = np.zeros((len(vectors), self.directions.shape[1]))
        whole[:, : vectors.shape[1]] = own
        if lengths is not None:
            whole[:, -1] = np.sqrt(np.maximum(0, 1 - (own**2).sum(axis=1)))
        return (whole @ self.directions + self.shifts) / self.hashing.width

    def slots(self, cells: np.ndarray, table: int, ranges: np.ndarray | int) -> np.ndarray:
        """One number for a range, table and cell."""
        slot = np.zeros(cells.shape[:-1], np.int64) + ranges * self.hashing.tables + table
        for i in range(cells.shape[-1]):
            slot = slot * 4096 + cells[..., i].astype(np.int64) % 4096
        return slot

    def probes(self, places: np.ndarray) -> np.ndarray:
        """The cells that each query visits, in the estimated order of success."""
        cells = np.floor(places)
        inside = places - cells
        costs = np.stack([inside * 0, 1 - inside, inside]) ** 2  # by step: 0, 1 (up) and -1 (down)
        total = sum(costs[self.steps[:, i], :, i] for i in range(cells.shape[1]))
        order = np.argsort(total, axis=0)[: self.hashing.probes]
        return (cells[None] + self.steps[order]).transpose(1, 0, 2)


def _range_of(length: Column, middle: float) -> Column:
    """The range of a length.  Lengths near ``middle`` share one."""
    return F.floor(F.log(length / middle) / math.log(RANGE) + 0.5).cast("int")


def nearest_neighbours(vectors: DataFrame, is_query, k: int, hashing: Hashing = Hashing(), *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row that ``is_query`` selects, about the k rows of largest inner product.

    Gives ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  Rows with a null
    id and vectors that are null, all zero, or hold null or non-finite components take no part; shorter vectors count as
    padded with zeros.  A row never finds its own id, and a repeated id is found once.  With no more rows
    than the first sample holds, the result is exact.
    """
    rows = merged(vectors.where(F.col(key).isNotNull() & usable(vector, zero=False)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query")))
    sample_ids, sample = sample_of(rows)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    middle = float(np.median(np.linalg.norm(sample, axis=1))) if len(sample) else 1.0
    ranges = rows.groupBy(_range_of(length, middle).alias("range")).agg(F.max(length).alias("length"), F.max(F.size("vector")).alias("n")).collect()
    hashed = _Tables(hashing, max([r["n"] for r in ranges], default=1), middle, {r["range"]: r["length"] for r in ranges})
    shared = rows.sparkSession.sparkContext.broadcast((hashed, sample_ids, sample))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables_, _, _ = shared.value
        for batch in batches:
            own = batch.column("range").to_numpy()
            lengths = np.array([tables_.lengths[r] for r in own.tolist()])
            for t, places in enumerate(tables_.places(matrix(batch.column("vector")), lengths)):
                yield pa.RecordBatch.from_arrays([pa.array(tables_.slots(np.floor(places), t, own)), batch.column("id"), batch.column("vector")],
                                                 names=["slot", "id", "vector"])

    def first_matches(ids: np.ndarray, own: np.ndarray) -> list[tuple]:
        """The best of the sample for each query."""
        _, others, sample_ = shared.value
        scores = products(own, sample_)
        scores[ids[:, None] == others] = -np.inf
        return [(i, others[at], s[at]) for i, s in zip(ids, scores, strict=True) for at in [best(s, others, k)]]

    def in_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found, scores in first_matches(batch.column("id").to_numpy(), matrix(batch.column("vector"))):
                real = scores > -np.inf
                yield pa.RecordBatch.from_arrays([pa.array(np.full(real.sum(), i)), pa.array(found[real]), pa.array(scores[real])], names=["query_id", "vec_id", "score"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables_, _, _ = shared.value
        for batch in batches:
            own, ids = matrix(batch.column("vector")), batch.column("id").to_numpy()
            # Only what beats the sample's k-th can be among the nearest.
            least = np.array([s[-1] if len(s) == k else -np.inf for _, _, s in first_matches(ids, own)])
            norms = np.linalg.norm(own, axis=1)
            for t, places in enumerate(tables_.places(own)):
                cells = tables_.probes(places)
                for r, longest in tables_.lengths.items():
                    hopeful = np.flatnonzero(norms * longest * (1 + 1e-9) >= least)
                    at = pa.array(np.repeat(hopeful, cells.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(tables_.slots(cells[hopeful], t, r).ravel()), batch.column("id").take(at),
                                                      batch.column("vector").take(at), pa.array(least).take(at)], names=["slot", "id", "vector", "least"])

    def score(queries: pa.StructArray, candidates: pa.StructArray) -> tuple:
        q, c = queries.field("id").to_numpy(), candidates.field("id").to_numpy()
        scores = products(matrix(queries.field("vector")), matrix(candidates.field("vector")))
        scores[(q[:, None] == c) | (scores < queries.field("least").to_numpy()[:, None])] = -np.inf
        found = [(i, at[s[at] > -np.inf]) for i, s in enumerate(scores) if s.max() > -np.inf for at in [best(s, c, k)]]
        i = np.concatenate([np.full(len(at), i) for i, at in found] or [np.zeros(0, int)]).astype(int)
        j = np.concatenate([at for _, at in found] or [np.zeros(0, int)]).astype(int)
        return q[i], c[j], scores[i, j]

    queries = rows.where("query").select("id", "vector")
    matches = match_in_blocks(queries.mapInArrow(probe, "slot long, id long, vector array<double>, least double"),
                              rows.select("id", "vector", _range_of(length, middle).alias("range")).mapInArrow(index, "slot long, id long, vector array<double>"),
                              k, score)
    return ranked(matches.union(queries.mapInArrow(in_sample, MATCHES)), k)


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest_neighbours(tables.read(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
