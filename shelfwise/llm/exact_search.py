"""Exact top-k search by inner product with a table of distances to pivots.

The distances of every vector to the same pivots are computed once.  For a query the triangle
inequality then bounds its distance to a vector from below, by the largest difference of their
distances to any pivot, and so the inner product from above.  Vectors are evaluated in the order of that
bound until the k-th best score exceeds the next bound: no later vector can enter the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tables
from shelfwise.llm.vectors import MATCHES, best, match_in_blocks, matrix, merged, products, ranked, sample_of, usable, whole_products

PIVOTS = 48
#: Vectors evaluated between two looks at the bound.
STEP = 64
#: Vectors are dealt to slots of about this many, and each query is sent to all of them.
SLOT = 2048


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances to every pivot, and the squared length in the last column."""
    squares = (vectors**2).sum(axis=1)
    apart = squares[:, None] + (pivots**2).sum(axis=1) - 2 * products(vectors, pivots)
    return np.column_stack([np.sqrt(np.maximum(0, apart)), squares])


def search(own: np.ndarray, own_table: np.ndarray, others: np.ndarray, table: np.ndarray, ids: np.ndarray, k: int, least: float, inner: Callable = products) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best vectors for one query among those that score ``least`` at least."""
    apart = np.abs(table[:, :-1] - own_table[:-1]).max(axis=1, initial=0)
    bounds = (table[:, -1] + own_table[-1] - apart**2) / 2
    bounds += 1e-9 * (np.abs(bounds) + table[:, -1] + own_table[-1])  # rounding must not hide a match
    order = np.argsort(-bounds)
    bounds = bounds[order]
    found, scores = np.zeros(0, int), inner(others[:0], own[None])[:, 0]
    for at in range(0, len(order), STEP):
        if bounds[at] < least:
            break
        part = order[at: at + STEP]
        found, scores = np.append(found, part), np.append(scores, inner(others[part], own[None])[:, 0])
        keep = best(scores, ids[found], k)
        found, scores = found[keep], scores[keep]
        if len(scores) == k:
            least = max(least, scores[-1])
    return found[scores >= least], scores[scores >= least]


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, *, whole: bool = False, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row that ``is_query`` selects, the k rows of largest inner product.

    Gives ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  Rows with a null id
    and vectors that are null or hold null or non-finite components take no part; shorter vectors count as padded with
    zeros.  A row never finds its own id, and a repeated id is found once.  With ``whole``, components are whole numbers and
    scores are too, exact as long as they fit into 64 bits.
    """
    inner = whole_products if whole else products
    rows = merged(vectors.where(F.col(key).isNotNull() & usable(vector, zero=True)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query")))
    sample_ids, sample = sample_of(rows)
    shared = rows.sparkSession.sparkContext.broadcast((sample_ids, sample))

    def add_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, others = shared.value
        for batch in batches:
            own, own_ids = matrix(batch.column("vector")), batch.column("id").to_numpy()
            table = _distances(own, others[:PIVOTS])
            least = np.full(len(own), -np.inf)
            for i in np.flatnonzero(batch.column("query").to_numpy(zero_copy_only=False)):
                rest = ids != own_ids[i]
                scores = inner(own[i: i + 1], others)[0][rest]
                if len(at := best(scores, ids[rest], k)) == k:  # the result is at least as good as the best of the sample
                    least[i] = scores[at[-1]]
            offsets = pa.array(np.arange(len(own) + 1, dtype=np.int32) * table.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(table.ravel())), pa.array(least)],
                                             names=["id", "vector", "query", "table", "least"])

    def score(queries: pa.StructArray, candidates: pa.StructArray) -> tuple:
        q, c = queries.field("id").to_numpy(), candidates.field("id").to_numpy()
        own, others = matrix(queries.field("vector")), matrix(candidates.field("vector"))
        own_table, table, least = matrix(queries.field("table")), matrix(candidates.field("table")), queries.field("least").to_numpy()
        out = []
        for i in range(len(q)):
            rest = np.flatnonzero(c != q[i])
            at, scores = search(own[i], own_table[i], others[rest], table[rest], c[rest], k, least[i], inner)
            out.append((np.full(len(at), q[i]), c[rest[at]], scores))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    indexed = rows.mapInArrow(add_table, "id long, vector array<double>, query boolean, table array<double>, least double")
    slots_needed = -(-rows.count() // SLOT) or 1
    slots = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots_needed - 1).cast("long"))).alias("slot")
    queries = indexed.where("query").select(slots, "id", "vector", "table", "least")
    candidates = indexed.select(F.pmod(F.xxhash64("id"), F.lit(slots_needed)).alias("slot"), "id", "vector", "table")
    return ranked(match_in_blocks(queries, candidates, k, score, "query_id long, vec_id long, score long" if whole else MATCHES), k)


def scaled_embedding_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 best of all embeddings for every hundredth one, on components scaled to whole 1024ths."""
    scaled = tables.read(spark, source_dir, "embeddings").where(usable("embedding", zero=True)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("embedding"))
    return exact_top_k(scaled, F.col("vec_id") % 100 == 0, 10, whole=True)
