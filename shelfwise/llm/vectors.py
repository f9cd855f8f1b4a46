"""Comparing query vectors with many others in blocks.

Both sides are dealt to slots.  The vectors of a slot are packed into blocks of bounded size, and
every block of queries meets every block of candidates of its slot, so a slot with very many
vectors becomes more blocks, not a larger task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import split_by_keys

BLOCK = 512
#: Vectors that every query is compared with first, chosen by the hash of their id.
SAMPLE = 1024
#: Matches that a task keeps to leave out those that better ones have overtaken.
KEPT = 500_000
MATCHES = "query_id long, vec_id long, score double"


def usable(vector: str, *, zero: bool) -> Column:
    """True for vectors without a null or non-finite component; all-zero ones only where ``zero`` allows."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fine = F.col(vector).isNotNull() & ~bad
    return F.coalesce(fine if zero else fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def merged(rows: DataFrame) -> DataFrame:
    """Rows that are equal but for ``query`` as one, a query if any of them is.

    Only rows that may share their id with others are shuffled.
    """
    repeated = rows.groupBy("id").count().where("count > 1").select("id")
    some, single = split_by_keys(rows, "id", repeated)
    return single.unionByName(some.groupBy(*(c for c in rows.columns if c != "query")).agg(F.max("query").alias("query")))


def matrix(lists: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows of a matrix, shorter ones padded with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def sample_of(vectors: DataFrame, size: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of at most ``size`` vectors (columns ``id``, ``vector``)."""
    rows = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(size).toArrow()
    return rows["id"].to_numpy(), matrix(rows["vector"].combine_chunks()) if len(rows) else np.zeros((0, 1))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the highest scores of k different ids, ties to the smaller id."""
    take = k
    while True:
        if len(scores) > take:
            least = np.partition(scores, len(scores) - take)[len(scores) - take]
            at = np.flatnonzero(scores >= least)
        else:
            at = np.arange(len(scores))
        at = at[np.lexsort((ids[at], -scores[at]))]
        first = np.sort(np.unique(ids[at], return_index=True)[1])
        if len(first) >= k or len(at) == len(scores):
            return at[first[:k]]
        take *= 4  # repeated ids took some of the places


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows; rows of unequal length count as padded with zeros."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers in the fastest type that holds them exactly; they must fit into 64 bits."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return products(a.astype(kind, copy=False), b.astype(kind, copy=False))


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, exact as long as they fit into 64 bits."""
    return exact_products(a, b).astype(np.int64)


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    sizes = rows.groupBy("slot").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    fields = [c for c in rows.columns if c != "slot"]
    return (rows.join(sizes, "slot").groupBy("slot", F.pmod(F.xxhash64("id"), "parts").alias("part"))
            .agg(F.collect_list(F.struct(*fields)).alias(name)).drop("part"))


def k_best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of query ids, candidate ids and scores: the k best of each query, every pair once, ties to the smaller id."""
    queries, ids, scores = found
    order = np.lexsort((-scores, ids, queries))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(queries[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[new]
    order = order[np.lexsort((ids[order], -scores[order], queries[order]))]
    place = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
    return [x[order[place < k]] for x in found]


def match_in_blocks(queries: DataFrame, candidates: DataFrame, k: int, score: Callable[[pa.StructArray, pa.StructArray], tuple],
                    matches: str = MATCHES) -> DataFrame:
    """Matches of the queries and candidates that share a ``slot``: at least each query's k best.

    ``score`` takes the rows of a query block and of a candidate block (all columns but ``slot``) and
    returns query ids, candidate ids and scores.  A task hands on no more than k matches of a query, as long as it can keep
    ``KEPT`` of them.
    """
    pairs = _blocks(queries, "queries").join(_blocks(candidates, "candidates"), "slot").select("queries", "candidates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, waiting, size = None, [], 0

        def merged_matches() -> list[np.ndarray]:
            return k_best([np.concatenate(x) for x in zip(*([kept] if kept else []), *waiting, strict=True)], k)

        for batch in batches:
            for q, c in zip(batch.column("queries"), batch.column("candidates"), strict=True):
                waiting.append(score(q.values, c.values))
                size += len(waiting[-1][0])
                if size > KEPT:
                    kept, waiting, size = merged_matches(), [], 0
                    if len(kept[0]) > KEPT:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in kept], names=["query_id", "vec_id", "score"])
                        kept = None
        if kept or waiting:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged_matches()], names=["query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, matches)


def ranked(matches: DataFrame, k: int) -> DataFrame:
    """The k best matches of every query with their ``rank``; a pair that was found repeatedly counts once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
