"""Hard negatives for training embeddings, from candidate lists that similar anchors share.

Anchors (queries) are clustered by direction.  No member of a cluster can score higher with a candidate than
the angle between the candidate and the centre, less the widest angle of a member, allows.  The
candidates are sorted by that bound once per cluster, and its members walk the same list together until the next
bound is below what they still look for: nothing later can enter their results.

A first walk finds each anchor's positives, the best rows of its own label; a second finds
the rows of other labels whose score lies within given shares of a positive's.

Tasks hold a bounded number of anchors and read candidates batch by batch, so neither side has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.vectors import exact_products, k_best, matrix, merged, sample_of, usable
from shelfwise.session import work_root

#: Anchors of a cluster that walk together; a larger cluster is cut.
MEMBERS = 256
#: Anchors that a task holds.
ANCHORS = 32_768
#: Candidates that a task reads at least, where there are so many, and the most parts that candidates are dealt to: every
#: part gives results of its own for each anchor.
CANDIDATES = 16_384
MOST_PARTS = 64
#: Clusters are fitted on a sample of anchors, so their number has a bound.
MOST_CLUSTERS = 64
#: Candidates that a walk scores first; every further step is twice as long.
STEP = 256
#: Bounds of a score range that is open.
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def _directions(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None]


def fit_centres(anchors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Directions around which the anchors gather (k-means by angle)."""
    anchors = _directions(anchors)
    centres = anchors[:clusters]
    for _ in range(rounds):
        nearest = (anchors @ centres.T).argmax(axis=1)
        sums = np.stack([anchors[nearest == i].sum(axis=0) for i in range(len(centres))])
        centres = np.where(np.abs(sums).sum(axis=1)[:, None] > 0, _directions(sums), centres)
    return centres


def score_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate the most that it can score with any member, per unit of the member's length."""
    centre = _directions(_directions(members).sum(axis=0)[None])[0]

    def angles(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(vectors @ centre / np.where(lengths > 0, lengths, 1), -1, 1))

    lengths, own = _lengths(candidates), _lengths(members)
    real = own > 0  # a zero vector scores 0 with everything
    apart = np.maximum(0, angles(candidates, lengths) - angles(members, own)[real].max(initial=0))
    return lengths * (np.cos(apart) + 1e-7)  # rounding must not hide a match


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


class Search:
    """The best candidates so far for some anchors of a cluster, in each of their score ranges."""

    def __init__(self, members: pa.RecordBatch, labels: np.ndarray, k: int, same_label: bool):
        self.k, self.same_label, self.labels = k, same_label, labels
        self.vectors, self.ids = matrix(members.column("vector")), members.column("id").to_numpy()
        self.lengths = _lengths(self.vectors)
        ranges = members.column("ranges")
        sizes = np.diff(ranges.offsets.to_numpy())
        there = np.arange(sizes.max(initial=0)) < sizes[:, None]
        # By member and range: which one it is, its highest score, and the least that may still enter its results.
        self.of, self.high, self.least = (np.full(there.shape, none) for none in (0, LEAST, MOST))
        for values, name in ((self.of, "of"), (self.high, "high"), (self.least, "low")):
            values[there] = ranges.flatten().field(name).to_numpy()
        self.needed = self.least.min(axis=1)
        self.found, self.waiting = [np.zeros(0, np.int64)] * 3, []  # numbers of ranges, candidates, scores

    def walk(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        own, others = self.vectors, vectors
        width = min(own.shape[1], others.shape[1])  # the rest meets zeros
        own, others = own[:, :width], others[:, :width]
        bounds = score_bounds(own, others)
        order = np.argsort(-bounds, kind="stable")
        at, step = 0, STEP
        while at < len(order):
            # Bounds of all later candidates are lower still.
            active = np.flatnonzero(self.lengths * bounds[order[at]] >= self.needed)
            if not len(active):
                break
            part = order[at: at + step]
            scores = exact_products(own[active], others[part])
            hits = np.flatnonzero(scores >= self.needed[active, None].astype(scores.dtype))
            m, c = np.divmod(hits, len(part))
            scores, m, c = scores.ravel()[hits].astype(np.int64), active[m], part[c]
            fits = ((self.labels[m] == labels[c]) == self.same_label) & (self.ids[m] != ids[c])
            self._add(m[fits], ids[c[fits]], scores[fits])
            at, step = at + len(part), 2 * step

    def _add(self, members: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for r in range(self.of.shape[1]):
            inside = (scores >= self.least[members, r]) & (scores <= self.high[members, r])
            self.waiting.append((members[inside] * self.of.shape[1] + r, ids[inside], scores[inside]))
        if sum(len(w[0]) for w in self.waiting) > self.k * self.of.size:
            self._merge()

    def _merge(self) -> None:
        self.found = k_best([np.concatenate(x) for x in zip(self.found, *self.waiting, strict=True)], self.k)
        self.waiting = []
        counts = np.bincount(self.found[0], minlength=self.of.size)
        full = np.flatnonzero(counts == self.k)
        self.least.flat[full] = self.found[2][np.cumsum(counts)[full] - 1]
        self.needed = self.least.min(axis=1)

    def results(self) -> pd.DataFrame:
        self._merge()
        ranges, ids, scores = self.found
        return pd.DataFrame({"anchor_id": self.ids[ranges // self.of.shape[1]], "of": self.of.flat[ranges], "id": ids, "score": scores})


class _Searches:
    """The searches of all anchors that a task holds."""

    def __init__(self, anchors: list[pa.RecordBatch], members: int, k: int, same_label: bool):
        rows = pa.concat_batches(anchors)
        rows = rows.take(pc.sort_indices(rows, [("cluster", "ascending"), ("id", "ascending")]))
        self.labels = pc.unique(rows.column("label"))
        labels, clusters = self._numbered(rows.column("label")), rows.column("cluster").to_numpy()
        self.repeated = pc.count_distinct(rows.column("id")).as_py() < len(rows)
        cuts = [at for a, b in pairwise([0, *(np.flatnonzero(np.diff(clusters)) + 1).tolist(), len(rows)]) for at in range(a, b, members)]
        self.searches = [Search(rows.slice(a, b - a), labels[a:b], k, same_label) for a, b in pairwise([*cuts, len(rows)])]

    def _numbered(self, labels: pa.Array) -> np.ndarray:
        """Numbers of labels, -1 for those that no anchor has."""
        return pc.fill_null(pc.index_in(labels, value_set=self.labels), -1).to_numpy(zero_copy_only=False)

    def walk(self, candidates: pa.RecordBatch) -> None:
        vectors, ids, labels = matrix(candidates.column("vector")), candidates.column("id").to_numpy(), self._numbered(candidates.column("label"))
        for search in self.searches:
            search.walk(vectors, ids, labels)

    def results(self) -> Iterator[pa.RecordBatch]:
        found = pd.concat([s.results() for s in self.searches])
        if self.repeated:  # anchors of one id share their results
            found = found.groupby(["anchor_id", "of", "id"], as_index=False).max()
        yield pa.RecordBatch.from_pandas(found, preserve_index=False)


def _search(anchors: DataFrame, rows: DataFrame, sizes: dict[str, int], k: int, *, same_label: bool) -> DataFrame:
    """(anchor_id, of, rank, id, score): the k best rows in each of the anchors' score ranges, with or without their label.

    Anchors are dealt to bands and candidates to parts; every band meets every part in one place, where the anchors come first.
    """
    bands, parts = -(-sizes["anchors"] // ANCHORS) or 1, min(MOST_PARTS, -(-sizes["rows"] // CANDIDATES)) or 1
    most = MEMBERS

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    members = anchors.select(each(parts).alias("part"), dealt(bands).alias("band"), F.lit(0).alias("kind"), "id", "label", "vector", "cluster", "ranges")
    others = rows.select(dealt(parts).alias("part"), each(bands).alias("band"), F.lit(1).alias("kind"), "id", "label", "vector",
                         F.lit(None).cast("long").alias("cluster"), F.lit(None).cast(anchors.schema["ranges"].dataType).alias("ranges"))
    both = members.unionByName(others).withColumn("place", F.col("band") * parts + F.col("part")).drop("band", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, waiting, searches = None, [], None
        for batch in batches:
            places, kinds = batch.column("place").to_numpy(), batch.column("kind").to_numpy()
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(places) | np.diff(kinds)) + 1).tolist(), len(places)]):
                if places[a] != place:
                    if searches:
                        yield from searches.results()
                    place, waiting, searches = places[a], [], None
                if kinds[a] == 0:
                    waiting.append(batch.slice(a, b - a))
                    continue
                if waiting:
                    waiting, searches = [], _Searches(waiting, most, k, same_label)
                if searches:
                    searches.walk(batch.slice(a, b - a))
        if searches:
            yield from searches.results()

    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "id")
    found = (both.repartitionById(bands * parts, F.col("place")).sortWithinPartitions("place", "kind")
             .mapInArrow(run, "anchor_id long, of long, id long, score long"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256,
                        key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For every anchor and each of its ``positives`` nearest rows of the same label, the nearest rows of other labels.

    Negatives score between the two percentages ``share`` of the positive's score.  Scores are inner products of the
    components times ``scale``, rounded down: whole numbers, which compare exactly; they must fit into 64 bits.
    Gives anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; ties go to the smaller id.

    Rows with a null id, label or vector, or a null or non-finite component take no part; shorter vectors count as padded
    with zeros.  Repeated rows count once and a row is never its own positive.  Other columns are ignored.
    """
    work_root(rows.sparkSession)
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    fine = F.col(key).isNotNull() & F.col(label).isNotNull() & usable(vector, zero=True)
    rows = merged(rows.where(fine).select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), whole.alias("vector"),
                                          F.coalesce(is_anchor, F.lit(False)).alias("query")))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("query").alias("anchors")).first().asDict()
    _, sample = sample_of(rows.where("query"))
    centres = fit_centres(sample, min(MOST_CLUSTERS, -(-counts["anchors"] // MEMBERS))) if len(sample) else np.zeros((1, 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column("vector"))
            width = min(own.shape[1], centres.shape[1])
            cluster = (own[:, :width] @ centres[:, :width].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster)], names=["id", "label", "vector", "cluster"])

    anchors = rows.where("query").select("id", "label", "vector").mapInArrow(assign, "id long, label string, vector array<long>, cluster long")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("of"), F.lit(LEAST).alias("low"), F.lit(MOST).alias("high")))
    near = _search(anchors.withColumn("ranges", everything), rows, counts, positives, same_label=True).select(
        F.col("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low, high = F.ceil(F.col("positive_score") * share[0] / 100), F.floor(F.col("positive_score") * share[1] / 100)
    ranges = near.where(low <= high).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("of"), low.cast("long").alias("low"), high.cast("long").alias("high"))).alias("ranges"))
    far = _search(anchors.join(ranges, "id"), rows, counts, negatives, same_label=False)
    return far.withColumnRenamed("of", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
