"""Groups of nearly equal embeddings, told apart by one bit per dimension.

Vectors are turned by a random rotation and each is coded by the signs of its components, with the
share of its length that the signs keep as a correction factor.  From a code and another vector follows an
unbiased estimate of their cosine, whose error has a known spread.  Only pairs whose estimate leaves room
for a cosine above the threshold are computed exactly.

Only vectors of the same cell are compared.  The first few rotated components cut space into cells
at their medians; a vector closer to a cut than two similar vectors usually lie apart there belongs to both
sides.  Equal vectors are one vector with a count.  Pairs never leave the task that finds them: it
hands on how many links each vector has and one link per vector to the smallest of its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shelfwise.llm import tables
from shelfwise.llm.components import connected_components
from shelfwise.llm.vectors import matrix, sample_of, usable
from shelfwise.session import work_root

#: Vectors that a cell should hold.
CELL = 8192
#: Vectors of a cell that are compared with as many others at a time.
BLOCK = 2048
#: Half the width of the zone around a cut that belongs to both sides, in standard deviations of the
#: distance between vectors at the threshold: one pair in 10,000 is separated by a cut.
ZONE = 1.5
#: Standard deviations by which an estimate may be too low.
DOUBT = 5.0
#: A value that more than one in this many rows hold is looked up in a broadcast table, which has no more rows than this.
FREQUENT = 1000


@dataclass
class Codes:
    """The rotation, and what follows from it for vectors at the threshold."""

    rotation: np.ndarray
    cuts: np.ndarray  # medians of the components that make the cells
    threshold: float

    @classmethod
    def fit(cls, sample: np.ndarray, dimensions: int, cells: int, threshold: float, seed: int = 7) -> Codes:
        size = -(-max(dimensions, 2) // 64) * 64  # codes fill whole numbers of 64 bits
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0][:dimensions]
        turned = _units(sample) @ rotation[: sample.shape[1]]
        return cls(rotation, np.median(turned, axis=0)[:cells] if len(sample) else np.zeros(0), threshold)

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        return _units(vectors) @ self.rotation[: vectors.shape[1]]

    @property
    def spread(self) -> float:
        """Standard deviation, in any direction, of the distance between two unit vectors at the threshold."""
        return math.sqrt(max(0.0, 2 - 2 * self.threshold) / self.rotation.shape[1])

    def cells(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and cell of every place where the vectors belong, and for each row the bits in which it lies on both sides."""
        above = turned[:, : len(self.cuts)] - self.cuts
        bits = 1 << np.arange(len(self.cuts), dtype=np.int64)
        both = np.abs(above) < ZONE * self.spread
        row, cell = np.arange(len(turned)), (above >= 0) @ bits
        for i, bit in enumerate(bits):
            twice = both[row, i]
            row, cell = np.append(row, row[twice]), np.append(cell, cell[twice] ^ bit)
        return row, cell, both @ bits

    def possible(self, turned: np.ndarray, codes: np.ndarray, kept: np.ndarray) -> np.ndarray:
        """Whether the cosine of each vector with each coded one can reach the threshold."""
        size = self.rotation.shape[1]
        signs = np.unpackbits(codes.view(np.uint8).reshape(len(codes), -1), axis=1).astype(np.float32) * 2 - 1
        estimate = turned.astype(np.float32) @ signs.T / (math.sqrt(size) * kept).astype(np.float32)
        error = math.sqrt(max(0.0, 1 - self.threshold**2) / (size - 1)) * np.sqrt(np.maximum(0, 1 - kept**2)) / kept
        return estimate >= self.threshold - DOUBT * error - 1e-5


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, initial=0)[:, None]
    vectors = vectors / np.where(largest > 0, largest, 1)  # squares of very large or small components stay finite
    lengths = np.linalg.norm(vectors, axis=1)[:, None]
    return vectors / np.where(lengths > 0, lengths, 1)


def _leaders(linked: np.ndarray, ids: np.ndarray, other_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column can reach over links."""
    most = np.iinfo(np.int64).max
    while True:
        reached = np.minimum(other_ids, np.where(linked, ids[:, None], most).min(axis=0))
        back = np.minimum(ids, np.where(linked, reached, most).min(axis=1))
        if (back == ids).all() and (reached == other_ids).all():
            return ids, other_ids
        ids, other_ids = back, reached


def _compare(codes: Codes, cell: int, left: pa.StructArray, right: pa.StructArray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """(id, links, leader) of vectors with a link between two blocks, or inside one."""
    within, right = right is None, left if right is None else right
    own, others = _units(matrix(left.field("vector"))), _units(matrix(right.field("vector"), len(codes.rotation)))
    stored = right.field("code").flatten().to_numpy().reshape(len(right), -1)
    linked = codes.possible(codes.turned(own), stored, right.field("kept").to_numpy())
    # Two vectors can share several cells; the one without the bits in which both lie on two sides counts.
    linked &= (left.field("both").to_numpy()[:, None] & right.field("both").to_numpy() & cell) == 0
    if within:
        linked = np.triu(linked | linked.T, 1)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return
    linked = linked[np.ix_(rows, columns)] & (own[rows] @ others[columns, : own.shape[1]].T >= codes.threshold)
    ids, other_ids = left.field("id").to_numpy()[rows], right.field("id").to_numpy()[columns]
    links = linked @ right.field("copies").to_numpy()[columns], left.field("copies").to_numpy()[rows] @ linked
    tied = linked | (ids[:, None] == other_ids) if within else linked
    for i, n, leader in zip((ids, other_ids), links, _leaders(tied, ids, other_ids), strict=True):
        yield i[n > 0], n[n > 0], leader[n > 0]


def link_vectors(vectors: DataFrame, codes: Codes) -> DataFrame:
    """(id, links, leader) for different vectors (``id``, ``copies``, ``vector``); an id can stand in several rows.

    ``links`` counts copies of similar vectors; ``leader`` is a smaller or equal id of the same group, and all leaders
    together connect the group.
    """
    kind = vectors.schema["vector"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = codes.turned(matrix(batch.column("vector")))
            row, cell, both = codes.cells(turned)
            signs = np.packbits(turned >= 0, axis=1).view(np.int64)
            offsets = pa.array(np.arange(len(signs) + 1, dtype=np.int32) * signs.shape[1])
            rows = pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(both), pa.ListArray.from_arrays(offsets, pa.array(signs.ravel())),
                 pa.array(np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1]))],
                names=["id", "copies", "vector", "both", "code", "kept"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(cell), *rows.columns], names=["cell", *rows.schema.names])

    fields = ["id", "copies", "vector", "both", "code", "kept"]
    placed = vectors.select("id", "copies", "vector").mapInArrow(index, f"cell long, id long, copies long, vector {kind}, both long, code array<long>, kept double")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = (placed.join(F.broadcast(sizes), "cell").groupBy("cell", "parts", F.pmod(F.xxhash64("id"), "parts").alias("part"))
              .agg(F.collect_list(F.struct(*fields)).alias("rows")))
    # Every block meets itself and the later ones of its cell, each in a place of its own.
    first = blocks.select("cell", F.explode(F.sequence("part", F.col("parts") - 1)).alias("other"), "part", F.col("rows").alias("left"))
    pairs = first.join(blocks.select("cell", F.col("part").alias("other"), F.col("rows").alias("right")), ["cell", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, left, right, same in zip(*(batch.column(c) for c in ("cell", "left", "right", "same")), strict=True):
                for found in _compare(codes, cell.as_py(), left.values, None if same.as_py() else right.values):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["id", "links", "leader"])

    return pairs.select("cell", "left", "right", (F.col("part") == F.col("other")).alias("same")).mapInArrow(run, "id long, links long, leader long")


def similar_groups(vectors: DataFrame, threshold: float = 0.95, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``, ``component_id`` is the smallest id reachable
    over such links, and ``kept`` marks the row that bears it.  No pair below the threshold is linked; one above it is
    missed with a probability of about one in 10,000 per cut of the cells, one cut per doubling of the table beyond ``CELL``.

    Ids are whole numbers and different from each other.  Vectors that are null, all zero, or hold null or non-finite components
    link with nothing, and so do rows without an id; shorter vectors count as padded with zeros.
    """
    work_root(vectors.sparkSession)
    single = vectors.schema[vector].dataType == ArrayType(FloatType(), vectors.schema[vector].dataType.containsNull)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>" if single else "array<double>").alias("vector"))
    fine = F.col("id").isNotNull() & usable("vector", zero=False)
    value = [F.xxhash64("vector").alias("value"), F.xxhash64(F.lit(1), "vector").alias("value2")]
    different = (rows.where(fine).groupBy(*value).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                 .checkpoint())
    counts = different.agg(F.count("*").alias("n"), F.sum("copies").alias("rows"), F.max(F.size("vector")).alias("size")).first()
    _, sample = sample_of(different)
    cuts = max(0, math.ceil(math.log2(max(1, counts["n"]) / CELL)))
    found = link_vectors(different, Codes.fit(sample, counts["size"] or 1, cuts, threshold)).checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("leader").alias("b"))).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    results = different.drop("vector").join(links, "id", "left").join(groups, "id", "left").select(
        "value", "value2", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    # Values that very many rows share are few, so these rows need no shuffle.
    often = F.col("copies") * FREQUENT > (counts["rows"] or 0)
    named = rows.where(fine).select("id", *value)
    frequent = results.where(often).drop("copies")
    looked_up = named.join(F.broadcast(frequent), ["value", "value2"])
    others = named.join(F.broadcast(frequent), ["value", "value2"], "left_anti").join(results.where(~often).drop("copies"), ["value", "value2"])
    alone = rows.where(~fine).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    whole = looked_up.unionByName(others).select("id", "n_links", "component_id").unionByName(alone)
    return whole.select(F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all embeddings with a cosine of 0.95 or more, whatever their labels."""
    return similar_groups(tables.read(spark, source_dir, "embeddings"))
