"""Exact near-duplicate groups of texts: all pairs whose word shingles are similar enough, joined into components.

Texts are points of the Jaccard metric space of their shingle sets.  The join goes from coarse to fine:

1. A set that has too many shingles of its own cannot be close to any other.  Shingles below a fixed
   hash bound are counted over all texts; most texts are ruled out by them alone.
2. What is left falls into regions: sets that share one of their rarest shingles.  Every close pair
   shares one, so it lies inside a region.
3. In a large region pivots create Voronoi cells: a set belongs to its nearest pivot and, within the
   cell, to a band of distances from it.  By the triangle inequality two close sets have almost equal distances
   to every pivot, so a band meets only the bands inside that window, and boundary sets are copied there.
   Cells that are still large are split again into blocks, which join pair by pair.
4. Blocks compare their sets exactly, and the links found make up the components.

No step gathers a group of unbounded size: counts are combined before they are shuffled, and a
block pair holds a bounded number of sets however large the region is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shelfwise.llm import tables
from shelfwise.llm.components import connected_components
from shelfwise.llm.shingles import WORDS, shingle_sets
from shelfwise.session import work_root

#: Least similarity in percent.
SIMILARITY = 80
#: Shingles whose hash lies below this share of all hashes are counted over all texts.
COUNTED = 0.28
#: Bits of a hash that are shuffled where shingles are only counted or matched up.
HASH_BITS = 48
PIVOTS = 4
#: Sets in a block; a region of no more is one block.
BLOCK_SETS = 96
#: Texts hashed at once.
BATCH = 256


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(_signed(np.concatenate([*arrays, np.zeros(0, np.uint64)]))))


def _signatures(words: int):
    """Number every row; give its set's size and fingerprint and the shingles that are counted."""
    bound = np.uint64(int(COUNTED * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                sets = shingle_sets([t or "" for t in batch.column("text").to_pylist()], words)
                prints = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(sets))), batch.column("key"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(prints, pa.binary()), _lists([s[: np.searchsorted(s, bound)] for s in sets])],
                    names=["row", "key", "n", "print", "counted"])
                row += len(sets)

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                sets = shingle_sets([t or "" for t in batch.column("text").to_pylist()], words)
                prints = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(prints, pa.binary()), _lists(sets)], names=["print", "shingles"])

    return run


def _short(hashed: Column) -> Column:
    """The leading bits of a hash.  Two shingles that fall together only look more frequent than they are."""
    return F.shiftrightunsigned(hashed, 64 - HASH_BITS)


def _least_overlap(n: Column, similarity: int) -> Column:
    """Shingles that a set of n must share with any set that is close to it."""
    return F.floor((n * similarity + 99) / 100)


def _sets_of(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [x.values.to_numpy(zero_copy_only=False) for x in column]


@F.arrow_udf(ArrayType(DoubleType()))
def _distances(shingles: pa.Array, pivots: pa.Array) -> pa.Array:
    """Jaccard distances of a set to each pivot of its region."""
    out = []
    for own, others in zip(shingles, pivots, strict=True):
        a, row = own.values.to_numpy(zero_copy_only=False), []
        for other in others:
            b = other.values.to_numpy(zero_copy_only=False)
            shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
            row.append(1 - shared / (len(a) + len(b) - shared))
        out.append(row)
    return pa.array(out, pa.list_(pa.float64()))


def close_pairs(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """(i, j) with i < j of all sets whose similarity is at least so many percent, by exact counts."""
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared_by = np.bincount(column)
    renumbered = np.cumsum(shared_by > 1) - 1
    keep = shared_by[column] > 1
    row, column = row[keep], renumbered[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    width = 4096  # shingles at once
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.argwhere(np.triu(100 * common >= similarity * union, 1))


def _link(similarity: int):
    """Links inside one pair of blocks, as few as connect what is close."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("row").to_numpy()
        order = np.argsort(ids)
        sets = _sets_of(table.column("shingles"))
        root = np.arange(len(ids))
        for i, j in close_pairs([sets[k] for k in order], similarity):
            a, b = root[i], root[j]
            if a != b:
                root[root == max(a, b)] = min(a, b)
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[order][linked], "b": ids[order][root[linked]]})

    return run


def near_duplicate_groups(texts: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY,
                          words: int = WORDS) -> DataFrame:
    """Per row of ``texts``: its key, ``n_shingles`` and ``component_id``, the smallest key it is linked with.

    Two texts link when 100 * shared shingles >= ``similarity`` * all shingles of both.  A text of fewer
    words than a shingle counts as one shingle; null texts and texts without words have none, link with nothing
    and are components of their own.  Repeated rows each get a row; other columns are not read.
    """
    work_root(texts.sparkSession)
    source = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = texts.schema[key].dataType.simpleString()
    rows = source.mapInArrow(_signatures(words), f"row long, key {kind}, n long, print binary, counted array<long>").checkpoint()

    # 1. Sets with more shingles of their own than a close pair allows are out.
    # Cut-off hashes can only make a shingle look shared, which keeps a set in.
    own = (rows.select("row", F.explode("counted").alias("hash")).groupBy(_short("hash").alias("shingle"))
           .agg(F.min("row").alias("row"), F.count("*").alias("sets")).where("sets = 1").groupBy("row").agg(F.count("*").alias("own")))
    left = (rows.where("n > 0").select("row", "n", "print").join(own, "row", "left")
            .where(F.coalesce("own", F.lit(0)) <= F.col("n") - _least_overlap(F.col("n"), similarity)))
    classes = left.groupBy("print").agg(F.min("row").alias("row"), F.first("n").alias("n")).checkpoint()
    wanted = rows.select("row", "key").join(classes, "row").select("key").checkpoint()
    maybe, _ = tables.split_by_keys(source, "key", wanted)
    wanted = wanted.withColumnRenamed("key", "wanted")
    sets = (maybe.join(wanted, maybe["key"].eqNullSafe(wanted["wanted"]), "left_semi").mapInArrow(_full_sets(words), "print binary, shingles array<long>")
            .dropDuplicates(["print"]).join(classes, "print").select("row", "n", "shingles").checkpoint())

    # 2. Regions: sets that share one of their rarest shingles.  Unshared ones come first and use up places.
    members = sets.select("row", F.explode("shingles").alias("hash")).select("row", _short("hash").alias("shingle"))
    shared = members.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    rarity = F.shiftleft(F.least("sets", F.lit(2**15 - 1)), HASH_BITS).bitwiseOR(F.col("shingle"))  # orders by count, then by hash
    own_shared = members.join(shared, "shingle").groupBy("row").agg(F.sort_array(F.collect_list(rarity)).alias("shared"))
    places = F.col("n") - _least_overlap(F.col("n"), similarity) + 1 - (F.col("n") - F.size("shared"))
    meeting = (own_shared.join(sets.select("row", "n"), "row").where(places > 0)
               .select("row", F.explode(F.slice("shared", F.lit(1), places.cast("int"))).alias("shingle")).checkpoint())
    firsts = meeting.groupBy("shingle").agg(F.min("row").alias("b"))
    regions = connected_components(meeting.join(firsts, "shingle").select(F.col("row").alias("a"), "b")).withColumnRenamed("component", "region")
    sizes = regions.groupBy("region").agg(F.count("*").alias("size"))
    placed = regions.withColumnRenamed("node", "row").join(sizes, "region").checkpoint()
    small = sets.join(placed.where(F.col("size") <= BLOCK_SETS), "row").select("region", "row", "shingles")
    links = small.groupBy("region").applyInArrow(_link(similarity), "a long, b long")
    placed = sets.join(placed.where(F.col("size") > BLOCK_SETS), "row").select("region", "row", "shingles")

    # 3. In large regions, Voronoi cells around pivots, cut into bands of distances and blocks of bounded size.
    chosen = placed.groupBy("region").agg(*(F.min(F.struct(F.xxhash64("row", F.lit(i)).alias("h"), "row")).alias(f"p{i}") for i in range(PIVOTS)))
    chosen = chosen.select("region", F.explode(F.array_distinct(F.array(*(F.col(f"p{i}.row") for i in range(PIVOTS))))).alias("row"))
    pivots = chosen.join(sets.select("row", "shingles"), "row").groupBy("region").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row", "shingles"))), lambda p: p["shingles"]).alias("pivots"))
    window = 1 - similarity / 100
    nearest = F.array_min("distances")
    cells = (placed.join(pivots, "region").withColumn("distances", _distances("shingles", "pivots"))
             .withColumn("cell", F.array_position("distances", nearest)).withColumn("band", F.floor(nearest / window))
             .select("row", "region", "shingles", "distances", "cell", "band"))
    cells = cells.checkpoint()
    sizes = cells.groupBy("region", "cell", "band").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    blocks = (cells.join(sizes, ["region", "cell", "band"])
              .withColumn("block", F.struct("cell", "band", F.pmod(F.xxhash64("row"), F.col("blocks")).alias("part"))))
    ranges = blocks.groupBy("region", "block").agg(*(f(F.get("distances", F.lit(i))).alias(f"{name}{i}") for i in range(PIVOTS) for name, f in (("low", F.min), ("high", F.max))))
    other = ranges.toDF(*(c if c == "region" else f"{c}_2" for c in ranges.columns))
    near = F.col("block") <= F.col("block_2")
    for i in range(PIVOTS):  # close sets have distances to a pivot that differ by the window at most
        gap = F.greatest(F.col(f"low{i}") - F.col(f"high{i}_2"), F.col(f"low{i}_2") - F.col(f"high{i}"))
        near &= F.coalesce(gap <= window + 1e-9, F.lit(True))
    pairs = ranges.join(other, "region").where(near).select("region", F.col("block").alias("one"), F.col("block_2").alias("two"))
    sides = pairs.withColumn("block", F.explode(F.array_distinct(F.array("one", "two"))))

    # 4. Exact links, and what they connect.
    blockwise = (blocks.select("region", "block", "row", "shingles").join(sides, ["region", "block"])
                 .groupBy("region", "one", "two").applyInArrow(_link(similarity), "a long, b long"))
    linked = connected_components(links.union(blockwise))

    to_class = rows.select("row", "print").join(classes.select("print", F.col("row").alias("node")), "print")
    groups = (to_class.join(linked, "node", "left").select("row", F.coalesce("component", "node").alias("component")))
    keyed = rows.select("row", "key", "n").join(groups, "row", "left").withColumn("component", F.coalesce("component", "row"))
    least = keyed.groupBy("component").agg(F.min("key").alias("component_id"))
    return keyed.join(least, "component").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_each(texts: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """``texts`` with one row of every near-duplicate group, that of the smallest key; all else is kept as it is.

    Rows are told apart by key and text, so different texts under one repeated key are judged each.
    """
    own, stays = tables.unused(texts, "key", "kept")
    hashed = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    filled = F.coalesce(F.col(key), F.lit("0").cast(texts.schema[key].dataType))
    keyed = texts.withColumn(own, F.struct(F.col(key).isNull().alias("missing"), filled.alias("key"), hashed.alias("hash")))
    groups = near_duplicate_groups(keyed, key=own, text=text, similarity=similarity)
    states = groups.groupBy(own).agg(F.count("*").alias("rows"), F.max(F.col(own) == F.col("component_id")).alias(stays))
    doubtful = states.where((F.col("rows") > 1) | ~F.col(stays)).select(own, stays).checkpoint()
    maybe, sure = tables.split_by_keys(keyed, own, doubtful)
    judged = maybe.join(doubtful, own, "left").where(F.coalesce(stays, F.lit(True))).drop(stays)
    return sure.unionByName(judged.dropDuplicates([own])).drop(own)


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(tables.read(spark, source_dir, "documents"))
