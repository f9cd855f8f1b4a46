"""Hard negatives and groups of similar embeddings against plain versions that compare all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import embedding_duplicates, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def made_up(random: np.random.Generator, size: int, spread: float) -> list[tuple]:
    """Vectors around a few centres, with copies, ties, unequal lengths and rows that take no part."""
    centres = random.normal(size=(6, 12))
    vectors = centres[random.integers(0, 6, size)] + random.normal(size=(size, 12)) * spread
    rows = [(i, [float(np.float32(x)) for x in v], int(random.integers(0, 3)), "clash") for i, v in enumerate(vectors)]
    rows += [(size + i, rows[3 * i][1], i % 3, None) for i in range(9)]  # copies
    odd = [None, [], [0.0] * 12, [1.0, None], [float("nan")] * 12, [float("inf"), 1.0], [1.0, 2.0], [2.0, 4.0]]
    return rows + [(size + 100 + i, v, 1, None) for i, v in enumerate(odd)] + [(size + 200, [1.0] * 12, None, None)]


def padded(vector: list) -> np.ndarray:
    return np.pad(np.array(vector, float), (0, 12 - len(vector)))


def finite(vector: list | None) -> bool:
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


@pytest.mark.parametrize(("candidates", "members"), [(4096, 256), (50, 7)])
def test_hard_negatives_are_those_of_a_full_comparison(spark, monkeypatch, candidates, members):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", candidates)
    monkeypatch.setattr(hard_negatives, "MEMBERS", members)
    monkeypatch.setattr(hard_negatives, "ANCHORS", members)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    rows = made_up(np.random.default_rng(3), 300, 0.4)
    frame = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0, positives=3, negatives=4)
    used = [(i, np.floor(padded(v) * 256), label) for i, v, label, _ in rows if finite(v) and label is not None]
    want = []
    for anchor, own, label in used:
        if anchor % 20 == 0:
            near = sorted((-int(own @ v), i, other) for i, v, other in used if i != anchor)
            for positive, p, _ in [n for n in near if n[2] == label][:3]:
                fits = [n for n in near if n[2] != label and 30 * -positive <= 100 * -n[0] <= 90 * -positive][:4]
                want += [(anchor, p, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    assert len(want) > 20 and sorted(map(tuple, got.collect())) == sorted(want)


def test_candidates_are_read_in_any_number_of_batches(spark):
    """Small Arrow batches cut the rows of a place anywhere, between its anchors as well."""
    frame = spark.createDataFrame(made_up(np.random.default_rng(7), 300, 0.4), SCHEMA)
    whole = sorted(hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0).collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert whole and sorted(hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_bounds_are_never_below_a_score():
    random = np.random.default_rng(4)
    members, candidates = random.normal(size=(20, 5)) + 1, random.normal(size=(400, 5))
    assert (members @ candidates.T <= np.linalg.norm(members, axis=1)[:, None] * hard_negatives.score_bounds(members, candidates)).all()


@pytest.mark.parametrize(("cell", "block"), [(8192, 2048), (40, 16)])
def test_groups_are_those_of_a_full_comparison(spark, monkeypatch, cell, block):
    monkeypatch.setattr(embedding_duplicates, "CELL", cell)
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rows = made_up(np.random.default_rng(5), 400, 0.22)
    got = {r["vec_id"]: r for r in embedding_duplicates.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    ids = [r[0] for r in rows]
    units = np.array([padded(v) / np.linalg.norm(padded(v)) if finite(v) and any(v) else np.zeros(12) for _, v, _, _ in rows])
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    for _ in ids:
        component = np.minimum(component, np.where(linked, component[None], 10**9).min(axis=1))
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(axis=1), component, strict=True)}


def test_links_at_the_threshold_are_found():
    """Pairs of random directions with a cosine just above the threshold, in a space cut into 1,024 cells."""
    random = np.random.default_rng(6)
    a, b = random.normal(size=(2, 20_000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.951 * a + np.sqrt(1 - 0.951**2) * b / np.linalg.norm(b, axis=1)[:, None]
    codes = embedding_duplicates.Codes.fit(a[:1000], 64, 10, 0.95)
    own, other = codes.turned(a), codes.turned(b)
    cuts = np.arange(10)
    apart = ((own[:, cuts] >= codes.cuts) != (other[:, cuts] >= codes.cuts)) & (
        np.minimum(np.abs(own[:, cuts] - codes.cuts), np.abs(other[:, cuts] - codes.cuts)) >= embedding_duplicates.ZONE * codes.spread)
    assert apart.any(axis=1).mean() < 0.005
    signs, kept = np.packbits(other >= 0, axis=1).view(np.int64), np.abs(other).sum(axis=1) / 8
    possible = [codes.possible(own[i: i + 1], signs[i: i + 1], kept[i: i + 1])[0, 0] for i in range(2000)]
    assert np.mean(possible) > 0.999


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 20 == 0).count() == 0
    assert embedding_duplicates.similar_groups(none).count() == 0
