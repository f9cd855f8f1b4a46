"""Near duplicates, vector searches and the pipeline, against brute-force versions on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import exact_search, nearest, near_duplicates, tables
from shelfwise.llm.components import connected_components


def brute_force_groups(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up families of edited copies, one of them larger than a block, and odd rows."""
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(3000)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "short text"), (3, "Short  TEXT"), (4, " ")]
    for size in (1, 2, 5, 140, 1, 3):
        base = list(random.choice(words, 60))
        for _ in range(size):
            copy = base.copy()
            for place in random.integers(0, 60, random.integers(0, 4)):
                copy[place] = str(random.choice(words))
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_groups_equal_brute_force(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id long, text string").withColumn("row", F.lit("clash"))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(frame).collect()}
    assert got == brute_force_groups(texts)


def test_one_row_of_each_group_stays(spark, texts):
    frame = spark.createDataFrame([*texts, *texts[-3:], (7, "another text under a repeated key")], "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(frame)
    assert kept.count() == len(set(brute_force_groups(texts).values())) + 1 and kept.columns == ["doc_id", "text"]
    assert near_duplicates.keep_one_of_each(frame.limit(0)).count() == 0


def test_text_keys_and_columns_of_any_name_stay(spark):
    rows = [("b", "one two three four five six", 1, 2, "x"), ("a", "one two three four five six", 3, 4, "y"), (None, None, 5, 6, "z")]
    frame = spark.createDataFrame(rows, "doc_id string, text string, kept int, key int, _key string")
    assert sorted(map(tuple, near_duplicates.keep_one_of_each(frame).collect()), key=str) == sorted(rows[1:], key=str)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors with ties, a frequent copy, and ones that must take no part."""
    random = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(random.normal(size=8), 2)]) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 2100)]
    odd = [(3000, None), (3001, [1.0, None] + [0.0] * 6), (3002, [float("nan")] * 8), (3003, [float("inf")] * 8)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def brute_force_matches(rows, step: int, k: int) -> dict[int, list[int]]:
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i in np.flatnonzero(ids % step == 0):
        scores = matrix @ matrix[i]
        out[int(ids[i])] = [int(ids[j]) for j in np.lexsort((ids, -np.round(scores, 9))) if j != i][:k]
    return out


def test_exact_search_equals_brute_force(vectors):
    rows, frame = vectors
    whole = frame.withColumn("embedding", F.transform("embedding", lambda x: F.round(x * 100)))
    found = exact_search.exact_top_k(whole, F.col("vec_id") % 100 == 0, 10).orderBy("query_id", "rank").toPandas()
    got = found.groupby("query_id")["vec_id"].apply(list).to_dict()
    assert got == brute_force_matches(rows, 100, 10)


def test_approximate_search_finds_nine_in_ten(vectors):
    rows, frame = vectors
    got = nearest.nearest_neighbours(frame, F.col("vec_id") % 100 == 0, 20).toPandas().groupby("query_id")["vec_id"].apply(set)
    want = brute_force_matches(rows, 100, 20)
    assert np.mean([len(got[i] & set(w)) / 20 for i, w in want.items()]) >= 0.9


@pytest.mark.parametrize("longest", [1.0, 50.0])
def test_recall_does_not_depend_on_a_few_long_vectors(spark, longest):
    """Far more vectors than the first sample holds, of different lengths, and three that are much longer."""
    random = np.random.default_rng(9)
    vectors = random.normal(size=(12_000, 24)) * random.uniform(0.5, 1.5, (12_000, 1))
    vectors[:3] *= longest
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(frame, F.col("vec_id") % 200 == 7, 20).toPandas().groupby("query_id")["vec_id"].apply(set)
    found = []
    for i in range(7, len(rows), 200):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        found.append(len(got[i] & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert np.mean(found) >= 0.9


def test_large_whole_scores_are_exact(spark):
    """Made-up components so large that sums of doubles would round."""
    rows = [(i, [float(3**17 + i), float(3**17 - 2 * i), 1.0]) for i in range(40)]
    found = exact_search.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 5, whole=True)
    whole = {i: [int(x) for x in v] for i, v in rows}
    want = sorted(((-sum(a * b for a, b in zip(whole[0], v, strict=True)), i) for i, v in whole.items() if i))[:5]
    assert [(r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(i, -s) for s, i in want]


def test_few_vectors_are_all_found(vectors):
    _, frame = vectors
    few = frame.where("vec_id < 5 or vec_id >= 3000")
    for found in (nearest.nearest_neighbours(few, F.col("vec_id") == 0, 20), exact_search.exact_top_k(few, F.col("vec_id") == 0, 20)):
        assert {r["vec_id"] for r in found.collect()} == {1, 2, 3, 4}


@pytest.mark.parametrize("search", [nearest.nearest_neighbours, exact_search.exact_top_k])
def test_repeated_ids_take_one_place_each(spark, search):
    rows = [(i, [1.0, float(i)]) for i in range(12) for _ in range(10)]
    rows += [(11, [1.0, 11.0 + j / 100]) for j in range(30)]  # one id with many vectors
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(frame, F.col("vec_id") == 1, 10).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [11, 10, 9, 8, 7, 6, 5, 4, 3, 2]


def test_pipeline_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.agg(F.sum("length")).first()[0] == packed.select("doc_id", "doc_tokens").distinct().agg(F.sum("doc_tokens")).first()[0]


def test_bounded_sample_takes_the_rows_of_least_hash_of_each_label(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id % 10 = 0, 'rare', 'frequent') as lang", "xxhash64(id) as hash")
    rows = rows.unionByName(spark.sql("select 5000L as doc_id, cast(null as string) as lang, 0L as hash"))
    found = {(r["doc_id"], r["lang"]) for r in tables.bounded_sample(rows, "doc_id", "lang", 400).collect()}
    expected = set()
    for lang in ("rare", "frequent"):
        named = sorted((r["hash"], r["doc_id"]) for r in rows.where(F.col("lang") == lang).collect())
        expected |= {(doc_id, lang) for _, doc_id in named[:400]}
    assert found == expected and len(found) == 700
