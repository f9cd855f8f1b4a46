"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import repetition


def plain_runs(words: list, repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of all runs, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= (repeats - 1) * period:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def sequences(random: np.random.Generator):
    """Random words of few kinds, loops of them, and loops inside loops."""
    for size in range(1, 160):
        words = random.integers(0, int(random.integers(1, 6)), size)
        yield words
        start, period = int(random.integers(0, size)), int(random.integers(1, size // 3 + 2))
        yield np.concatenate([words[:start], words[start:][np.arange(size - start) % period]])
        nested = [0, 1]
        while len(nested) < size:
            nested = nested * int(random.integers(1, 5)) + random.integers(0, 3, int(random.integers(0, 3))).tolist()
        yield np.array(nested[:400])


def test_all_runs_are_found_with_their_smallest_period():
    for words in sequences(np.random.default_rng(5)):
        start, end, period = repetition.find_runs(words, len(words))
        assert sorted(zip(start.tolist(), (end - start).tolist(), period.tolist(), strict=True)) == plain_runs(words.tolist())


def test_rows_keep_their_own_runs_and_columns(spark):
    texts = [None, "", " \n", "a b", "a b " * 3 + "a", "a b " * 4 + "c", "a b " * 4 + "c", "x\x1cy z " * 2000, "na\t" * 7 + "é日本 end", "na " * 5]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("runs", F.lit("clash"))
    found = {r["id"]: r for r in repetition.repeated_runs(rows).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]  # bytes are split at ASCII white space only
        runs = [r for r in plain_runs(words[:60]) if r[1] >= 6] if i != 7 else [(0, 4000, 2)]
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert found[i]["text"] == text
    assert repetition.repeated_runs(rows.limit(0)).count() == 0
    digests = {r["id"]: r for r in repetition.run_digests(rows, "id").collect()}
    assert digests[0]["n_runs"] == 0 and digests[0]["start"] is None and digests[8]["exponent_milli"] == 7000


@pytest.mark.parametrize("chunk", [1, 40])
def test_results_do_not_depend_on_what_is_searched_together(monkeypatch, chunk):
    texts = pa.array(["a b " * 5, None, "", "b a " * 5, "b a " * 5, "c " * 9])
    whole = repetition._search(texts, 4, 6).to_pylist()
    assert whole == [repetition._search(texts[i: i + 1], 4, 6)[0].as_py() for i in range(len(texts))]
