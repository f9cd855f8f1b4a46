"""Toxicity scores from a weighted lexicon.

Text is folded first: lower case, homoglyphs of other scripts to the Latin letter they look
like, digits and signs that stand in for letters to those letters.  One Aho-Corasick
automaton then finds every lexicon word and every exception phrase (a phrase in which a
lexicon word is harmless) in a single pass.  The weights found, in all and relative to the
text's length, give the score.

The lexicon is learned from labelled texts: a word's weight is the logarithm of how much more
often toxic texts hold it than clean ones.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tables

#: Letters of other scripts that look like a Latin letter.
HOMOGLYPHS = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ⅼ": "l", "ⅰ": "i",
}
#: Digits and signs written in place of a letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
WORD = re.compile(r"[^\W\d_]+")

#: Labelled texts of each class from which the lexicon is learned.
SAMPLE_PER_LABEL = 6000
#: Words a lexicon holds at most, the most telling first.
LEXICON_SIZE = 2000
#: Toxic texts that must hold a word before it can enter the lexicon.
LEAST_TEXTS = 3
#: Clean texts that must hold a phrase before it can be an exception.
LEAST_EXCEPTIONS = 5


@lru_cache(maxsize=1)
def _folding() -> dict[int, str]:
    wide = {c: unicodedata.normalize("NFKC", chr(c)).lower() for c in [*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)]}
    invisible = dict.fromkeys([0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF], "")
    table = wide | invisible | {ord(a): b for a, b in (HOMOGLYPHS | SUBSTITUTES).items()}
    return {c: SUBSTITUTES.get(to, to) for c, to in table.items() if to != chr(c)}


def fold(text: str) -> str:
    """Lower case, with look-alikes replaced by the Latin letter they stand for."""
    return text.lower().translate(_folding())


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded words, phrases in which they are harmless, and how weights become a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    #: Of 1, the logarithm of the weight found, and the weight found per hundred words.
    coefficients: tuple[float, float, float] = (-3.0, 2.5, 0.5)


@lru_cache(maxsize=8)
def _automaton(words: tuple[str, ...], exceptions: tuple[str, ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for i, word in enumerate(words):
        automaton.add_word(word, (len(word), i))
    for phrase in exceptions:
        automaton.add_word(phrase, (len(phrase), -1))
    automaton.make_automaton()
    return automaton


def find(text: str, lexicon: Lexicon) -> list[tuple[int, int, str]]:
    """(start, end, word) of every lexicon word in a folded text that stands alone and outside an exception."""
    words = tuple(lexicon.weights)
    if not words:
        return []
    found, harmless = [], []
    for last, (n, i) in _automaton(words, lexicon.exceptions).iter(text):
        start, end = last - n + 1, last + 1
        if (start and text[start - 1].isalpha()) or (end < len(text) and text[end].isalpha()):
            continue
        if i < 0:
            harmless.append((start, end))
        else:
            found.append((start, end, words[i]))
    if not harmless:
        return found
    return [x for x in found if not any(a <= x[0] and x[1] <= b for a, b in harmless)]


def features(text: str, lexicon: Lexicon) -> tuple[float, float]:
    """The logarithm of the weight found and the weight found per hundred words."""
    folded = fold(text)
    weight = sum(lexicon.weights[w] for _, _, w in find(folded, lexicon))
    return float(np.log1p(weight)), min(20.0, 100 * weight / (folded.count(" ") + folded.count("\n") + 1))


def score(text: str | None, lexicon: Lexicon) -> float:
    a, b, c = lexicon.coefficients
    total, rate = features(text or "", lexicon)
    return float(1 / (1 + np.exp(-(a + b * total + c * rate))))


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and clean texts each folded word stands."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"], strict=True):
            counts[label].update(set(WORD.findall(fold(text))))
        words = list(counts[1].keys() | counts[0].keys())
        yield pd.DataFrame({"word": words, "toxic": [counts[1][w] for w in words], "clean": [counts[0][w] for w in words]})


def _phrases(words: frozenset[str]):
    """Phrases of a lexicon word and its neighbour, with the texts of each class that hold them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"], strict=True):
                line = fold(text)
                if words.isdisjoint(found := WORD.findall(line)):
                    continue
                counts[label].update({p for a, b in zip(found, found[1:]) if (a in words) != (b in words) and (p := f"{a} {b}") in line})
            phrases = list(counts[1].keys() | counts[0].keys())
            yield pd.DataFrame({"word": phrases, "toxic": [counts[1][w] for w in phrases], "clean": [counts[0][w] for w in phrases]})

    return count


COUNTS = "word string, toxic long, clean long"


def _fit(rows: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps; a light ridge keeps separable classes finite."""
    x = np.column_stack([np.ones(len(rows)), rows])
    beta, ridge = np.zeros(3), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(b) for b in beta)


def learn_lexicon(texts: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
                  per_label: int = SAMPLE_PER_LABEL) -> Lexicon:
    """Learn a lexicon from at most ``per_label`` labelled texts of each class (labels 0 and 1).

    Word counts are made in tasks; only the lexicon and two numbers for each sampled text reach
    the driver.  Without a toxic text the lexicon is empty, and every text scores low.
    """
    chosen = F.broadcast(tables.bounded_sample(
        labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct(), "key", "label", per_label))
    sample = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(chosen, "key")
    # Words are learned from most of the sample and the score is fitted on the rest, which they have not seen.
    held = F.crc32(F.concat(F.lit("fit"), F.col("key").cast("string")).cast("binary")) % 3 == 0
    learn = sample.where(~held).select("text", "label")

    def telling(counts: DataFrame) -> DataFrame:
        return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    sizes = {r["label"]: r["count"] for r in chosen.where(~held).groupBy("label").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon({}, (), (-3.0, 0.0, 0.0))
    toxic_rate, clean_rate = F.col("toxic") / sizes[1], (F.col("clean") + 0.5) / (sizes[0] + 1)
    words = (telling(learn.mapInPandas(_word_counts, COUNTS)).where(F.col("toxic") >= LEAST_TEXTS)
             .withColumn("weight", F.log(toxic_rate / clean_rate)).where("weight >= 2.5")
             .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "word").limit(LEXICON_SIZE).collect())
    weights = {r["word"]: r["weight"] for r in words}
    phrases = (telling(learn.mapInPandas(_phrases(frozenset(weights)), COUNTS))
               .where((F.col("clean") >= LEAST_EXCEPTIONS) & (F.col("toxic") == 0))
               .orderBy(F.desc("clean"), "word").limit(LEXICON_SIZE).collect()) if weights else []
    lexicon = Lexicon(weights, tuple(r["word"] for r in phrases))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, lexicon) for t in batch["text"]]
            yield pd.DataFrame({"total": [a for a, _ in found], "rate": [b for _, b in found], "label": batch["label"]})

    rows = sample.where(held).select("text", "label").mapInPandas(measure, "total double, rate double, label int").toPandas()
    if rows["label"].nunique() == 2:
        lexicon = Lexicon(lexicon.weights, lexicon.exceptions, _fit(rows[["total", "rate"]].to_numpy(), rows["label"].to_numpy()))
    return lexicon


def score_toxicity(texts: DataFrame, lexicon: Lexicon, *, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; null and empty texts score as a text without a lexicon word.

    A column that is already named ``toxicity`` is replaced.  Rows are scored whole, one by one,
    so repeated rows get equal scores and an empty table stays empty.
    """
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def scored(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: score(t, shared.value)).astype("float64")

    return texts.withColumn("toxicity", scored(F.col(text)))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic every document is, with a lexicon learned from four of five folds of the labels."""
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    labels = tables.read(spark, source_dir, "labels").where(tables.fold("doc_id", 5) != 0)
    scored = score_toxicity(docs, learn_lexicon(docs, labels))
    return scored.select("doc_id", (tables.fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
