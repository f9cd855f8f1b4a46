"""Language identification that labels the spans of mixed-language text.

The script of a word (Latin, Cyrillic, ...) narrows the languages it can belong to.  The
letter trigrams of the word score those that are left, and the Viterbi algorithm finds the
best sequence of languages for a text, where every change of language costs a penalty.

All of it runs on arrays: a batch of texts becomes one array of code points, words of all its
texts are scored together, and the texts advance through Viterbi side by side.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm import tables

#: First code points of scripts; letters outside these ranges are of script 0.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF)], "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)], "arabic": [(0x600, 0x77F)],
    "devanagari": [(0x900, 0x97F)], "bengali": [(0x980, 0x9FF)], "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)], "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x2FFFF)],
}
#: Trigrams are counted in this many hashed cells.
CELLS = 1 << 15
#: Labelled texts of each language from which the scores are learned.
SAMPLE_PER_LANGUAGE = 1500
#: Share of a language's letters in a script from which the script's words can belong to it.
SCRIPT_SHARE = 0.01
#: What a change of language costs, in units of log probability.
SWITCH_PENALTY = 12.0
#: Bytes of text handled at once.
CHUNK = 1_000_000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter (0 for anything else) and the letter's script."""
    lower = np.zeros(sys.maxunicode + 2, np.uint32)
    for c in range(sys.maxunicode + 1):
        if (letter := chr(c)).isalpha():
            small = letter.lower()
            lower[c] = ord(small) if len(small) == 1 else c
    script = np.zeros(len(lower), np.uint8)
    for i, ranges in enumerate(SCRIPTS.values(), 1):
        for a, b in ranges:
            script[a: b + 1] = i
    return lower, script


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: cells of all letters' trigrams, and where words and texts begin."""

    cells: np.ndarray
    first: np.ndarray  # of each word in cells
    script: np.ndarray  # of each word
    start: np.ndarray  # of each word in its text
    letters: np.ndarray  # of each word
    text: np.ndarray  # the text of each word


def split_words(texts: list[str]) -> Words:
    """Maximal runs of letters, with the hashed trigram around each letter."""
    lower, scripts = _letters()
    lengths = np.array([len(t) + 1 for t in texts])
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = lower[codes]
    is_letter = folded > 0
    before = np.concatenate([[0], folded[:-1]]).astype(np.uint32)
    after = np.concatenate([folded[1:], [0]]).astype(np.uint32)
    mixed = before * np.uint32(0x9E3779B1) + folded * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    cells = ((mixed ^ (mixed >> np.uint32(15))) & np.uint32(CELLS - 1))[is_letter]
    starts = np.flatnonzero(is_letter & ~np.concatenate([[False], is_letter[:-1]]))
    first = np.cumsum(is_letter)[starts] - 1
    text_starts = np.cumsum(lengths) - lengths
    text = np.searchsorted(text_starts, starts, side="right") - 1
    return Words(cells, first, scripts[codes[starts]], starts - text_starts[text], np.diff(first, append=len(cells)), text)


@dataclass(frozen=True)
class Model:
    """Languages, the log probability of every trigram cell in each, and the scripts each is written in."""

    languages: tuple[str, ...]
    cells: np.ndarray  # CELLS x languages
    scripts: np.ndarray  # scripts x languages, True where a word of the script can be of the language


def word_scores(words: Words, model: Model) -> np.ndarray:
    """Log probability of each word in each language; those its script rules out get a low constant."""
    if not len(words.first):
        return np.zeros((0, len(model.languages)), np.float32)
    scores = np.add.reduceat(model.cells[words.cells], words.first, axis=0)
    possible = model.scripts[words.script]
    scores[~possible] = -1e6
    scores[~possible.any(axis=1)] = 0  # no language has the script: the word says nothing
    return scores


def best_labels(scores: np.ndarray, text: np.ndarray, n_texts: int, penalty: float) -> np.ndarray:
    """The language of every word on the best path through its text; all texts take each step together."""
    counts = np.bincount(text, minlength=n_texts)
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")  # texts longer than t
    came = np.empty(scores.shape, np.uint8 if scores.shape[1] < 256 else np.uint16)
    stay = np.arange(scores.shape[1])
    best = np.zeros((n_texts, scores.shape[1]), np.float64)
    for t, m in enumerate(active):
        at, past = first[:m] + t, best[:m]
        top = past.argmax(axis=1)
        switched = past[np.arange(m), top] - penalty
        keep = past >= switched[:, None]
        came[at] = np.where(keep, stay, top[:, None])
        best[:m] = np.where(keep, past, switched[:, None]) + scores[at]
    labels = np.empty(len(scores), np.int64)
    state = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        at = first[:m] + t
        labels[at] = state[:m]
        state[:m] = came[at, state[:m]]
    return labels


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def label_texts(texts: list[str], model: Model, penalty: float) -> tuple[list[str], np.ndarray, pa.Array]:
    """Of every text: its main language, the share of its letters in that language, and its spans."""
    words = split_words(texts)
    labels = best_labels(word_scores(words, model), words.text, len(texts), penalty)
    shares = np.zeros((len(texts), len(model.languages)))
    np.add.at(shares, (words.text, labels), words.letters)
    total = shares.sum(axis=1)
    main = [model.languages[i] if n else UNDETERMINED for i, n in zip(shares.argmax(axis=1), total, strict=True)]
    opens = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(labels, prepend=-1))
    closes = np.append(opens[1:], len(labels)) - 1 if len(opens) else opens
    names = pa.array(model.languages).take(pa.array(labels[opens])) if len(opens) else pa.array([], pa.string())
    spans = pa.StructArray.from_arrays([pa.array(words.start[opens], pa.int32()), pa.array((words.start + words.letters)[closes], pa.int32()), names], fields=list(SPANS.value_type))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(words.text[opens], minlength=len(texts)))])
    return main, shares.max(axis=1) / np.maximum(total, 1), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def in_chunks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batch with about ``CHUNK`` bytes of text each, and their texts; a null text is empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // CHUNK)) + 1).tolist(), len(ends)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            part = batch.slice(a, b - a)
            yield part, [t or "" for t in part.column(text).to_pylist()]


def learn_languages(texts: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn trigram scores and scripts from at most ``per_language`` texts of each language.

    Tasks count; the driver gets one bounded row of counts for each language and task group.
    """
    chosen = F.broadcast(tables.bounded_sample(texts.select(F.col(key).alias("key"), F.col(lang).alias("lang")), "key", "lang", per_language))
    sample = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(lang).alias("lang")).join(chosen, ["key", "lang"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part, whole in (chunk for batch in batches for chunk in in_chunks(batch, "text")):
            for name, own in pd.Series(whole).groupby(part.column("lang").to_pandas()):
                words = split_words(own.tolist())
                found = np.bincount(words.cells, minlength=CELLS + len(SCRIPTS) + 1)
                found[CELLS:] = np.bincount(words.script, weights=words.letters, minlength=len(SCRIPTS) + 1)
                totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(found[at], pa.int64())], names=["lang", "cell", "n"])

    counts = (sample.select("text", "lang").mapInArrow(count, "lang string, cell int, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((CELLS + len(SCRIPTS) + 1, len(languages)))
    table[counts["cell"], np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    cells, scripts = table[:CELLS] + 0.5, table[CELLS:]
    return Model(languages, np.log(cells / cells.sum(axis=0)).astype(np.float32),
                 scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0)))


def identify_languages(texts: DataFrame, model: Model, *, text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``texts`` with ``lang_pred``, ``lang_share`` and ``lang_spans`` (start, end, lang) added.

    ``lang_pred`` is the language of most letters and ``lang_share`` their share; spans are offsets
    in code points.  A null text, a text without a letter, and every text under a model without
    languages are ``und`` with share 0 and no spans.  Repeated rows are labelled each; other
    columns are kept, but those that already have one of the three names are replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    rest = texts.drop("lang_pred", "lang_share", "lang_spans")
    found = T.StructType([
        T.StructField("lang_pred", T.StringType()), T.StructField("lang_share", T.DoubleType()),
        T.StructField("lang_spans", T.ArrayType(T.StructType([
            T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("lang", T.StringType())])))])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, whole in (chunk for batch in batches for chunk in in_chunks(batch, text)):
            if shared.value.languages:
                main, share, spans = label_texts(whole, shared.value, penalty)
            else:
                main, share, spans = [UNDETERMINED] * len(whole), np.zeros(len(whole)), pa.array([[]] * len(whole), SPANS)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(main, pa.string()), pa.array(share), spans],
                                             names=[*part.schema.names, *found.names])

    return rest.mapInArrow(identify, T.StructType(rest.schema.fields + found.fields))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of every document, learned from three of four folds of the labelled ones."""
    docs = tables.read(spark, source_dir, "documents")
    model = learn_languages(docs.where(tables.fold("doc_id", 4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (tables.fold("doc_id", 4) == 2).alias("held_out"), "lang_pred",
                        F.col("lang_share").alias("score"), F.size("lang_spans").alias("n_spans"))
