"""Stretches of words that repeat with a period, found by string synchronising sets.

A run is a stretch in which words one period apart are equal and which no neighbouring word
extends.  At every power of two, a scale, the hashes of the word windows of that length select
positions: whether a position is selected depends on the words behind it alone, so what repeats is
selected in every repetition.  Two selected positions with equal words behind them propose their
distance as a period, and the proposal is extended in both directions as far as it holds.  Windows
that themselves repeat with a much smaller period are left out of the selection, which keeps
it sparse; their runs were found at the smaller scales.

All texts of a batch are laid out as one sequence, with a different mark after every text, so
short texts cost no more per word than long ones and no run crosses from one to the next.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of texts that are searched together; a longer text is searched alone.
CHUNK = 2_000_000
#: Runs with fewer repetitions than this are not looked for: the smaller scales must know these to
#: tell which windows of the larger ones to leave out.
LEAST = 3
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_664_525_013)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes."""
    value = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


class _Extension:
    """How far a sequence agrees with itself some places on, by sums that identify any stretch."""

    def __init__(self, codes: np.ndarray):
        self.size, self.tables = len(codes), []
        for prime, base in zip(PRIMES, BASES, strict=True):
            powers = np.ones(1, np.int64)
            while len(powers) <= self.size:
                powers = np.concatenate([powers, powers * (int(powers[-1]) * base % prime) % prime])
            terms = (codes + 1) % prime * powers[: self.size] % prime
            self.tables.append((prime, powers, np.concatenate([[0], np.cumsum(terms) % prime])))

    def _agree(self, start: np.ndarray, length: np.ndarray | int, period: np.ndarray) -> np.ndarray:
        end = start + length
        same = np.ones(len(start), bool)
        for prime, powers, sums in self.tables:
            here, there = (sums[end] - sums[start]) % prime, (sums[end + period] - sums[start + period]) % prime
            same &= here * powers[period] % prime == there
        return same

    def reach(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around ``at`` in which places ``period`` apart agree."""
        start, end = at.copy(), at.copy()
        for step in 1 << np.arange(self.size.bit_length())[::-1]:
            fits = np.flatnonzero(end + step + period <= self.size)
            end[fits[self._agree(end[fits], step, period[fits])]] += step
            fits = np.flatnonzero(start >= step)
            start[fits[self._agree(start[fits] - step, step, period[fits])]] -= step
        return start, end + period


@dataclass
class _Runs:
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, which: np.ndarray) -> _Runs:
        return _Runs(self.start[which], self.end[which], self.period[which])

    def primitive(self) -> _Runs:
        """Each stretch once, with its smallest period."""
        ordered = self.take(np.lexsort((self.period, self.end, self.start)))
        first = np.ones(len(ordered.start), bool)
        first[1:] = (np.diff(ordered.start) != 0) | (np.diff(ordered.end) != 0)
        return ordered.take(first)

    def joined(self, other: _Runs) -> _Runs:
        return _Runs(*(np.concatenate([getattr(self, f), getattr(other, f)]) for f in ("start", "end", "period"))).primitive()


def _covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Places of 0 .. size-1 inside any of the stretches."""
    steps = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def _selected(hashes: np.ndarray, least: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose window, or the one a scale further, has the least hash of all windows between.

    ``least`` holds the smallest hash of the ``scale`` windows from each position on.
    """
    count = len(hashes) - scale
    low = np.minimum(least[:count], hashes[scale:])
    return np.flatnonzero(((low == hashes[:count]) & ~periodic[:count]) | ((low == hashes[scale:]) & ~periodic[scale:]))


def find_runs(codes: np.ndarray, longest: int, repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs of at least ``repeats`` periods (3 or more).

    ``codes`` numbers the words; ``longest`` bounds the length of a run.  Runs are ordered by start and period.
    """
    codes = codes.astype(np.int64)
    none = np.zeros(0, np.int64)
    runs, extension, scale = _Runs(none, none, none), None, 1
    hashes = _mix(codes.view(np.uint64), np.uint64(1))
    while LEAST * scale - 2 <= longest // repeats and len(codes) > 2 * scale:
        # Windows in which a period of a third of the scale or less holds throughout.
        short = runs.take((runs.period * 3 <= scale) & (runs.end - runs.start >= scale))
        periodic = _covered(len(hashes), short.start, short.end - scale + 1)
        open_hashes = np.where(periodic, np.uint64(2**64 - 1), hashes)
        least, width = open_hashes, 1
        while width < scale:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        at = _selected(open_hashes, least, scale, periodic)
        behind = _mix(hashes[:-scale], hashes[scale:])
        context, found = behind[at], []
        for lag in range(1, len(at)):
            apart = at[lag:] - at[:-lag]
            if apart.min() >= 6 * scale - 2:
                break
            equal = np.flatnonzero((context[lag:] == context[:-lag]) & (apart >= 3 * scale - 2) & (apart < 6 * scale - 2))
            found.append((at[equal], apart[equal]))
        start, period = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (none, none)
        if len(start):
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            # Proposals that overlap one of the same period belong to the same run.
            new = np.ones(len(start), bool)
            new[1:] = (np.diff(period) != 0) | (np.diff(start) > 2 * scale)
            start, period = start[new], period[new]
            extension = extension or _Extension(codes)
            first, end = extension.reach(start, period)
            runs = runs.joined(_Runs(first, end, period).take(end - first >= LEAST * period))
        hashes, scale = behind, 2 * scale
    runs = runs.take(runs.end - runs.start >= repeats * runs.period)
    order = np.lexsort((runs.period, runs.start))
    return runs.start[order], runs.end[order], runs.period[order]


def _search(texts: pa.Array, repeats: int, least_words: int) -> pa.StructArray:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    owner, words = pc.list_parent_indices(split).to_numpy(), split.flatten()
    real = pc.not_equal(words, "")
    owner, words = owner[real.to_numpy(zero_copy_only=False)], words.filter(real)
    counts = np.bincount(owner, minlength=len(texts))
    # A mark of its own ends every text: word i of text t stands at place i + t.
    codes = np.empty(len(words) + len(texts), np.int64)
    codes[np.arange(len(words)) + owner] = words.dictionary_encode().indices.to_numpy()
    ends = np.cumsum(counts + 1)
    codes[ends - 1] = len(words) + np.arange(len(texts))
    start, end, period = find_runs(codes, int(counts.max(initial=0)), repeats)
    long = end - start >= least_words
    start, end, period = start[long], end[long], period[long]
    text = np.searchsorted(ends, start, side="right")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))]).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(x) for x in (start - (ends - counts - 1)[text], end - start, period)], fields=list(RUNS.value_type))
    repeated = np.delete(_covered(len(codes), start + period, end), ends - 1)
    left = np.concatenate([[0], np.cumsum(np.bincount(owner[~repeated], minlength=len(texts)))]).astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(~repeated))), " ")
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, spans, type=RUNS), collapsed], names=["runs", "collapsed"])


def repeated_runs(texts: DataFrame, *, text: str = "text", repeats: int = 4, least_words: int = 6) -> DataFrame:
    """``texts`` with the columns ``runs`` and ``collapsed``.

    ``runs`` lists (start, length, period) in words, by start and period, of all runs of at least
    ``repeats`` periods (3 or more) and ``least_words`` words.  Words are what ASCII white space separates.
    ``collapsed`` is the text with one period left of every run, its words joined by one space.

    Null, empty and blank texts have no runs and collapse to the empty text.  Every row is handled by itself, so
    repeated rows stay equal.  All other columns are kept; ones already named ``runs`` or ``collapsed`` are replaced.
    """
    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(batch: pa.Array) -> pa.Array:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False)) // CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(batch)]
        return pa.concat_arrays([_search(batch[a:b], repeats, least_words) for a, b in zip(cuts, cuts[1:], strict=False)])

    columns = [F.col(c) for c in texts.columns if c not in ("runs", "collapsed")]
    return texts.select(*columns, search(F.col(text).cast("string")).alias("_found")).select(*columns, "_found.runs", "_found.collapsed")


def run_digests(texts: DataFrame, key: str, *, text: str = "text") -> DataFrame:
    """Per text its number of runs, the most often repeated one, and checksums of all runs and of the collapsed text.

    The run with the greatest length in periods counts as most repeated; ties go to the first, then the shorter period.
    Texts without a run have nulls there.
    """
    found = repeated_runs(texts.select(key, text), text=text)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r.length * best.period > best.length * r.period, r).otherwise(best))
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), top.alias("top"), F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(key, "n_runs", "top.start", "top.length", "top.period", F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
