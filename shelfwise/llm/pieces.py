"""SentencePiece encoding and decoding on arrays.

The pieces of a text are those with the largest total score (the Viterbi path).  All distinct words
of a batch are laid out in one array.  Rolling hashes give every substring up to the longest piece,
sorted piece keys tell which of them are pieces, and words of equal length advance through
Viterbi together, keeping the length of the best last piece at each place.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tables

SPACE = "▁"
#: A word with the spaces before it, or spaces at the end.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
#: Characters of texts that are encoded together.
CHUNK = 500_000
#: Words whose ids an encoder keeps before it starts anew.
WORDS_KEPT = 300_000
#: Words longer than this go through Viterbi alone.
LONG = 48


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in the order of their ids, ready for lookup."""

    texts: tuple[bytes, ...]  # what each id decodes to
    keys: np.ndarray  # sorted hashes of the pieces that can match text
    ids: np.ndarray  # in the order of keys
    scores: np.ndarray  # in the order of keys
    known: np.ndarray  # whether a key has these low bits
    longest: int
    byte_ids: np.ndarray  # of the 256 bytes, for characters without a piece
    unknown_score: float


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _hash(codes: np.ndarray) -> np.uint64:
    value = np.zeros(1, np.uint64)
    for c in codes:
        value = value * FACTOR + np.uint64(c) + np.uint64(1)
    return value[0]


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Read a SentencePiece model file's content.

    A BPE model scores a piece by its merge rank; the logarithm of the rank, as frequencies fall by
    Zipf's law, turns that into a score that can be added up.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    pieces = [processor.id_to_piece(i) for i in range(size)]
    special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) for i in range(size)]
    in_bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if processor.is_byte(i)}
    plain = [i for i in range(size) if not special[i] and not processor.is_byte(i)]
    scores = np.array([processor.get_score(i) for i in plain])
    if np.all(scores == np.floor(scores)):
        scores = -np.log(2 - scores)
    keys = np.array([_hash(_codes(pieces[i])) for i in plain], np.uint64)
    order = np.argsort(keys)
    known = np.zeros(1 << FILTER_BITS, bool)
    known[keys >> np.uint64(64 - FILTER_BITS)] = True
    back = {i: bytes([b]) for b, i in in_bytes.items()}
    texts = tuple(back.get(i, b"" if special[i] else p.encode()) for i, p in enumerate(pieces))
    return Vocabulary(texts, keys[order], np.array(plain)[order], scores[order], known, max(len(pieces[i]) for i in plain),
                      np.array([in_bytes.get(b, processor.unk_id()) for b in range(256)]), float(scores.min() - 10))


def _matches(codes: np.ndarray, room: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """For each length and start, the place in ``keys`` of the piece that stands there, or -1."""
    found = np.full((vocabulary.longest, len(codes)), -1, np.int32)
    value = np.zeros(len(codes), np.uint64)
    for n in range(min(vocabulary.longest, int(room.max(initial=0)))):
        starts = len(codes) - n
        value[:starts] = value[:starts] * FACTOR + codes[n:].astype(np.uint64) + np.uint64(1)
        at = np.flatnonzero((room[:starts] > n) & vocabulary.known[value[:starts] >> np.uint64(64 - FILTER_BITS)])
        place = np.minimum(np.searchsorted(vocabulary.keys, value[at]), len(vocabulary.keys) - 1)
        hit = vocabulary.keys[place] == value[at]
        found[n, at[hit]] = place[hit]
    return found


def _best_lengths(first: np.ndarray, length: int, found: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Of words of one length that start at ``first``: the length of the best last piece up to each place."""
    score = np.full((length + 1, len(first)), -np.inf)
    score[0] = 0
    back = np.zeros((length + 1, len(first)), np.int32)
    for end in range(1, length + 1):
        steps = np.arange(1, min(end, vocabulary.longest) + 1)
        place = found[steps[:, None] - 1, first + end - steps[:, None]]
        gain = np.where(place >= 0, vocabulary.scores[place], -np.inf)
        gain[0] = np.where(place[0] >= 0, gain[0], vocabulary.unknown_score)
        total = score[end - steps] + gain
        pick = total.argmax(axis=0)
        score[end], back[end] = total[pick, np.arange(len(first))], steps[pick]
    return back


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after another, and how many each word has."""
    lengths = np.array([len(w) for w in words])
    codes = _codes("".join(words))
    first = np.cumsum(lengths) - lengths
    room = np.repeat(first + lengths, lengths) - np.arange(len(codes))
    found = _matches(codes, room, vocabulary)
    cut = np.zeros(len(codes), np.int32)  # at the start of every piece on the best path: its length
    for length in np.unique(lengths):
        group = np.flatnonzero(lengths == length)
        for part in np.array_split(group, len(group) * int(length) // 2_000_000 + 1) if length <= LONG else group[:, None]:
            start = first[part]
            back = _best_lengths(start, int(length), found, vocabulary)
            end = np.full(len(part), length)
            while len(end):
                step = back[end, np.arange(back.shape[1])]
                end = end - step
                cut[start + end] = step
                more = end > 0
                start, end, back = start[more], end[more], back[:, more]
    starts = np.flatnonzero(cut)
    place = found[cut[starts] - 1, starts]
    word = np.searchsorted(first, starts, side="right") - 1
    ids, n = vocabulary.ids[place], np.ones(len(starts), np.int64)
    for i in np.flatnonzero(place < 0):  # a character without a piece is spelled in bytes
        n[i] = len(chr(codes[starts[i]]).encode("utf-8", "surrogatepass"))
    if (n > 1).any() or (place < 0).any():
        spelled = np.repeat(ids, n)
        offset = np.cumsum(n) - n
        for i in np.flatnonzero(place < 0):
            spelled[offset[i]: offset[i] + n[i]] = vocabulary.byte_ids[list(chr(codes[starts[i]]).encode("utf-8", "surrogatepass"))]
        ids = spelled
    return ids, np.bincount(word, weights=n, minlength=len(words)).astype(np.int64)


class Encoder:
    """Encodes texts and keeps the ids of the words it has seen, up to ``WORDS_KEPT`` of them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text begins and the last one ends."""
        if len(self.number) > WORDS_KEPT:
            self._forget()
        known, number = len(self.number), self.number
        numbered = [[number.setdefault(w, len(number)) for w in WORDS.findall(SPACE + t.replace(" ", SPACE))] if t else [] for t in texts]
        if len(number) > known:
            ids, n = encode_words(list(islice(number, known, None)), self.vocabulary)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(n)])
        words = np.fromiter(chain.from_iterable(numbered), np.int64)
        each = self.ends[words + 1] - self.ends[words]
        ends = np.concatenate([[0], np.cumsum(each)])
        at = np.arange(ends[-1]) + np.repeat(self.ends[words] - ends[:-1], each)
        return self.ids[at], ends[np.concatenate([[0], np.cumsum([len(w) for w in numbered], dtype=np.int64)])]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """The encoder of a model; a Python worker keeps it from task to task."""
    return Encoder(load_vocabulary(model))


def encode(texts: list[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """The ids of every text."""
    ids, ends = Encoder(vocabulary).encode(texts)
    return np.split(ids, ends[1:-1]) if texts else []


def decode(ids: pa.Array, offsets: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """The texts of ids that lie one after another."""
    pieces = pa.array(vocabulary.texts, pa.binary()).take(ids)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pieces), b"")
    return [x.decode("utf-8", "replace").replace(SPACE, " ")[1:] for x in joined.to_pylist()]


def _slices(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Neighbouring rows of about ``CHUNK`` characters or ids together."""
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1), len(sizes)]
    return list(zip(cuts, cuts[1:], strict=False))


def encode_texts(texts: DataFrame, model: bytes, *, text: str = "text", ids: str = "ids", restored: str | None = None) -> DataFrame:
    """``texts`` with the ids of its text column; null and empty texts have none.

    Decoding gives the text back, but for U+2581, which stands for a space in every such model; a column named by
    ``restored`` tells whether it does.  Columns already named so are replaced; all others are kept.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("ids array<int>, restored boolean")
    def encoded(batch: pa.Array) -> pa.Array:
        own, out = encoder(shared.value), []
        for a, b in _slices(pc.fill_null(pc.utf8_length(batch), 0).to_numpy(zero_copy_only=False)):
            whole = [t or "" for t in batch[a:b].to_pylist()]
            values, offsets = own.encode(whole)
            same = [x == y for x, y in zip(decode(pa.array(values), offsets, own.vocabulary), whole, strict=True)] if restored else [None] * len(whole)
            out.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values)), pa.array(same, pa.bool_())],
                                                  names=["ids", "restored"]))
        return pa.concat_arrays(out)

    new = {ids: "ids"} | ({restored: "restored"} if restored else {})
    kept = [c for c in texts.columns if c not in new]
    # Otherwise Spark would encode again for every expression that uses the ids.
    done = texts.select(*kept, encoded.asNondeterministic()(F.col(text)).alias("_encoded"))
    return done.select(*kept, *(F.col(f"_encoded.{field}").alias(name) for name, field in new.items()))


def decode_texts(tokens: DataFrame, model: bytes, *, ids: str = "ids", text: str = "text") -> DataFrame:
    """``tokens`` with the text of its ids; null ids give a null text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        vocabulary, out = load_vocabulary(shared.value), []
        lengths = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
        for a, b in _slices(lengths):
            out += decode(batch[a:b].flatten(), np.concatenate([[0], np.cumsum(lengths[a:b])]), vocabulary)
        return pc.if_else(batch.is_valid(), pa.array(out, pa.string()), None)

    return tokens.withColumn(text, decoded(F.col(ids)))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of every document, and whether decoding them restores its text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = tables.read(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return encode_texts(docs, model, restored="restored").select("doc_id", F.size("ids").alias("n_pieces"), "ids", "restored")
