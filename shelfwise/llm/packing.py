"""Packing tokenized examples into training sequences of a fixed length.

Every example is a vector of three sizes: its tokens, one segment, and the tokens that
bear loss (a prompt's tokens do not).  A sequence limits all three.  It is filled by the
dot-product heuristic for vector bin packing: of the waiting examples that fit, take the
one whose size vector has the largest dot product with the room that is left, so large
examples go where room is plentiful and the scarcest limit steers the choice.  When none
fits, one example is cut so that the sequence ends exactly full.

Each task packs the rows of its own partition with a pool of waiting examples of bounded
size, so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tables

#: How GPT-2 style byte-level tokenizers split text before merging bytes; possessive, so it never backtracks.
BYTE_LEVEL_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Waiting examples from which a task fills its sequences.
POOL = 512
#: Token bytes after which a task hands rows on.
BATCH_BYTES = 4_000_000

PIECES = "doc_id {id_type}, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@lru_cache(maxsize=4)
def _encoder(tokenizer: str):
    """The byte-level BPE tokenizer of a ``tokenizers`` JSON file's content, run by tiktoken.

    Ids are those of the file: ranks of a byte-level vocabulary are its ids.
    """
    import tiktoken

    content = json.loads(tokenizer)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special), tuple(special)


def encode(tokenizer: str, text: str) -> list[int]:
    """Token ids of a text; a special token written out in the text becomes its id."""
    encoder, special = _encoder(tokenizer)
    if any(s in text for s in special):
        return encoder.encode(text, allowed_special="all")
    return encoder.encode_ordinary(text)


class _Packer:
    """Fills sequences from a pool of (example, first token, last token) ranges."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.scale = np.array([1 / limits.tokens, 1 / limits.segments, 1 / limits.loss_tokens])
        self.examples: list[tuple] = []  # (id, ids as bytes, tokens)
        self.start = self.left = self.prompt = np.zeros(0, np.int64)
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, examples: list[tuple]) -> None:
        """Take in (id, ids as bytes, prompt tokens); spent examples make room."""
        keep = np.flatnonzero(self.left)
        self.examples = [self.examples[i] for i in keep]
        start, left, prompt = [], [], []
        for key, ids, lead in examples:
            n, at = len(ids) // 4, 0
            whole = self.limits.tokens
            while n - at >= whole and whole - max(0, lead - at) <= self.limits.loss_tokens:
                self._close([((key, ids, n), at, whole, max(0, lead - at))])
                at += whole
            if at < n:
                self.examples.append((key, ids, n))
                start.append(at)
                left.append(n - at)
                prompt.append(max(0, lead - at))
        self.start, self.left, self.prompt = (
            np.concatenate([old[keep], np.array(new, np.int64)])
            for old, new in ((self.start, start), (self.left, left), (self.prompt, prompt)))

    def fill(self) -> None:
        """Fill one sequence."""
        room = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
        placed = []
        while room[0] and room[1]:
            usable = np.minimum(np.minimum(self.left, room[0]), self.prompt + room[2])
            fits = (usable == self.left) & (self.left > 0)
            if room[1] > 1 and fits.any():
                sizes = np.stack([self.left, np.ones_like(self.left), np.maximum(0, self.left - self.prompt)], axis=1)
                i = int(np.argmax(np.where(fits, (sizes * self.scale) @ (room * self.scale), -1)))
            else:
                i = int(np.argmax(usable))
            n = int(usable[i])
            if not n:
                break
            lead = int(min(self.prompt[i], n))
            placed.append((self.examples[i], int(self.start[i]), n, lead))
            room -= [n, 1, n - lead]
            self.start[i] += n
            self.left[i] -= n
            self.prompt[i] -= lead
        self._close(placed)

    def _close(self, placed: list[tuple]) -> None:
        """Write a sequence; one that is not full is cut into powers of two, which need no padding."""
        total = sum(n for _, _, n, _ in placed)
        offset, room = 0, self.limits.tokens if total == self.limits.tokens else 1 << total.bit_length() - 1
        for (key, ids, tokens), start, n, lead in placed:
            while n:
                take = min(n, room - offset)
                quiet = min(lead, take)
                self.rows.append((key, start, take, take - quiet, tokens, self.sequence, offset, ids[4 * start: 4 * (start + take)]))
                self.bytes += 4 * take
                start, n, lead, offset = start + take, n - take, lead - quiet, offset + take
                if offset == room:
                    total -= room
                    self.sequence += 1
                    offset, room = 0, 1 << max(0, total.bit_length() - 1)

    def taken(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema, strict=True)], schema=schema)
        self.rows, self.bytes = [], 0
        return batch


def pack_examples(examples: DataFrame, tokenizer: str, limits: Limits = Limits(), *, key: str = "doc_id",
                  text: str = "text", prompt: str | None = None, end_id: int = 0) -> DataFrame:
    """Pack every example into sequences; one row per piece of an example.

    ``tokenizer`` is the content of a byte-level BPE ``tokenizers`` JSON file.  An example's
    tokens are those of its prompt (if a ``prompt`` column is named; they bear no loss), those
    of its text, and ``end_id``.  A row gives the example's key as ``doc_id``, where the piece
    starts in it and how many tokens it has, its ``sequence_id`` and ``offset`` there, and the
    ids themselves as unsigned little-endian 32-bit integers.

    Every token lies in exactly one piece.  A null or empty text is an example of ``end_id``
    alone; repeated rows are packed as often as they occur; other columns are not read; an
    empty table gives no rows.
    """
    id_type = examples.schema[key].dataType
    source = examples.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                             F.coalesce(F.col(prompt), F.lit("")).alias("prompt") if prompt else F.lit("").alias("prompt"))
    shared = source.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.uint32(end_id).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, schema = _Packer(limits, TaskContext.get().partitionId() << 33), None
        for batch in batches:
            schema = schema or pa.schema([("doc_id", batch.schema.field("key").type), *((n, pa.int64()) for n in (
                "start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset")), ("ids", pa.binary())])
            for at in range(0, batch.num_rows, POOL // 2):
                part = batch.slice(at, POOL // 2)
                waiting = []
                for k, t, p in zip(*(part.column(c).to_pylist() for c in ("key", "text", "prompt")), strict=True):
                    lead = encode(shared.value, p) if p else []
                    ids = np.array(lead + encode(shared.value, t), np.uint32).tobytes() + end
                    waiting.append((k, ids, len(lead)))
                packer.add(waiting)
                while np.count_nonzero(packer.left) > POOL // 2:
                    packer.fill()
                if packer.bytes > BATCH_BYTES:
                    yield packer.taken(schema)
        while packer.left.any():
            packer.fill()
        if packer.rows:
            yield packer.taken(schema)

    return source.mapInArrow(pack, PIECES.format(id_type=id_type.simpleString()))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents with the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return pack_examples(docs, file.read())


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 1,024 tokens."""
    pieces = pack_documents(tables.read(spark, source_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "loss_tokens")
