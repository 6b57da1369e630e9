"""Packing examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments (pieces of examples) and of tokens that
bear loss. Each example is a vector of these three sizes. The next one placed is the one that
fits whose sizes have the largest dot product with the room left, so a sequence short of segments
takes long pieces and one short of loss takes prompts. When nothing fits whole, a piece is cut to
fill the sequence.

Every task packs its own rows from a small pool, without a shuffle. What is left at a task's end
goes into sequences whose length is a power of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from mobilytics.llm.subwords import tokenizer_path, word_tokenizer
from mobilytics.llm.text import small_batches, text_blocks, tidy

POOL = 256
PIECES = "start long, length long, tokens binary, example_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class SequenceLimits:
    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("each limit must be at least 1")


@dataclass
class Piece:
    """Ids ``start`` and later of an example; those from ``loss_from`` on bear loss."""

    example: object
    ids: np.ndarray
    start: int
    loss_from: int
    example_tokens: int

    def loss(self) -> int:
        return max(0, self.start + len(self.ids) - max(self.start, self.loss_from))


class Packer:
    """Places pieces into sequences; :meth:`add` and :meth:`finish` yield what is placed."""

    def __init__(self, limits: SequenceLimits, first_sequence: int = 0):
        self.limits, self.sequence = limits, first_sequence
        self.pool: list[Piece] = []
        self.sizes = np.zeros((2 * POOL, 3))
        self.held = 0

    def _put(self, piece: Piece) -> None:
        if len(self.pool) == len(self.sizes):
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        self.sizes[len(self.pool)] = len(piece.ids), 1, piece.loss()
        self.pool.append(piece)
        self.held += len(piece.ids)

    def _take(self, k: int) -> Piece:
        piece, last = self.pool[k], self.pool.pop()
        if k < len(self.pool):
            self.pool[k] = last
            self.sizes[k] = self.sizes[len(self.pool)]
        self.held -= len(piece.ids)
        return piece

    def _fill(self, room: int) -> Iterator[tuple[Piece, int, int]]:
        """One sequence of at most ``room`` tokens from the pool."""
        limits = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        left, offset = np.array([min(room, limits[0]), limits[1], limits[2]], float), 0
        while self.pool and left[0] and left[1]:
            sizes = self.sizes[: len(self.pool)]
            match = sizes @ (left / limits**2)
            fits = (sizes <= left).all(axis=1)
            if fits.any():
                piece = self._take(int(np.argmax(np.where(fits, match, -1))))
            else:
                piece = self._take(int(np.argmax(match)))
                most = int(min(left[0], max(0, piece.loss_from - piece.start) + left[2]))
                if not most:
                    self._put(piece)
                    break
                self._put(Piece(piece.example, piece.ids[most:], piece.start + most, piece.loss_from, piece.example_tokens))
                piece = Piece(piece.example, piece.ids[:most], piece.start, piece.loss_from, piece.example_tokens)
            yield piece, self.sequence, offset
            offset += len(piece.ids)
            left -= len(piece.ids), 1, piece.loss()
        self.sequence += 1

    def add(self, piece: Piece) -> Iterator[tuple[Piece, int, int]]:
        if len(piece.ids):
            self._put(piece)
        while self.held >= self.limits.tokens and (len(self.pool) >= POOL or self.held >= POOL * self.limits.tokens):
            yield from self._fill(self.limits.tokens)

    def finish(self) -> Iterator[tuple[Piece, int, int]]:
        while self.held:
            yield from self._fill(min(self.limits.tokens, 1 << (self.held.bit_length() - 1)) if self.held < self.limits.tokens else self.limits.tokens)


def _batch(rows: list[tuple[Piece, int, int]], kind: pa.DataType, id_col: str) -> pa.RecordBatch:
    pieces, sequences, offsets = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p.example for p in pieces], kind), pa.array([p.start for p in pieces], pa.int64()), pa.array([len(p.ids) for p in pieces], pa.int64()),
            pa.array([p.ids.astype("<u4").tobytes() for p in pieces], pa.binary()), pa.array([p.example_tokens for p in pieces], pa.int64()),
            pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
        ],
        [id_col, "start", "length", "tokens", "example_tokens", "sequence_id", "offset"],
    )


def _packed(examples: Iterator[Piece], limits: SequenceLimits, kind: pa.DataType, id_col: str) -> Iterator[pa.RecordBatch]:
    packer = Packer(limits, TaskContext.get().partitionId() << 32)
    rows: list[tuple[Piece, int, int]] = []
    for example in examples:
        rows.extend(packer.add(example))
        if len(rows) >= 1000:
            yield _batch(rows, kind, id_col)
            rows = []
    rows.extend(packer.finish())
    if rows:
        yield _batch(rows, kind, id_col)


def pack_examples(examples: DataFrame, id_col: str, tokens_col: str, prompt_col: str | None = None, limits: SequenceLimits | None = None) -> DataFrame:
    """Instruction examples, given as arrays of token ids, packed into sequences.

    The first ``prompt_col`` ids of an example bear no loss (none if it is null or not given).
    There is a row for each piece: id, ``start`` in the example, ``length``, ``tokens`` (its ids as
    little-endian unsigned 32-bit numbers), ``example_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. An example with null or no tokens has no piece; repeated rows are packed again.
    """
    limits = limits or SequenceLimits()
    prompt = F.coalesce(examples[prompt_col].cast("long"), F.lit(0)) if prompt_col else F.lit(0).cast("long")
    id_type = to_arrow_type(examples.schema[id_col].dataType)
    small_batches(examples.sparkSession)
    chosen = examples.select(examples[id_col].alias("id"), F.coalesce(examples[tokens_col].cast("array<long>"), F.array().cast("array<long>")).alias("tokens"), prompt.alias("prompt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for example, tokens, prompt in zip(*(batch.column(k) for k in range(3))):
                    ids = np.array(tokens.as_py(), np.uint32)
                    yield Piece(example.as_py(), ids, 0, prompt.as_py(), len(ids))

        return _packed(pieces(), limits, id_type, id_col)

    return chosen.mapInArrow(tidy(run), f"`{id_col}` {examples.schema[id_col].dataType.simpleString()}, {PIECES}")


def pack_texts(documents: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", limits: SequenceLimits | None = None) -> DataFrame:
    """Whole texts, tokenized and ended by ``end_id``, packed into sequences; all ids bear loss.

    Unless ``limits`` says otherwise, a sequence may hold any number of texts.

    Rows are those of :func:`pack_examples`. A null or empty text is the end id alone. Repeated
    rows are packed again, other columns are ignored, and an empty table gives an empty result.
    """
    limits = limits or SequenceLimits(segments=SequenceLimits.tokens)
    id_type = to_arrow_type(documents.schema[id_col].dataType)
    small_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            encoder = word_tokenizer(tokenizer)
            for batch in batches:
                names = batch.column(1).to_pylist()
                for first, texts in text_blocks(batch.column(0)):
                    ids, bounds = encoder.encode(texts)
                    for k in range(len(texts)):
                        own = np.append(ids[bounds[k] : bounds[k + 1]], np.uint32(end_id))
                        yield Piece(names[first + k], own, 0, 0, len(own))

        return _packed(pieces(), limits, id_type, id_col)

    chosen = documents.select(documents[text_col].cast("string").alias("text"), documents[id_col].alias("id"))
    return chosen.mapInArrow(tidy(run), f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, {PIECES}")


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("word_bpe_49k.json", tokenizer_folder), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")
