"""Texts as numpy arrays of bytes inside Spark tasks.

:func:`map_texts` hands a function blocks of whole texts, a quarter of a megabyte at a time, so
memory stays bounded whatever the size of a partition; only a single text longer than a block
makes a larger one. Words are runs of bytes other than ASCII white space. No byte of a
multi-byte UTF-8 character is white space, so working on bytes finds the same words as working
on characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 18
#: The session's setting for how much Spark hands to Python at once, and the size used for texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class TextBlock:
    """Consecutive texts in one array of bytes, each ended by a line feed.

    ``starts[i]`` is the first byte of text ``i`` and ``ends[i]`` the place of its line feed.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        joined = b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(joined, np.uint8)
        if lower:
            self.data = LOWER[self.data]
        self.ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word, in order."""
        inside = np.concatenate([[False], ~SPACE[self.data]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte positions lie in each text."""
        return np.diff(np.searchsorted(positions, np.append(self.starts, len(self.data))))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each given run of bytes."""
        return span_hashes(BYTE_CODES[self.data], starts, ends)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps))
    return found[0], found[1]


def mix(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of ``values[start:end]`` for each pair of bounds.

    Equal runs have equal hashes wherever they stand. All runs cost one pass over the values.
    """
    power, inverse = _powers(1 << max(10, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every run of ``size`` consecutive values."""
    first = np.arange(max(0, len(values) - size + 1))
    return span_hashes(values, first, first + size)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of an Arrow column as ``(row of the first, texts)``; a null is an empty text."""
    texts, size, first = [], 0, 0
    for row, value in enumerate(column.cast(pa.large_binary())):
        texts.append(value.as_py() or b"")
        size += len(texts[-1])
        if size >= BLOCK_BYTES:
            yield first, texts
            texts, size, first = [], 0, row + 1
    if texts:
        yield first, texts


def small_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python a few megabytes at a time.

    Its usual batch of ten thousand rows can take more memory than a task has.
    """
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for a task, giving freed memory back to the system at its end.

    Python workers live on after a task, beside those of other tasks.
    """

    def tidied(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
                trim(0)

    return tidied


def map_texts(
    df: DataFrame, text: str, others: Iterable[str], schema: str | T.StructType,
    function: Callable[[list[bytes], pa.RecordBatch], pa.RecordBatch | None],
) -> DataFrame:
    """``function`` applied to blocks of whole texts and the other columns of the same rows."""
    others = list(others)
    small_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.select(range(1, 1 + len(others)))
            for first, texts in text_blocks(batch.column(0)):
                made = function(texts, rest.slice(first, len(texts)))
                if made is not None:
                    yield made

    columns = [df[text].cast("string").alias("text"), *(df[c].alias(f"other{i}") for i, c in enumerate(others))]
    return df.select(columns).mapInArrow(tidy(run), schema)
