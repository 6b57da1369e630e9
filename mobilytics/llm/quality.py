"""Quality rules on how much of a text repeats itself.

Rolling hashes of word n-grams of several lengths, and hashes of lines, find what occurs more
than once within a text. The measure is the share of the text's characters that lies inside such
repeats, so one long repeated passage weighs more than many repeated short phrases.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilytics.llm.text import SPACE, TextBlock, map_texts, mix, window_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
BASE_WINDOW = 3


@dataclass(frozen=True)
class RepetitionRules:
    """Limits beyond which a text is rejected."""

    min_words: int = 50
    #: Share of the words that may lie in repeated windows of three words.
    max_repeat_words: float = 0.5
    #: Share of the characters that may lie in repeated n-grams, by the n-gram's words.
    max_ngram_chars: dict[int, float] = field(default_factory=lambda: {5: 0.50, 8: 0.48, 12: 0.45})
    #: Share of the characters that may lie in lines that repeat an earlier one.
    max_line_chars: float = 0.40
    #: Symbols for each word.
    max_symbols: float = 0.30


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have an equal one with the same owner, and which have an equal earlier one."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | later, later


def _covered(windows: np.ndarray, size: int, words: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that starts at one of ``windows``."""
    steps = np.zeros(words + 1, np.int64)
    np.add.at(steps, windows, 1)
    np.add.at(steps, windows + size, -1)
    return np.cumsum(steps[:-1]) > 0


def measure(texts: list[bytes], lengths: list[int]) -> dict[str, np.ndarray]:
    """Counts for each text; ``ngram_chars_N`` are the characters in repeated n-grams of N words."""
    block = TextBlock(texts)
    starts, ends = block.words()
    owner = np.searchsorted(block.ends, starts)
    n = len(texts)

    letters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])  # bytes that begin a character
    chars = letters[ends] - letters[starts]
    total = lambda items, weights=None: np.bincount(items, weights, minlength=n).astype(np.int64)
    found = {"n_words": total(owner), "word_chars": total(owner, chars), "n_symbols": block.counts(np.flatnonzero(SYMBOLS[block.data]))}

    line_ends = np.flatnonzero(block.data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    solid = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[solid], line_ends[solid]
    line_owner = np.searchsorted(block.ends, line_starts)
    _, later = _repeats(line_owner, block.hashes(line_starts, line_ends))
    char_sums = np.concatenate([[0], np.cumsum(chars)])
    line_chars = char_sums[np.searchsorted(starts, line_ends)] - char_sums[np.searchsorted(starts, line_starts)]
    found |= {"n_dup_lines": total(line_owner[later]), "dup_line_chars": total(line_owner[later], line_chars[later])}

    hashes = block.hashes(starts, ends)
    candidates = None
    for size in [BASE_WINDOW, *sorted(lengths)]:
        rolled = window_hashes(hashes, size)
        within = np.flatnonzero(owner[: len(rolled)] == owner[size - 1 :]) if len(rolled) else np.arange(0)
        if candidates is not None:  # a longer window repeats only where the shorter one at its start does
            within = within[candidates[within]]
        twice, _ = _repeats(owner[within], rolled[within])
        covered = _covered(within[twice], size, len(starts))
        name = "repeat_words" if size == BASE_WINDOW else f"ngram_chars_{size}"
        found[name] = total(owner[covered], None if size == BASE_WINDOW else chars[covered])
        candidates = np.zeros(len(starts), bool)
        candidates[within[twice]] = True
    return found


def repetition(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: RepetitionRules | None = None) -> DataFrame:
    """One row for each input row with its measures, ``base_failed`` and ``kept``.

    ``id_col`` may be of any type, also a struct of all the row's columns.

    A null or empty text has no words and fails the minimum. Repeated rows give repeated results,
    other columns are ignored, and an empty table gives an empty result.
    """
    rules = rules or RepetitionRules()
    sizes = sorted(rules.max_ngram_chars)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "repeat_words", *(f"ngram_chars_{k}" for k in sizes)]

    def run(texts: list[bytes], rest: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(texts, sizes)
        return pa.RecordBatch.from_arrays([rest.column(0), *(pa.array(found[k]) for k in names)], [id_col, *names])

    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType), *(T.StructField(k, T.LongType()) for k in names)])
    measured = map_texts(df, text_col, [id_col], schema, run)
    failed = (F.col("n_words") < rules.min_words) | (F.col("repeat_words") > rules.max_repeat_words * F.col("n_words"))
    rejected = (F.col("dup_line_chars") > rules.max_line_chars * F.col("word_chars")) | (F.col("n_symbols") > rules.max_symbols * F.col("n_words"))
    for size, most in rules.max_ngram_chars.items():
        rejected |= F.col(f"ngram_chars_{size}") > most * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition measures and the verdict for every document."""
    found = repetition(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("repeat_words", "n_repeat_words")
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*counts, *(c for c in found.columns if c not in counts))
