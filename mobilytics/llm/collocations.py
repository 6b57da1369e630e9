"""Phrases whose words occur together more often than apart, by stripes.

A stripe belongs to a prefix of one or more words and counts the words that follow it. Tasks build the
stripes of their texts; equal prefixes are then merged word by word. One set of stripes gives all that
the scores need: an entry is the count of a phrase and the total of each longer phrase's first part, and the
greatest entry tells whether a longer phrase takes its place.

A phrase is no more frequent than its parts. So the texts are read once for each length, and a phrase is only counted
where both parts that are one word shorter are frequent. A reading makes no more entries than the texts have words. Tasks
know the frequent ones from a bitmap of bounded size; it may let others pass, which costs time but changes no count, as all
counts are complete.
Words and phrases are told apart by 64-bit hashes until the frequent ones get their text back.

The stripe of a very common prefix is dealt over tasks by its next words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobilytics.llm.storage import stored
from mobilytics.llm.text import TextBlock, mix, small_batches, text_blocks, tidy

#: What each byte is: 0 part of a word, 1 between words, 2 the end of a piece. No phrase goes over the end of a piece.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2

#: Entries that a task counts at once.
HELD = 1 << 21
#: Bits of the bitmap for each frequent phrase, and at most.
BITS_EACH, MOST_BITS = 64, 1 << 30
#: A prefix with more than this share of all words has its stripe dealt over as many tasks as PARTS.
COMMON, PARTS = 1e-4, 64


@dataclass(frozen=True)
class PhraseSettings:
    #: Occurrences that a phrase needs.
    least: int = 100
    #: Words of the longest phrases.
    longest: int = 5
    #: Percentage of a phrase's occurrences inside one longer phrase from which on it is dropped.
    covered: int = 100
    #: Phrases reported for each language.
    top: int = 2000


def _join(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of a prefix and the next word."""
    return mix(prefix * np.uint64(0x9E3779B97F4A7C15) + word)


class Words:
    """The words of a block of texts; ``joined[i]`` tells whether word ``i + 1`` follows word ``i`` in the same piece."""

    def __init__(self, texts: list[bytes], languages: np.ndarray):
        self.block = TextBlock(texts, lower=True)
        kind = KIND[self.block.data]
        inside = np.concatenate([[False], kind == 0])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text = np.repeat(np.arange(len(texts)), self.block.counts(self.starts))
        self.hashes = mix(self.block.hashes(self.starts, self.ends) ^ languages[self.text])
        self.joined = np.diff(np.cumsum(kind == 2)[self.starts]) == 0


def _over_texts(docs: DataFrame, schema: str, count: Callable[[Iterator[tuple[Words, pa.Array]]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``count`` applied in each task to the words of all texts and the texts' languages."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def words() -> Iterator[tuple[Words, pa.Array]]:
            for batch in batches:
                languages = batch.column(2).to_numpy().view(np.uint64)
                for first, texts in text_blocks(batch.column(0)):
                    yield Words(texts, languages[first : first + len(texts)]), batch.column(1).slice(first, len(texts))

        yield from count(words())

    return docs.select("text", "lang", F.xxhash64("lang").alias("code")).mapInArrow(tidy(run), schema)


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word, hash and count of every word."""

    def merged(parts: list[tuple]) -> pa.RecordBatch:
        hashes, counts = (np.concatenate(x) for x in list(zip(*parts))[:2])
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        words, languages = (pa.chunked_array(x).take(pa.array(first)).combine_chunks() for x in list(zip(*parts))[2:])
        totals = np.bincount(which, counts).astype(np.int64)
        return pa.RecordBatch.from_arrays([languages, words.cast(pa.string()), pa.array(hashes[first].view(np.int64)), pa.array(totals)], ["lang", "word", "hash", "count"])

    def count(blocks: Iterator[tuple[Words, pa.Array]]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for words, languages in blocks:
            hashes, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            raw = words.block.data.tobytes()
            texts = pa.array([raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())], pa.binary())
            parts.append((hashes, counts, texts, languages.take(pa.array(words.text[first]))))
            held += len(hashes)
            if held > HELD // 2:
                yield merged(parts)
                parts, held = [], 0
        if parts:
            yield merged(parts)

    found = _over_texts(docs, "lang string, word string, hash long, count long", count)
    return found.groupBy("lang", "word", "hash").agg(F.sum("count").alias("count"))


class Frequent:
    """The hashes of frequent phrases as a bitmap, and those of the very common ones."""

    def __init__(self, phrases: DataFrame, total: int):
        entries = phrases.count()
        self.bits = min(MOST_BITS, 1 << (max(1 << 15, entries * BITS_EACH) - 1).bit_length())
        bit = F.col("hash").bitwiseAND(F.lit(self.bits - 1)) + 1  # Spark's bitmaps count from one
        pages = phrases.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bitmap")).toArrow()
        size = 4096
        self.bitmap = np.zeros(max(self.bits // 8, size) + size, np.uint8)
        for page, bitmap in zip(pages.column("page").to_pylist(), pages.column("bitmap").to_pylist()):
            self.bitmap[(page - 1) * size : page * size] = np.frombuffer(bitmap, np.uint8)
        common = phrases.where(F.col("count") > total * COMMON).select("hash").toArrow()  # no more than 1 / COMMON
        self.common = np.sort(common.column("hash").to_numpy().view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes are in the bitmap: all of frequent phrases and few others."""
        at = (hashes & np.uint64(self.bits - 1)).astype(np.int64)
        return (self.bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    def common_ones(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes are of very common phrases."""
        return self.common[np.searchsorted(self.common, hashes) % len(self.common)] == hashes if len(self.common) else np.zeros(len(hashes), bool)


def _added(prefix: np.ndarray, following: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries in order, with the counts of equal ones added."""
    order = np.lexsort((following, prefix))
    prefix, following = prefix[order], following[order]
    first = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (following[1:] != following[:-1])))
    return prefix[first], following[first], np.add.reduceat(counts[order], first)


def _stripes(prefix: np.ndarray, following: np.ndarray, counts: np.ndarray, common: np.ndarray) -> pa.RecordBatch:
    """Counters of the words that follow each prefix, one row for each prefix, or several for ``common`` ones.

    The entries are different ones and ordered by prefix.
    """
    part = np.where(common, following % np.uint64(PARTS), 0).astype(np.int32)
    if part.any():  # within a prefix, the parts together
        order = np.lexsort((part, np.cumsum(np.append(False, prefix[1:] != prefix[:-1]))))
        prefix, part, following, counts = prefix[order], part[order], following[order], counts[order]
    first = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])))
    bounds = np.append(first, len(prefix)).astype(np.int32)
    lists = (pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (following.view(np.int64), counts))
    return pa.RecordBatch.from_arrays([pa.array(prefix[first].view(np.int64)), pa.array(part[first]), *lists], ["prefix", "part", "following", "counts"])


def count_following(texts: DataFrame, frequent: Frequent, known: int, least: int) -> DataFrame:
    """prefix, following and count of the phrases of ``known`` words and one more that occur ``least`` times.

    ``frequent`` has the frequent phrases of ``known`` words. Only phrases that begin and end with one are counted.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prefix and next word at every place of a phrase, each counted once."""
        hashes, joined = words.hashes, words.joined
        prefix, whole = hashes, np.ones(len(hashes), bool)
        for size in range(2, known + 1):
            prefix, whole = _join(prefix[:-1], hashes[size - 1 :]), whole[:-1] & joined[size - 2 :]
        whole &= shared.value.may_hold(prefix)
        at = np.flatnonzero(whole[:-1] & whole[1:] & joined[known - 1 :])
        return prefix[at], hashes[at + known], np.ones(len(at), np.int64)

    def count(blocks: Iterator[tuple[Words, pa.Array]]) -> Iterator[pa.RecordBatch]:
        held, new = [], 0
        for words, _ in blocks:
            if len(words.hashes) > known:
                held.append(places(words))
                new += len(held[-1][0])
            if new > HELD:
                held, new = [_added(*map(np.concatenate, zip(*held)))], 0
                if len(held[0][0]) > HELD:  # equal entries stay together as long as they fit
                    yield _stripes(*held[0], shared.value.common_ones(held[0][0]))
                    held = []
        if sum(len(x[0]) for x in held):
            entries = _added(*map(np.concatenate, zip(*held)))
            yield _stripes(*entries, shared.value.common_ones(entries[0]))

    stripes = _over_texts(texts, "prefix long, part int, following array<long>, counts array<long>", count)
    return merge_stripes(stripes, least)


def merge_stripes(stripes: DataFrame, least: int) -> DataFrame:
    """The entries that reach ``least`` once the stripes of equal prefixes are added word by word, with the hash of each phrase."""
    dealt = stripes.repartition("prefix", "part")  # the entries stay where their stripe is
    entries = dealt.select("prefix", "part", F.explode(F.arrays_zip("following", "counts")).alias("entry"))
    merged = entries.groupBy("prefix", "part", F.col("entry.following").alias("following")).agg(F.sum("entry.counts").alias("count"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, following = (batch.column(i).to_numpy().view(np.uint64) for i in range(2))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_join(prefix, following).view(np.int64))], ["prefix", "following", "count", "hash"])

    return merged.where(F.col("count") >= least).select("prefix", "following", "count").mapInArrow(run, "prefix long, following long, count long, hash long")


def _grown(stripes: DataFrame, shorter: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases that are one word longer than ``shorter``, with the counts of their parts at every cut.

    ``lefts`` has those of the first one, two and more words, ``rights`` those of what is left.
    """
    heads = shorter.select(F.col("hash").alias("prefix"), "lang", F.col("phrase").alias("head"), F.concat("lefts", F.array("count")).alias("lefts"))
    lasts = words.select(F.col("hash").alias("following"), F.col("phrase").alias("last"))
    phrases = stripes.join(heads, "prefix").join(lasts, "following").withColumn("phrase", F.concat_ws(" ", "head", "last"))
    phrases = phrases.withColumn("tail", F.expr("substr(phrase, instr(phrase, ' ') + 1)"))
    tails = shorter.select("lang", F.col("phrase").alias("tail"), F.col("hash").alias("rest"), F.concat(F.array("count"), "rights").alias("rights"))
    return phrases.join(tails, ["lang", "tail"]).select("lang", "phrase", "hash", "count", "lefts", "rights", "prefix", "rest")


def lowest_cut() -> Column:
    """Score, place and parts of a phrase's cut with the lowest score, the first of equal ones, in exact numbers of up to 38 digits."""
    number = "cast({} as decimal(20, 0))".format
    score = f"(1000 * {number('count')} * {number('n')}) div ({number('lefts[k - 1]')} * {number('rights[k - 1]')})"
    return F.expr(f"array_min(transform(sequence(1, size(lefts)), k -> struct({score} as score, k, lefts[k - 1] as l, rights[k - 1] as r)))")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", settings: PhraseSettings | None = None) -> DataFrame:
    """The phrases of each language that score highest: lang, rank, phrase, a, l, r, n and score.

    ``a`` is how often a phrase occurs, ``l`` and ``r`` how often its two parts do, ``n`` the number of words of the language, and
    the score ``1000 * a * n / (l * r)`` rounded down, at the cut where it is lowest. Letters A to Z are lower-cased. A phrase that
    mostly occurs inside a longer one is left out. Null and empty texts have no words; texts without a language are of ``und``.
    Repeated rows count as often as they occur; other columns are ignored.
    """
    settings = settings or PhraseSettings()
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    counted = stored(count_words(texts))
    total = counted.agg(F.sum("count")).first()[0] or 0
    none = F.array().cast("array<long>")
    words = counted.where(F.col("count") >= settings.least).select("lang", F.col("word").alias("phrase"), "hash", "count", none.alias("lefts"), none.alias("rights"))

    levels = [words]
    for known in range(1, settings.longest):
        stripes = stored(count_following(texts, Frequent(levels[-1], total), known, settings.least))
        levels.append(stored(_grown(stripes, levels[-1], words)))
    phrases = levels[1]
    for level in levels[2:]:
        phrases = phrases.unionByName(level)

    # A phrase inside a much longer one is also inside one that is a single word longer, which is no less frequent.
    around = phrases.select(F.explode(F.array("prefix", "rest")).alias("hash"), "count").groupBy("hash").agg(F.max("count").alias("around"))
    alone = phrases.join(around, "hash", "left").where(F.coalesce(100 * F.col("around") < settings.covered * F.col("count"), F.lit(True)))
    totals = counted.groupBy("lang").agg(F.sum("count").alias("n"))
    scored = alone.join(totals, "lang").withColumn("cut", lowest_cut()).select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= settings.top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
