"""Benchmark questions found in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed placeholders, other words
are lower-cased and stripped of punctuation. Windows of template words are hashed, and equal
hashes join documents with benchmark items. Windows are also hashed with their real values, which
finds copies of those that are hardly more than placeholders. Numbers may change freely, as equal numbers often have
different roles. Names and units must correspond one to one along an alignment; where one does not,
the windows that hold it do not count, and the others do.

The benchmark is taken in blocks of limited size. Each block is sent to all tasks and meets all
documents, so a benchmark of any size works, and documents are never shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilytics.llm.text import TextBlock, map_texts, window_hashes

UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams ton tons lb lbs oz pound pounds "
    "ml l liter liters litre litres s sec second seconds min minute minutes h hour hours day days week weeks month months "
    "year years percent % usd eur dollar dollars cent cents euro euros degrees celsius kmh mph watt watts volt volts"
).split()

WORD, NUMBER, NAME, UNIT = range(4)
_PLACEHOLDERS = np.array([0, 0x1F3A5B7C9D, 0x2E4B6D8FA1, 0x3D5C7E9FB3], np.uint64)


def _bytes(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


_DIGIT, _UPPER = _bytes(b"0123456789"), _bytes(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARK, _STOP = _bytes(b".,;:!?\"'()[]{}*_"), _bytes(b".!?:")


@dataclass(frozen=True)
class LeakRules:
    """When a benchmark item counts as contained in a document."""

    window: int = 8
    #: Least words that are not placeholders in a window that may match with other values.
    literal: int = 4
    #: Least share of the item's words inside matching windows.
    coverage: float = 0.6
    #: Characters of benchmark text in a block.
    block_chars: int = 8_000_000


def _unit_hashes() -> np.ndarray:
    block = TextBlock([u.encode() for u in UNITS])
    return block.hashes(*block.words())


_UNIT_HASHES = _unit_hashes()


class Templates:
    """Template words of a block of texts: hash, kind and value of each, and its place."""

    def __init__(self, texts: list[bytes]):
        raw, block = TextBlock(texts), TextBlock(texts, lower=True)
        data = raw.data
        self.origins = raw.starts
        self.starts, self.ends = raw.words()
        self.bounds = np.searchsorted(self.starts, np.append(raw.starts, len(data)))
        begin, end = self.starts.copy(), self.ends.copy()
        while (trim := (end - begin > 1) & _MARK[data[end - 1]]).any():
            end -= trim
        while (trim := (end - begin > 1) & _MARK[data[begin]]).any():
            begin += trim
        self.values = block.hashes(begin, end)

        digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
        number = digits[end] > digits[begin]
        lines = np.concatenate([[0], np.cumsum(data == 10)])
        after = np.ones(len(begin), bool)  # the first word of a sentence may be capitalised without being a name
        after[1:] = _STOP[data[self.ends[:-1] - 1]] | (lines[self.starts[1:]] > lines[self.ends[:-1]])
        name = _UPPER[data[begin]] & (end - begin > 1) & ~_UPPER[data[np.minimum(begin + 1, len(data) - 1)]] & ~after
        unit = np.isin(self.values, _UNIT_HASHES)
        unit[1:] &= number[:-1]
        unit[:1] = False
        self.kinds = np.select([number, unit, name], [NUMBER, UNIT, NAME], WORD)
        self.hashes = np.where(self.kinds == WORD, self.values, _PLACEHOLDERS[self.kinds])

    def windows(self, size: int, literal: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of the windows that lie in one text.

        Every window has the hash of its real words, so copies always match. One with enough literal
        words also has that of its template.
        """
        exact, hashes = window_hashes(self.values, size), window_hashes(self.hashes, size)
        words = np.concatenate([[0], np.cumsum(self.kinds == WORD)])
        owner = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        first = np.arange(len(hashes))
        first = first[owner[first] == owner[first + size - 1]]
        alike = first[(words[first + size] - words[first] >= min(literal, size)) & (hashes[first] != exact[first])]
        return np.concatenate([first, alike]), np.concatenate([exact[first], hashes[alike]])


def _covered(first: list[int], size: int) -> list[int]:
    """The words in windows of ``size`` words, in order."""
    return sorted({w for f in first for w in range(f, f + size)})


class Benchmark:
    """A block of benchmark items, indexed by the hashes of their windows."""

    def __init__(self, items: list[tuple[object, bytes]], rules: LeakRules):
        self.rules, self.names = rules, [name for name, _ in items]
        self.templates = Templates([text for _, text in items])
        lengths = np.diff(self.templates.bounds)
        self.index: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for size in np.unique(np.minimum(lengths[lengths > 0], rules.window)).tolist():  # a short item is one window
            first, hashes = self.templates.windows(size, rules.literal)
            items_of = np.searchsorted(self.templates.bounds, first, side="right") - 1
            for word, value, item in zip(first.tolist(), hashes.tolist(), items_of.tolist()):
                if min(lengths[item], rules.window) == size:
                    self.index[size][value].append((item, word))
        self.index = {size: dict(found) for size, found in self.index.items()}
        self.sorted = {size: np.sort(np.fromiter(found, np.uint64, len(found))) for size, found in self.index.items()}

    def _agreeing(self, document: Templates, shift: int, words: list[int], size: int) -> list[int]:
        """The windows, by first word, whose names and units correspond one to one in the whole alignment.

        Of several counterparts the most frequent is taken, at a tie an equal one, then the earliest.
        """
        slots = [w for w in _covered(words, size) if self.templates.kinds[w] in (NAME, UNIT)]
        pairs = {w: (int(self.templates.values[w]), int(document.values[w + shift])) for w in slots}
        taken: dict[int, int] = {}
        back: dict[int, int] = {}
        for (a, b), _ in sorted(Counter(pairs.values()).items(), key=lambda x: (-x[1], x[0][0] != x[0][1])):
            if a not in taken and b not in back:
                taken[a], back[b] = b, a
        wrong = np.array([w for w in slots if taken.get(pairs[w][0]) != pairs[w][1]], np.int64)
        first = np.array(words)
        return first[np.searchsorted(wrong, first) == np.searchsorted(wrong, first + size)].tolist()

    def search(self, texts: list[bytes]) -> list[tuple]:
        """``(text, item, coverage, slots, changed slots, start, end)`` for each item contained in a text."""
        document = Templates(texts)
        aligned: dict[tuple[int, int], dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for size, index in self.index.items():
            first, hashes = document.windows(size, self.rules.literal)
            known = self.sorted[size]
            hit = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            owner = np.searchsorted(document.bounds, first[hit], side="right") - 1
            for text, at, value in zip(owner.tolist(), first[hit].tolist(), hashes[hit].tolist()):
                for item, word in index[value]:
                    aligned[text, item][at - word].add(word)
        found = []
        for (text, item), shifts in aligned.items():
            length = int(self.templates.bounds[item + 1] - self.templates.bounds[item])
            size = min(length, self.rules.window)
            covered: set[int] = set()
            slots = changed = 0
            places = []
            for shift, first in shifts.items():
                words = _covered(self._agreeing(document, shift, sorted(first), size), size)
                if words:
                    covered.update(words)
                    pairs = {(int(self.templates.values[w]), int(document.values[w + shift])) for w in words if self.templates.kinds[w] != WORD}
                    slots, changed = slots + len(pairs), changed + sum(a != b for a, b in pairs)
                    places += [words[0] + shift, words[-1] + shift]
            coverage = len(covered) / length
            if covered and coverage >= self.rules.coverage:
                origin = int(document.origins[text])
                found.append((text, item, coverage, slots, changed, int(document.starts[min(places)]) - origin, int(document.ends[max(places)]) - origin))
        return found


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", rules: LeakRules | None = None,
) -> DataFrame:
    """A row for each document and benchmark item that it contains.

    ``coverage`` is the share of the item's words found, ``n_slots`` and ``n_changed`` count
    placeholders and those with another value, and ``start`` and ``end`` bound the passage in the
    document's UTF-8 bytes. Null and empty texts contain nothing and are contained in nothing. Each
    row of a repeated document or item gives its own result rows. An item shorter than a window must
    occur whole. Other columns are ignored.
    """
    rules = rules or LeakRules()
    items = benchmark.select(benchmark[item_col].alias("item"), benchmark[item_text_col].alias("text")).where("text is not null")
    blocks = 1 + int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // rules.block_chars
    id_type, item_type = documents.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, coverage double, n_slots long, n_changed long, start long, `end` long"

    def leaks(block: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()  # about block_chars characters
        index = Benchmark([(r.item, r.text.encode()) for r in chosen], rules)
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def run(texts: list[bytes], rest: pa.RecordBatch) -> pa.RecordBatch | None:
            found = shared.value.search(texts)
            if not found:
                return None
            text, item, *measures = zip(*found)
            return pa.RecordBatch.from_arrays(
                [rest.column(0).take(pa.array(text)), pa.array([shared.value.names[i] for i in item]), *(pa.array(m) for m in measures)],
                [id_col, item_col, "coverage", "n_slots", "n_changed", "start", "end"],
            )

        return map_texts(documents, text_col, [id_col], schema, run)

    return reduce(DataFrame.unionAll, [leaks(k) for k in range(blocks)])


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items, with the items and the places."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
