"""Licence texts inside documents, also with words changed, added or left out.

An inverted index of fingerprints gives candidates. Fingerprints are runs of three words; those of long
templates are winnowed, so that any four words in a row still share one. A changed short notice may
share no such run, so short templates are found by single words: if a text may lack ``m`` of a template's
words, it has one of any ``m + 1``, and the rarest are taken.

Words left out or added shift what follows, and over a long text the shifts add up. So the hits of
a template are gathered as long as each is close to the one before, and a sequence alignment within the
band of all their shifts counts the words of the template that the document has in order, and finds where they stand.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from importlib.resources import files
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mobilytics.llm.text import SPACE, TextBlock, map_texts, window_hashes

#: One-line notices, the usual notices in source files, and whole licence texts, by name.
TEMPLATES = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files("mobilytics.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}

_EDGE = SPACE.copy()
_EDGE[list(b".,;:!?\"'()[]{}*#")] = True

#: Other words between a word at the edge of a match and the next one by which it is no part of the match.
LONELY = 16
#: Words before the first and behind the last fingerprint by which a match may be longer than its template.
MARGIN = 12


@dataclass(frozen=True)
class LicenseRules:
    #: Words in a fingerprint, and the most words of a template that is found by single words.
    words: int = 3
    short: int = 20
    #: From this many words on, of every two neighbouring fingerprints of a template one is kept.
    winnowed: int = 200
    #: Such a template is looked for where it has a fingerprint for every so many words. With a quarter of the words missing, about one in ten is left.
    sparse: int = 40
    #: Words by which a match may lie beside the shifts of its fingerprints, besides a twentieth of the template.
    band: int = 4
    #: Least share of a template's words.
    coverage: float = 0.75


def _words(texts: list[bytes]) -> tuple[TextBlock, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    block = TextBlock(texts, lower=True)
    inside = np.concatenate([[False], ~_EDGE[block.data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return block, starts, ends, block.hashes(starts, ends), np.searchsorted(starts, np.append(block.starts, len(block.data)))


def _common(template: list[int], words: list[int], low: int, high: int) -> tuple[int, int]:
    """Length of the longest common subsequence of both, with word ``k`` of the template at ``k + low`` to ``k + high``, and where it ends at the earliest.

    Single words far behind the others don't count.

    The places of ``words`` are the bits of long numbers. A zero in ``rest`` is a place up to which the subsequence is one longer.
    """
    places = dict.fromkeys(template, 0)
    for place, word in enumerate(words):
        if word in places:
            places[word] |= 1 << place
    rest = full = (1 << len(words)) - 1
    for k, word in enumerate(template):
        if k + high >= 0 and places[word]:
            found = rest & places[word] & ((1 << (k + high + 1)) - (1 << max(0, k + low)))
            rest = ((rest + found) | (rest - found)) & full
    longer = rest ^ full
    while (last := longer.bit_length() - 1) - (before := longer ^ (1 << max(last, 0))).bit_length() >= LONELY and before:
        longer = before
    return longer.bit_count(), last


def align(template: list[int], words: list[int], hits: list[tuple[int, int]], beside: int, least: float = 0) -> tuple[int, int, int]:
    """Template words found in order in ``words``, and the first and last place.

    ``hits`` are places in both that belong together; the rest is looked for at their shifts, and up to ``beside``
    words off. Where fewer than ``least`` can be found, the search ends early with none.
    """
    shifts = [place - at for place, at in hits]
    low, high = min(shifts) - beside, max(shifts) + beside
    (first, first_at), (last, last_at) = hits[0], hits[-1]
    slack = min(beside, MARGIN)
    begin, end = max(0, first - first_at - slack), last + len(template) - last_at + slack
    near = words[begin:end]
    held = set(near)
    if sum(word in held for word in template) < least:
        return 0, -1, -1
    matches, last = _common(template, near, low - begin, high - begin)
    if not matches:
        return 0, -1, -1
    turn = last - len(template) + 1  # seen from the end, shifts are these less the old ones
    matches, first = _common(template[::-1], near[last::-1], turn - high + begin, turn - low + begin)
    return matches, begin + last - first, begin + last


def _together(hits: list[tuple[int, int]], drift: int, least: float) -> list[list[tuple[int, int]]]:
    """Hits in rows in which the shift of each is within ``drift`` of an earlier one's; rows of fewer than ``least`` go."""
    rows: list[list[tuple[int, int]]] = []
    for place, at in hits:
        near = [row for row in rows if abs(row[-1][0] - row[-1][1] - place + at) <= drift]
        if len(near) == 1:
            near[0].append((place, at))
        else:
            rows = [row for row in rows if row not in near] + [sorted(hit for row in near for hit in row) + [(place, at)]]
    return [row for row in rows if len(row) >= least]


def _apart(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of overlapping ``(first, last, matches)``, the one with most matches, then the shortest."""
    kept: list[tuple[int, int, int]] = []
    for match in sorted(found):
        if not kept or match[0] > kept[-1][1]:
            kept.append(match)
        else:
            kept[-1] = max(kept[-1], match, key=lambda m: (m[2], m[0] - m[1]))
    return kept


class _Index:
    """Places in templates by hash."""

    def __init__(self, entries: list[tuple[int, int, int]]):
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for value, template, place in entries:
            self.places[value].append((template, place))
        self.places = dict(self.places)
        self.known = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))

    def hits(self, values: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
        """The places in ``values`` that are known, with those in templates."""
        if not len(self.known):
            return []
        hit = np.flatnonzero(self.known[np.minimum(np.searchsorted(self.known, values), len(self.known) - 1)] == values)
        return [(place, self.places[value]) for place, value in zip(hit.tolist(), values[hit].tolist())]


def _indexes(parts: list[np.ndarray], rules: LicenseRules) -> tuple[_Index, _Index]:
    """An index of single words of the short templates, and one of the runs of words of the others."""
    count = Counter(np.concatenate([*parts, _words([t.encode() for t in TEMPLATES.values()])[3]]).tolist())
    single, runs = [], []
    for t, part in enumerate(parts):
        if len(part) > max(rules.short, rules.words):
            marks = window_hashes(part, rules.words)
            kept = np.ones(len(marks), bool)
            if len(part) >= rules.winnowed:
                less = marks[:-1] <= marks[1:]
                kept = np.append(less, False) | np.append(False, ~less)
                _, which, times = np.unique(marks, return_inverse=True, return_counts=True)
                kept &= times[which] == 1  # one that stands at several places tells little about the shift
            runs += [(int(marks[place]), t, int(place)) for place in np.flatnonzero(kept)]
        else:
            lacking = len(part) - ceil(rules.coverage * len(part))
            single += [(int(part[place]), t, place) for place in sorted(range(len(part)), key=lambda k: count[int(part[k])])[: lacking + 1]]
    return _Index(single), _Index(runs)


def license_matches(documents: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", rules: LicenseRules | None = None) -> DataFrame:
    """A row for each place where a document holds a template.

    ``coverage`` is the share of the template's words found there, ``start`` and ``end`` bound the place in
    the document's UTF-8 bytes. Null and empty texts hold none; templates without words are refused.
    Repeated rows give repeated results, other columns are ignored.
    """
    rules, templates = rules or LicenseRules(), TEMPLATES if templates is None else templates
    names = list(templates)
    _, _, _, hashes, bounds = _words([templates[n].encode() for n in names])
    parts = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    if not all(len(p) for p in parts):
        raise ValueError("a template needs words")
    single, runs = _indexes(parts, rules)
    drift = [len(p) // 20 for p in parts]
    needed = [len(p) // rules.sparse if len(p) >= rules.winnowed else 1 for p in parts]
    listed = [part.tolist() for part in parts]

    def run(texts: list[bytes], rest: pa.RecordBatch) -> pa.RecordBatch | None:
        block, starts, ends, words, bounds = _words(texts)
        hits: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for place, known in single.hits(words) + runs.hits(window_hashes(words, rules.words)):
            text = int(np.searchsorted(bounds, place, side="right")) - 1
            for t, at in known:
                if bounds[text + 1] - bounds[text] >= rules.coverage * len(parts[t]):
                    hits[text, t].append((place - int(bounds[text]), at))
        found = []
        for (text, t), places in hits.items():
            low, high = int(bounds[text]), int(bounds[text + 1])
            least = rules.coverage * len(parts[t])
            document = words[low:high].tolist()
            aligned = [align(listed[t], document, row, rules.band + drift[t], least) for row in _together(places, drift[t], needed[t])]
            for first, last, matches in _apart([(first, last, matches) for matches, first, last in aligned if matches and matches >= least]):
                found.append((text, names[t], matches / len(parts[t]), int(starts[low + first] - block.starts[text]), int(ends[low + last] - block.starts[text])))
        if not found:
            return None
        text, *columns = zip(*sorted(found))
        return pa.RecordBatch.from_arrays([rest.column(0).take(pa.array(text)), *(pa.array(c) for c in columns)], [id_col, "license", "coverage", "start", "end"])

    return map_texts(documents, text_col, [id_col], f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, license string, coverage double, start long, `end` long", run)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that state a known licence, and where."""
    return license_matches(spark.read.parquet(f"{folder}/documents.parquet"))
