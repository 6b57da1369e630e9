"""Phrases against plain counting, on made-up texts."""

import random
import re
from collections import Counter

from mobilytics.llm.collocations import PhraseSettings, collocations, document_collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows: list[tuple], least: int = 100, longest: int = 5, top: int = 2000) -> list[tuple]:
    """All phrases counted in dictionaries, and scored at every cut."""
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang, found = "und" if lang is None else lang, counts.setdefault("und" if lang is None else lang, Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        n, candidates = totals[lang], {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= found[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def made_up_texts(seed: int, count: int) -> list[tuple]:
    """Texts of few words in which some follow each other often, one text that holds a third of all words, and odd ones."""
    chance = random.Random(seed)
    words = ["the", "The", "of", "in", "é", "house", "a b", "red", "x'y", "中文", "new", "york", "city", "hall", "<>"]
    runs = ["new york city hall", "New York", "in the red house", "of the"]
    marks = [" ", "  ", "\t", ". ", ", ", "\n", "; ", "!", "\r\n", "\x0b"]
    rows = []
    for i in range(count):
        parts = [chance.choice(runs) if chance.random() < 0.3 else chance.choice(words) for _ in range(chance.randrange(60))]
        rows.append((i, "".join(p + chance.choices(marks, [30, 2, 2, 1, 1, 1, 1, 1, 1, 1])[0] for p in parts), chance.choice(["en", "en", "de", None, "und", ""])))
    return [*rows, *rows[:3], (None, None, "en"), (7, "", None), (8, " \t ", "fr"), (9, ". , !", "de"), (10, "the red house of " * count * 3, "en")]


def test_equals_plain_counts(spark):
    rows = made_up_texts(1, 400)
    docs = spark.createDataFrame([(*r, 1, "h") for r in rows], "doc_id long, text string, lang string, count int, hash string").repartition(4)
    for settings in (PhraseSettings(least=20), PhraseSettings(least=7, longest=3, top=15), PhraseSettings(least=9, longest=2)):
        found = collocations(docs, settings=settings)
        assert found.columns == COLUMNS
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, settings.least, settings.longest, settings.top)


def test_products_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    from mobilytics.llm import collocations as module

    a, n = 10**12, 9 * 10**15
    assert 1000 * a * n > 1 << 64
    row = spark.range(1).select(F.lit(n).alias("n"), F.lit(a).alias("count"), F.array(F.lit(3 * a)).alias("lefts"), F.array(F.lit(7 * a)).alias("rights"))
    assert row.select(module.lowest_cut().alias("cut")).first().cut.score == 1000 * a * n // (21 * a * a)


def test_no_texts(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_collocations(spark, str(tmp_path)).collect() == []


def test_phrases_of_rare_parts_are_not_counted(spark, monkeypatch):
    """Chains of frequent pairs that hardly ever meet make no stripes of longer phrases; equal stripes of a task are one row."""
    from mobilytics.llm import collocations as module

    made = []
    merge = module.merge_stripes
    monkeypatch.setattr(module, "merge_stripes", lambda stripes, least: made.append(stripes.count()) or merge(stripes, least))
    monkeypatch.setattr(module, "HELD", 1 << 12)
    chance = random.Random(4)
    rows = [(i, " ".join(str(chance.randrange(12)) for _ in range(400)), "en") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    found = collocations(docs, settings=PhraseSettings(least=200))
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 200)
    assert made == [12**2, 12**3, 0, 0]  # no three words occur 200 times; the stripe of a common prefix is dealt by its next words
