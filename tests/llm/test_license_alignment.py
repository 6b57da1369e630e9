"""Coverage of changed licence texts against a plain longest common subsequence."""

import numpy as np
import pytest

from mobilytics.llm.licenses import TEMPLATES, license_matches


def plain_common(a: list[str], b: list[str]) -> int:
    rows, other = np.zeros(len(b) + 1, int), np.array(b)
    for word in a:
        rows[1:] = np.maximum.accumulate(np.maximum(rows[1:], np.where(other == word, rows[:-1] + 1, 0)))
    return int(rows[-1])


def test_words_left_out_all_over_a_text(spark):
    names = [n for n in TEMPLATES if n.endswith("-text")]
    docs, expected = [], {}
    for name in names:
        words = TEMPLATES[name].split()
        for every in (20, 9, 5):
            left = [w for k, w in enumerate(words) if k % every != every - 1]
            expected[len(docs)] = (name, plain_common(words, left) / len(words), len(" ".join(left).encode()))
            docs.append((len(docs), "Before it. " * 30 + " ".join(left) + " after it." * 150 + "\n" + " ".join(left)))  # twice
    found = license_matches(spark.createDataFrame(docs, "doc_id long, text string").repartition(8)).collect()
    for i, (name, coverage, size) in expected.items():
        rows = [r for r in found if (r.doc_id, r.license) == (i, name)]
        assert len(rows) == 2, (name, coverage, size, rows)
        for r in rows:
            assert r.coverage == pytest.approx(coverage, abs=0.01) and r.end - r.start == pytest.approx(size, rel=0.02), (name, size, rows, coverage)
