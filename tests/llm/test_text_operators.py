"""Each operator on small rows, odd ones included, against a plain version of what it computes."""
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from mobilytics.llm.decontamination import benchmark_leaks
from mobilytics.llm.licenses import TEMPLATES, license_matches
from mobilytics.llm.near_duplicates import near_duplicates
from mobilytics.llm.packing import SequenceLimits, pack_examples, pack_texts
from mobilytics.llm.quality import measure, repetition
from mobilytics.llm.repeated_passages import without_repeats
from mobilytics.llm.storage import scratch_folder
from mobilytics.llm.subwords import WordTokenizer, tokenizer_path
from mobilytics.llm.suffixes import suffix_array
from mobilytics.llm.token_files import document_lengths
from mobilytics.llm.toxicity import toxicity_scores
from mobilytics.llm.url_filter import judge_urls

RANDOM = np.random.default_rng(11)
VOCABULARY = ["".join(RANDOM.choice(list("abcdefgéß"), 5)) for _ in range(400)]


def prose(words: int, seed: int) -> str:
    """Made-up words."""
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, words))


LONG = prose(300, 1)
EDITED = LONG.split()
EDITED[150] = "changed"
#: Null, empty, blank, short, repeated and nearly repeated texts; ids out of order, one of them null.
TEXTS = [
    (5, LONG), (3, " ".join(EDITED)), (9, LONG), (1, None), (2, ""), (4, " \n\t"), (6, "two words"), (7, "Two  words"),
    (8, prose(200, 2)), (None, prose(80, 3)), (10, prose(60, 4) + " " + " ".join(LONG.split()[100:160])), (11, "a" * 400),
]
SCHEMA = "doc_id long, text string, id string, mark string, row string, start int"  # the last four are there to clash


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x", None, "y", 1) for i, t in TEXTS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repetition(documents, nothing):
    line = prose(12, 5)
    found = measure([f"{line}\n{line}\nx # y".encode(), b"", b"a b c a b c"], [5])
    assert found["n_words"].tolist() == [27, 0, 6] and found["n_dup_lines"].tolist() == [1, 0, 0]
    assert found["repeat_words"].tolist() == [24, 0, 6] and found["n_symbols"].tolist() == [1, 0, 0]
    rows = {r.doc_id: r for r in repetition(documents).collect()}
    assert rows[5].kept and rows[8].kept and not rows[1].kept and rows[1].n_words == 0 and len(rows) == len(TEXTS)
    assert repetition(nothing).count() == 0


def test_near_duplicates(documents, nothing):
    rows = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert {i for i, r in rows.items() if r.component_id == 3} == {3, 5, 9}
    assert rows[6].component_id == rows[7].component_id == 6 and rows[6].n_shingles == 1
    assert all(rows[i].component_id == i and rows[i].n_shingles == 0 and rows[i].kept for i in (1, 2, 4))
    assert [i for i, r in rows.items() if not r.kept] == [i for i in rows if i in (5, 9, 7, None)]
    assert near_duplicates(nothing).count() == 0


def test_suffix_array_orders_all_suffixes():
    for _ in range(200):
        s = RANDOM.integers(1, 4, RANDOM.integers(0, 50))
        assert suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


@pytest.mark.parametrize("many", [1, 2000])
def test_without_repeats(documents, nothing, many, monkeypatch):
    monkeypatch.setattr("mobilytics.llm.repeated_passages.MANY_PIECES", many)
    rows = {r.row.doc_id: r for r in without_repeats(documents).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(TEXTS, key=lambda x: (x[0] is not None, x[0])):
        raw = (text or "").encode()
        gone = set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k : k + 100])
        assert bytes(rows[i].kept) == bytes(b for k, b in enumerate(raw) if k not in gone), i
        assert sum(s.end - s.start for s in rows[i].spans) == len(gone)
    assert without_repeats(nothing).count() == 0


def test_repeated_passages_leave_one_table_behind(spark, documents):
    folder = Path(scratch_folder(spark).removeprefix("file:")).parent
    before = set(folder.glob("stored-*"))
    without_repeats(documents).collect()
    assert len(set(folder.glob("stored-*")) - before) == 1


def test_benchmark_leaks(spark, documents, nothing):
    # Questions made up for the test.
    question = "Yesterday Anna bought 12 apples for 3 dollars each. How much did Anna pay for all of them?"
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    asked = spark.createDataFrame(
        [(1, "x y z. " + question), (2, question.replace("Anna", "Tom").replace("12", "40")), (3, question.replace("did Anna", "did Tom")), (4, None)], "doc_id long, text string"
    )
    rows = {r.doc_id: r for r in benchmark_leaks(asked, benchmark).collect()}
    assert set(rows) == {1, 2, 3} and rows[1].n_changed == 0 and rows[2].n_changed == 2 and rows[1].start == 7
    assert rows[3].n_changed == 0 and rows[3].coverage == pytest.approx(12 / 18)  # what stands before the other name
    assert benchmark_leaks(documents, benchmark).count() == benchmark_leaks(nothing, benchmark).count() == 0
    assert benchmark_leaks(documents, benchmark.where("false")).count() == 0


def test_leaks_with_numbers_in_several_roles(spark):
    # Questions made up for the test.
    question = "A child buys {} apples and pays {} dollars for each of them, then gives {} of the apples away. How many apples are left?"
    benchmark = spark.createDataFrame([(1, question.format(2, 2, 1))], "item_id long, text string")
    asked = spark.createDataFrame([(1, question.format(3, 5, 1)), (2, question.format(4, 4, 4)), (3, "A child buys 2 apples and pays for them.")], "doc_id long, text string")
    rows = {r.doc_id: r.coverage for r in benchmark_leaks(asked, benchmark).collect()}
    assert rows == {1: 1.0, 2: 1.0}


def test_leaks_of_items_with_few_plain_words(spark):
    # Questions made up for the test.
    items = ["GCD of 24 and 36?", "Compute 12 / 4", "Sort 9 4 7 1 8 2 6 3 5 0 and 11 15 12 19 in falling order"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    asked = spark.createDataFrame([(k, f"1) {t} And so on.") for k, t in enumerate(items)] + [(3, "GCD of 25 and 35? Compute 12 / 5")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.coverage) for r in benchmark_leaks(asked, benchmark).collect()} == {(k, k, 1.0) for k in range(3)}


def test_tokenizer_gives_the_ids_of_whole_texts():
    encoder = WordTokenizer(tokenizer_path("word_bpe_49k.json"))
    texts = ["", "It's 5kg, d'accord!", "ÀÉ×Ü,ß÷x.é», <|endoftext|>A", "don't'S 'll", "ΑΣ, σς. 日本語、", *(t or "" for _, t in TEXTS)]
    ids, bounds = encoder.encode([t.encode() for t in texts])
    for k, text in enumerate(texts):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing(spark, documents, nothing):
    pieces = pack_texts(documents, tokenizer_path("word_bpe_49k.json"), 2, limits=SequenceLimits(tokens=64, segments=4, loss_tokens=64)).toPandas()
    assert len(set(pieces.doc_id.dropna())) == len(TEXTS) - 1
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").example_tokens.first()).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 64 and pieces.groupby("sequence_id").size().max() <= 4
    assert pack_texts(nothing, tokenizer_path("word_bpe_49k.json"), 2).count() == 0

    examples = spark.createDataFrame([(k, list(range(20)), 15) for k in range(9)] + [(99, None, None)], "id long, ids array<int>, prompt int")
    pieces = pack_examples(examples, "id", "ids", "prompt", SequenceLimits(tokens=100, segments=10, loss_tokens=10)).toPandas()
    loss = (pieces.start + pieces.length - pieces.start.clip(lower=15)).clip(lower=0)
    assert loss.groupby(pieces.sequence_id).sum().max() <= 10 and pieces.length.sum() == 180


def test_token_files(spark, tmp_path):
    ids = RANDOM.integers(0, 5, 400).astype("<u4")
    for k, part in enumerate(np.split(ids, sorted(RANDOM.integers(0, 400, 9)))):  # documents cross files, and files may be empty
        (tmp_path / f"{k}.bin").write_bytes(part.tobytes())
    expected = [len(x) for x in "".join(map(str, ids)).split("4")]
    rows = document_lengths(spark, str(tmp_path), 4).orderBy("document").collect()
    assert [r.n_tokens for r in rows] == (expected if expected[-1] else expected[:-1])


def test_licenses(spark, documents):
    rows = spark.createDataFrame([(1, "x\nReleased under the MIT License."), (2, "released, under the new MIT license"), (3, "released under the sea")], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_matches(rows).collect()} == {(1, "MIT"), (2, "MIT")}
    assert license_matches(documents).count() == 0


def test_token_files_are_read_in_ranges(spark, tmp_path, monkeypatch):
    ids = np.random.default_rng(4).integers(0, 5, 1000).astype("<u4")
    for k, part in enumerate(np.split(ids, [700])):
        (tmp_path / f"{k} %41.bin").write_bytes(part.tobytes())
    expected = [len(x) for x in "".join(map(str, ids)).split("4")]
    lengths = lambda size: [r.n_tokens for r in document_lengths(spark, str(tmp_path), 4, range_bytes=size).orderBy("document").collect()]
    monkeypatch.setattr("mobilytics.llm.token_files._opens", lambda path: False)  # as in a store that only Spark can open
    assert lengths(50) == (expected if expected[-1] else expected[:-1])
    monkeypatch.undo()
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)  # stands for Spark's limit of 2 GB
    try:
        assert lengths(50) == lengths(1 << 22) == (expected if expected[-1] else expected[:-1])
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_changed_short_notices(spark):
    texts = ["Released under an MIT License", "Released with the MIT License", "released x under y the MIT z license", "under the sea", "MIT License. " * 2 + "Released under the MIT License. " * 3]
    rows = license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {"MIT": "Released under the MIT License"}).collect()
    assert sorted((r.doc_id, r.coverage) for r in rows) == [(0, 0.8), (1, 0.8), (2, 1.0), (4, 1.0), (4, 1.0), (4, 1.0)]


def test_whole_licence_texts(spark):
    names = ["MIT-text", "BSD-text", "ISC-text", "GPL-3.0-notice", "LGPL-2.1-notice", "MPL-2.0-notice", "CC-BY-SA-4.0", "MPL-2.0-text", "GPL-3.0-text"]
    changed = [" ".join(w for k, w in enumerate(TEMPLATES[n].split()) if k % 10 != 9) for n in names]
    texts = [f"{prose(50, k)}\n{t}\n{prose(50, k)}" for k, t in enumerate([TEMPLATES[n].strip() for n in names] + changed)]
    rows = {(r.doc_id, r.license): r for r in license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, name in enumerate(names):
        whole, part = rows[k, name], rows[k + len(names), name]
        assert whole.coverage == 1 and whole.end - whole.start > 0.98 * len(TEMPLATES[name].strip().encode()) and 0.8 < part.coverage < 1, name


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1?a", "https://example.com/en/2", "http://a.example.com/en", "http://x.net/fr/", "http://x.net/en/", "nothing", None, "http://com"]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[k].rule for k in range(8)] == ["www.example.com/en/", "example.com/en/", "com/", "net/fr/", None, None, None, None]
    assert rows[0].host == "www.example.com" and rows[0].path == "/en/1" and rows[6].host == "" and rows[1].verdict == "block"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_a_url_of_most_pages_trains_once(spark):
    hot = spark.range(99).selectExpr("concat('http://x', id, '.net/a/b/c/d') url").where("pmod(xxhash64(url), 1000000) > 900000").first().url  # a sample by hash of half the URLs lacks it
    urls = [hot] * 400 + [f"http://example{k}.com/" for k in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = judge_urls(pages, rules={"net/": "block", "com/": "allow"}, training_urls=300).groupBy("verdict").agg({"block_score": "max"}).collect()
    scores = {r[0]: r[1] for r in rows}
    assert scores["allow"] < scores["block"]


def test_toxicity_on_held_out_texts(spark, nothing):
    rows = [(k, prose(30, 100 + k) + (" Horrid, " if k % 4 == 0 else " ") + prose(20, 900 + k), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(rows + [(1000, None, None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(table.select("doc_id", "text"), table.where("doc_id < 300")).collect()}
    assert all((scores[k] >= 0.3) == (k % 4 == 0) for k in range(300, 400)) and 0 <= scores[1000] <= 1
    assert toxicity_scores(nothing, table).count() == 0


def test_short_texts_leave_little_padding(spark):
    texts = spark.range(20_000).selectExpr("cast(id AS decimal(20, 0)) AS doc_id", "'one two three four' AS text").repartition(3)
    pieces = pack_texts(texts, tokenizer_path("word_bpe_49k.json"), 2)
    sizes = [r.size for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("size")).collect()]
    padded = sum(n if n & (n - 1) == 0 else 4096 for n in sizes)
    assert sum(sizes) == 100_000 and max(sizes) <= 4096 and padded < 1.01 * sum(sizes)


def test_repetition_columns(spark, tmp_path):
    from mobilytics.llm.quality import repetition_report

    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert repetition_report(spark, str(tmp_path)).columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def test_pipeline(spark, tmp_path):
    pytest.importorskip("corpus_pipeline")
    import corpus_pipeline

    rows = [(i, t, "en", "s", len(t or ""), "clash") for i, t in TEXTS]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept_text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(20, 4))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {3, 8, None}


def test_near_duplicates_with_missing_and_shared_ids(spark):
    pytest.importorskip("corpus_pipeline")
    import corpus_pipeline

    edited = " ".join(EDITED)
    docs = spark.createDataFrame([(None, LONG), (None, edited), (7, prose(200, 2)), (7, prose(90, 6)), (5, prose(90, 6) + " more"), (None, prose(80, 3))], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4 and {(7, prose(200, 2)), (5, prose(90, 6) + " more"), (None, prose(80, 3))} < set(kept)
