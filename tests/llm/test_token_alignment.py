"""Aligned tokens against whole texts encoded by the tokenizers' own libraries, on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mobilytics.llm import token_alignment
from mobilytics.llm.subwords import AS_CHARACTER, tokenizer_path
from mobilytics.llm.token_alignment import align_tokenizers, aligned_documents

ODD = [
    None, "", " ", "  ", "a ", " a", "a  b", "a \n  b", "a\n b", "é è", "<|endoftext|> x", "a ▁ b", "a▁b", "\0 a", "don't 's 're", "中文 字 。 x",
    "　 a", "a　 b 12 345", "🙂 🙂🙂 a", "<s> </s> <unk>", "<0x41> b", "x\r\n y\x85 z \x1c b", "é a",
]


class PlainAligner:
    def __init__(self):
        self.a, self.b = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
        self.a.encode_special_tokens = True
        self.characters = {chr(v): k for k, v in AS_CHARACTER.items()}

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        """Ids of both in each group; none for a text that the tokens don't spell."""
        if not text:
            return []
        a = [(i, bytes(self.characters.get(c, ord(c) & 0xFF) for c in self.a.id_to_token(i))) for i in self.a.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()) for i in self.b.encode(text) for p in [self.b.id_to_piece(i)]]
        if any(b"".join(t for _, t in x) != f" {text}".encode() for x in (a, b)):
            return []
        ends = [[sum(len(t) for _, t in x[: k + 1]) for k in range(len(x))] for x in (a, b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        return [tuple([i for (i, _), e in zip(x, at) if low < e <= high] for x, at in zip((a, b), ends)) for low, high in zip([0, *common], common)]


def made_up_texts() -> list[str | None]:
    chance = random.Random(2)
    texts = ["".join(chance.choice(" \n\t ab1.'é中🙂\x1f") for _ in range(chance.randrange(40))) for _ in range(300)]
    return ODD + texts + ["the house of the rising sun"] * 150 + texts[:20]  # one text holds a third of the rows


def check(rows, texts: dict) -> None:
    plain = PlainAligner()
    groups = {i: plain.groups(t) for i, t in texts.items()}
    counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for r in rows:
        found = groups[r.doc_id]
        links = [(a[-1], b[-1]) for a, b in found]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        assert tuple(r) == (
            r.doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links), sum(counts[x] == highest[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if found else "",
        ), texts[r.doc_id]


@pytest.mark.parametrize("stretch", [1 << 18, 5])
def test_equals_plain_alignment(spark, monkeypatch, stretch):
    texts = dict(enumerate(made_up_texts()))
    if stretch == 5:  # every text in many parts
        aligner = token_alignment.token_aligner(tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
        monkeypatch.setattr(token_alignment, "STRETCH", stretch)
        plain = PlainAligner()
        for text in [*texts.values(), "one two three four  five six " * 20]:
            found, groups = aligner.align(text or ""), plain.groups(text)
            assert (found.n_a if found else 0) == sum(len(a) for a, _ in groups) and (len(found.links) // 4 if found else 0) == len(groups)
        return
    docs = spark.createDataFrame([(i, t, "d", 1) for i, t in texts.items()], "doc_id long, text string, digest string, copies int")
    found = align_tokenizers(docs.repartition(5), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).collect()
    assert len(found) == len(texts)
    check(found, texts)


def test_documents_of_a_folder(spark, data_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    found = aligned_documents(spark, os.path.join(data_dir, "sf0.001"))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {kind for name, kind in found.dtypes if name != "groups_sha256"} == {"bigint"}
    check(found.collect(), {r.doc_id: r.text for r in docs.collect()})
    spark.createDataFrame([], docs.schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert aligned_documents(spark, str(tmp_path)).collect() == []
