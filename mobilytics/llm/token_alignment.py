"""Token ids of two tokenizers aligned by the bytes they cover.

Where a token of each ends at the same byte, the two are linked. How often a pair of ids is linked in
the whole corpus tells which id of one vocabulary stands for an id of the other.

Repeated texts are reduced by a shuffle on the full text, so each distinct text is tokenized and aligned
once, and its links count as often as the text occurs. The measures then go back to every document.

Of two linked tokens, the shorter is the end of the longer. So the pairs that can occur follow from the
vocabularies, are no more than their tokens have bytes, and are numbered beforehand. The counts of all
pairs are therefore a table of bounded size, whatever the corpus.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilytics.llm.storage import stored
from mobilytics.llm.subwords import AS_CHARACTER, tokenizer_path
from mobilytics.llm.text import small_batches, tidy

#: Both tokenizers end a token before a single space between two visible characters.
_BORDER = re.compile(r" (?<=\S )(?=\S)")
#: Characters of a text that are worked on at once, and of stretches between borders that a worker remembers.
STRETCH, REMEMBERED = 1 << 18, 1 << 22
#: How byte-level vocabularies split a text before merging, and their one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Aligned(NamedTuple):
    #: Ids of each group as ``a1,a2|b1;``. For a whole text, the digest of them without the last semicolon.
    groups: bytes
    #: Numbers of the linked pairs, 32 bits each.
    links: bytes
    n_a: int
    n_b: int


class TokenAligner:
    """Alignment of a byte-level tokenizer file (A) and a SentencePiece model (B) that puts a space before its text.

    A's merges are those of its vocabulary in the order of the ids, as byte-level vocabularies have them.
    """

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(a_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        as_byte = {chr(character): byte for byte, character in AS_CHARACTER.items()}
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(as_byte.get(c, ord(c) & 0xFF) for c in token)
        ranks = {token: i for i, token in enumerate(self.a_bytes) if i != vocabulary.get(END_OF_TEXT)}
        self.a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.pairs = self._possible_pairs()
        self.lengths = [np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes)]
        #: What is written for a token, by twice its id and one more if it ends its part of a group; B's follow A's.
        self.written = [f"{i}{end}".encode() for x, last in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(x)) for end in (",", last)]
        self.known: dict[str, tuple[bytes, bytes, int, int] | bool] = {}
        self.size = 0

    def _possible_pairs(self) -> np.ndarray:
        """All pairs in which one token is the end of the other, as ascending ``a * len(b_bytes) + b``."""
        by_bytes: tuple[dict[bytes, list[int]], ...] = ({}, {})
        for ids, tokens in zip(by_bytes, (self.a_bytes, self.b_bytes)):
            for i, token in enumerate(tokens):
                ids.setdefault(token, []).append(i)
        found = {(a, b) for a, token in enumerate(self.a_bytes) for k in range(len(token)) for b in by_bytes[1].get(token[k:], ())}
        found |= {(a, b) for b, token in enumerate(self.b_bytes) for k in range(len(token)) for a in by_bytes[0].get(token[k:], ())}
        pairs = np.array(sorted(found), np.int64)
        return pairs[:, 0] * len(self.b_bytes) + pairs[:, 1]

    def _learn(self, stretches: list[str]) -> None:
        """Align new stretches, joined to one text; those that the tokens don't spell have no alignment."""
        text = " ".join(stretches)
        spelled, a_ids, b_ids = f" {text}".encode(), self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        if b"".join([self.a_bytes[i] for i in a_ids]) != spelled or b"".join([self.b_bytes[i] for i in b_ids]) != spelled:
            if len(stretches) == 1:
                self.known[text] = False
            else:
                self._learn(stretches[: len(stretches) // 2])
                self._learn(stretches[len(stretches) // 2 :])
            return
        a, b = np.array(a_ids), np.array(b_ids)
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        ends, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = np.searchsorted(self.pairs, a[a_last] * len(self.b_bytes) + b[b_last]).astype(np.int32).tobytes()

        written, a_before, b_before = np.zeros(len(a) + len(b), np.int64), np.append(0, a_last + 1), np.append(0, b_last + 1)
        written[np.arange(len(a)) + np.repeat(b_before[:-1], np.diff(a_before))] = 2 * a
        written[np.arange(len(b)) + np.repeat(a_before[1:], np.diff(b_before))] = 2 * (b + len(self.a_bytes))
        written[a_before[1:] + b_before[:-1] - 1] += 1
        written[a_before[1:] + b_before[1:] - 1] += 1
        parts = [self.written[i] for i in written.tolist()]

        bounds = np.append(0, np.cumsum([len(s.encode()) + 1 for s in stretches]))
        groups, a_at, b_at = (np.searchsorted(x, bounds, "right") for x in (ends, a_ends, b_ends))
        both = (a_at + b_at).tolist()
        sizes = zip(stretches, both, both[1:], (4 * groups).tolist(), (4 * groups[1:]).tolist(), np.diff(a_at).tolist(), np.diff(b_at).tolist())
        self.known.update((s, (b"".join(parts[i:j]), links[k:m], x, y)) for s, i, j, k, m, x, y in sizes)
        self.size += len(text)

    def align(self, text: str) -> Aligned | None:
        """The alignment of a whole text with a space before it.

        Works through long texts in parts. An empty text has no alignment, nor has one that the tokens don't spell.
        """
        digest, links, n_a, n_b, at = hashlib.sha256(), [], 0, 0, 0
        while at < len(text):
            border = _BORDER.search(text, at + STRETCH)
            end = border.start() if border else len(text)
            if self.size > REMEMBERED:
                self.known, self.size = {}, 0
            stretches = _BORDER.split(text[at:end])
            found = list(map(self.known.get, stretches))
            if None in found:
                new = {s for s, x in zip(stretches, found) if x is None}
                alone = [s for s in new if s[0].isspace() or s[-1].isspace()]  # beside a border, their white space would join it
                for group in ([s] for s in alone):
                    self._learn(group)
                if new := new.difference(alone):
                    self._learn(list(new))
                found = list(map(self.known.get, stretches))
            if False in found:
                return None
            groups, pairs, a, b = zip(*found)
            digest.update((b";" if at else b"") + b"".join(groups)[:-1])
            links.append(b"".join(pairs))
            n_a, n_b, at = n_a + sum(a), n_b + sum(b), end + 1
        return Aligned(digest.hexdigest().encode(), b"".join(links), n_a, n_b) if text else None


@lru_cache(maxsize=1)
def token_aligner(a_path: str, b_path: str) -> TokenAligner:
    """The aligner of two files, kept by a Python worker for its later tasks."""
    return TokenAligner(a_path, b_path)


def _aligned(texts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """digest, copies, n_a, n_b, groups_sha256 and links (pair numbers) of every text that has an alignment."""
    small_batches(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(a_path, b_path)
        names = ["digest", "copies", "n_a", "n_b", "groups_sha256", "links"]
        for batch in batches:
            held, size = [], 0
            for text, digest, copies in zip(*batch.columns):
                found = aligner.align(text.as_py())
                if found:
                    held.append((digest.as_py(), copies.as_py(), found.n_a, found.n_b, found.groups.decode(), np.frombuffer(found.links, np.int32)))
                    size += len(found.links)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names)

    columns = [texts.text, F.sha2("text", 256).alias("digest"), texts.copies]
    return texts.select(columns).mapInArrow(tidy(run), "digest string, copies long, n_a long, n_b long, groups_sha256 string, links array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(link, count)``: how many links hold each pair, over all copies of all texts."""
    return aligned.select(F.explode("links").alias("link"), "copies").groupBy("link").agg(F.sum("copies").alias("count"))


def _measured(aligned: DataFrame, pairs: np.ndarray, size_b: int) -> DataFrame:
    """digest and measures of each text."""
    found = pair_counts(aligned).toArrow()  # no more rows than there are possible pairs
    counts = np.zeros(len(pairs), np.int64)
    counts[found.column("link").to_numpy()] = found.column("count").to_numpy()
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[pairs % size_b]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            lists = batch.column("links")
            ends = np.cumsum(np.append(0, np.asarray(lists.value_lengths(), np.int64)))
            links = lists.flatten().to_numpy()
            sums = [np.diff(np.append(0, np.cumsum(values[links], dtype=np.int64))[ends]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *([pa.array(np.diff(ends))] * 2), *map(pa.array, sums)], ["digest", "groups_sha256", *MEASURES])

    schema = "digest string, groups_sha256 string, " + ", ".join(f"{name} long" for name in MEASURES)
    return aligned.select("digest", "groups_sha256", "n_a", "n_b", "links").mapInArrow(tidy(run), schema)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, tokens of A and B, groups, links, links to the best partner, sum of their counts, and a digest of the groups.

    A group is the least run of tokens of both that covers the same bytes; its last two tokens are linked. A link is
    one to the best partner if no other pair with its id of B is more frequent in the corpus. Texts that are null or empty or
    that the tokens don't spell have zeros and an empty digest. Repeated rows each keep their row. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = rows.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligner = token_aligner(a_path, b_path)
    aligned = stored(_aligned(texts, a_path, b_path))
    measured = stored(_measured(aligned, aligner.pairs, len(aligner.b_bytes)))
    found = rows.select("id", F.sha2("text", 256).alias("digest")).join(measured, "digest", "left")
    return found.select(F.col("id").alias(id_col), *(F.coalesce(name, F.lit(0)).alias(name) for name in MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return align_tokenizers(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
