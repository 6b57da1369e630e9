"""Near-duplicate documents by MinHash.

A document is the set of its distinct word shingles. Universal hash functions give the set's
minima; groups of minima (bands) become buckets, and documents with a common bucket are
candidates. Within buckets the minima are compared, which leaves clusters of documents that look
alike, and within clusters the full shingle sets decide which documents are linked. Connected
components of the links are the groups of duplicates.

Documents with equal sets are one node from the start, so exact copies cost nothing further.
With 40 bands of 5 minima, two documents at the limit of 0.75 share a bucket with a chance of
0.99998; nothing else is left to chance, and no bucket or cluster is cut short.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilytics.llm.grouping import connected_components, link_groups, local_components
from mobilytics.llm.storage import stored
from mobilytics.llm.text import TextBlock, map_texts, mix, span_hashes, window_hashes

SKETCH_BLOCK = 4096
SHINGLE_BLOCK = 1 << 20


@dataclass(frozen=True)
class NearDuplicateSettings:
    words: int = 5
    #: Least similarity of a link, in hundredths.
    percent: int = 75
    bands: int = 40
    rows: int = 5
    #: Share of equal minima from which two documents of a bucket are compared in full.
    alike: float = 0.58


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The ascending distinct shingle hashes of each text."""
    block = TextBlock(texts, lower=True)
    starts, ends = block.words()
    hashes = block.hashes(starts, ends)
    bounds = np.searchsorted(starts, np.append(block.starts, len(block.data)))
    rolled = window_hashes(hashes, words)
    found = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= words:
            found.append(np.unique(rolled[low : high - words + 1]))
        else:  # a short text is one shingle, an empty one none
            found.append(span_hashes(hashes[low:high], np.arange(min(1, high - low)), np.full(min(1, high - low), high - low)))
    return found


class MinHash:
    """Minima of a set of 64-bit hashes under many universal hash functions."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factor = random.integers(0, 1 << 31, (bands * rows, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.offset = random.integers(0, 1 << 32, (bands * rows, 1), dtype=np.uint32)
        self.weights = random.integers(0, 1 << 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        keys = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(keys), 512):
            np.minimum(least, (keys[at : at + 512] * self.factor + self.offset).min(axis=1), out=least)
        return least

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """One hash for each band, for an array of documents' minima."""
        by_band = minima.reshape(len(minima), self.bands, self.rows).astype(np.uint64)
        return mix(by_band @ self.weights + np.arange(self.bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _sketches(documents: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """id, set size, a 128-bit key of the set, buckets, and a byte of each minimum."""
    hashing = MinHash(settings.bands, settings.rows)

    def run(texts: list[bytes], rest: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(texts, settings.words)
        minima = np.stack([hashing.minima(s) for s in sets])
        keys = np.array([(mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
        buckets = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * settings.bands, hashing.buckets(minima).ravel())
        low = np.ascontiguousarray(minima.astype(np.uint8))
        return pa.RecordBatch.from_arrays(
            [rest.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), buckets, pa.array([x.tobytes() for x in low], pa.binary())],
            ["id", "n_shingles", "key1", "key2", "buckets", "minima"],
        )

    return map_texts(documents, "text", ["id"], "id long, n_shingles long, key1 long, key2 long, buckets array<long>, minima binary", run)


def _compare_minima(alike: float):
    def compare(rows: pa.Table) -> np.ndarray:
        minima = np.frombuffer(b"".join(rows.column("minima").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        return local_components(len(minima), lambda i: (minima == minima[i]).mean(axis=1) >= alike)

    return compare


def _compare_sets(settings: NearDuplicateSettings):
    def compare(rows: pa.Table) -> np.ndarray:
        texts = [t.encode() for t in rows.column("text").to_pylist()]
        sets = shingle_sets(texts, settings.words)
        sizes = np.array([len(s) for s in sets])
        _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingles, kind="stable")]
        often = np.bincount(shingles)
        begin = np.cumsum(often) - often
        bounds = np.concatenate([[0], np.cumsum(sizes)])

        def linked(i: int) -> np.ndarray:
            own = shingles[bounds[i] : bounds[i + 1]]
            many = often[own]
            places = np.repeat(begin[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
            common = np.bincount(holders[places], minlength=len(sets))
            return 100 * common >= settings.percent * (sizes + sizes[i] - common)

        return local_components(len(sets), linked)

    return compare


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", settings: NearDuplicateSettings | None = None) -> DataFrame:
    """id, ``n_shingles``, ``component_id`` (least id of the group) and ``kept`` for every row.

    Ids are integers. Texts without words are linked with nothing. Rows that repeat an id are one
    document: a link of one is a link of all. A row without an id takes its group from rows with
    an equal set, else has none, and is not kept. Other columns are ignored.
    """
    settings = settings or NearDuplicateSettings()
    documents = documents.select(documents[id_col].cast("long").alias("id"), documents[text_col].alias("text"))
    sketches = stored(_sketches(documents, settings))
    solid = sketches.where("n_shingles > 0")
    nodes = stored(
        solid.groupBy("key1", "key2", "n_shingles")
        .agg(F.min(F.struct("id", "buckets", "minima")).alias("least"), F.min("id").alias("node"))
        .select("key1", "key2", "n_shingles", "node", F.col("least.buckets").alias("buckets"), F.col("least.minima").alias("minima"))
    )

    entries = nodes.where("node is not null").select(F.col("node").alias("id"), F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor(F.xxhash64("id")).alias("members")).where("size > 1")
    shared = shared.groupBy("size", "low", "high", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "size")  # equal buckets once
    minima = nodes.select(F.col("node").alias("id"), "minima")
    alike = connected_components(link_groups(entries.join(shared, "bucket").join(minima, "id"), "bucket", "size", SKETCH_BLOCK, _compare_minima(settings.alike)))

    members = alike.join(nodes.select(F.col("node").alias("id"), "n_shingles"), "id")
    weights = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    texts = members.drop("n_shingles").join(documents, "id").join(weights, "component")
    components = connected_components(link_groups(texts, "component", "weight", SHINGLE_BLOCK, _compare_sets(settings)))

    groups = nodes.select("key1", "key2", "n_shingles", "node").join(components.withColumnRenamed("id", "node"), "node", "left")
    found = sketches.select("id", "n_shingles", "key1", "key2").join(groups, ["key1", "key2", "n_shingles"], "left")
    component = F.coalesce("component", "node", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it represents it."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
