"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

Training is FTRL-proximal: each coordinate has its own learning rate, and an L1 penalty leaves only
the features that tell classes apart. Shards of a bounded sample are trained side by side and
their weights averaged. The few weights left go to all tasks, which score whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilytics.llm.sampling import labelled_sample
from mobilytics.llm.text import SPACE, TextBlock, map_texts, mix, text_blocks

_EDGE = SPACE.copy()
_EDGE[list(b".,;:!?\"'()[]{}*#%&$|")] = True


@dataclass(frozen=True)
class ToxicitySettings:
    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 1.0
    epochs: int = 4
    #: Labelled texts that one task learns from.
    shard_rows: int = 12_000
    #: Labelled texts used for training; more are sampled.
    training_rows: int = 24_000


def features(texts: list[bytes], bits: int) -> list[np.ndarray]:
    """The distinct hashed words, word pairs, and pairs with one or two words between, of each text."""
    block = TextBlock(texts, lower=True)
    inside = np.concatenate([[False], ~_EDGE[block.data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = block.hashes(starts, ends)
    bounds = np.searchsorted(starts, np.append(block.starts, len(block.data))).tolist()
    shift = np.uint64(64 - bits)
    found = [words]
    for gap in (1, 2, 3):
        found.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:]) if len(words) > gap else words[:0])
    hashed = [(f >> shift).astype(np.int64) for f in found]
    made = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        made.append(np.unique(np.concatenate([h[low : max(low, high - gap)] for gap, h in enumerate(hashed)])))
    return made


class FtrlModel:
    """Logistic regression on sets of features, trained online."""

    def __init__(self, settings: ToxicitySettings):
        self.s = settings
        self.z, self.n = np.zeros((1 << settings.bits) + 1), np.zeros((1 << settings.bits) + 1)  # the last is the intercept

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, s = self.z[at], self.s
        return -np.sign(z) * np.maximum(np.abs(z) - s.l1, 0) / ((s.beta + np.sqrt(self.n[at])) / s.alpha + s.l2)

    def learn(self, active: np.ndarray, label: int) -> None:
        w = self.weights(active)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[active]
        self.z[active] += error - (np.sqrt(n + error**2) - np.sqrt(n)) / self.s.alpha * w
        self.n[active] = n + error**2


def train(labelled: DataFrame, shards: int, settings: ToxicitySettings) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the weights learnt from ``labelled (id, text, label)``."""

    def shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        labels = rows.column("label").to_pylist()
        sets = [f for _, texts in text_blocks(rows.column("text").combine_chunks()) for f in features(texts, settings.bits)]
        model, intercept = FtrlModel(settings), np.array([1 << settings.bits])
        for epoch in range(settings.epochs):
            for k in np.random.default_rng(epoch).permutation(len(sets)):
                model.learn(np.concatenate([sets[k], intercept]), labels[k])
        weights = model.weights(slice(None))
        at = np.flatnonzero(weights)
        return pa.table({"place": at, "weight": weights[at]})

    dealt = labelled.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    learnt = dealt.groupBy("shard").applyInArrow(shard, "place long, weight double")
    rows = learnt.groupBy("place").agg(F.sum("weight") / shards).toPandas()  # at most 2**bits rows
    return rows.iloc[:, 0].to_numpy(np.int64), rows.iloc[:, 1].to_numpy(float)


def toxicity_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", settings: ToxicitySettings | None = None) -> DataFrame:
    """id and ``score``, the chance from 0 to 1 that a text is toxic, for every row of ``documents``.

    ``labels`` has ids with 0 or 1 and is what to learn from; rows with a null are left out, and an id
    labelled both ways counts as toxic. Null and empty texts get the score of a text without features,
    as do all texts if there are no labels. Repeated rows are scored again, other columns ignored.
    """
    settings = settings or ToxicitySettings()
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
    sample, rows, _ = labelled_sample(known, "id", "label", settings.training_rows)
    texts = documents.select(documents[id_col].alias("id"), F.coalesce(documents[text_col], F.lit("")).alias("text"))
    places, values = train(texts.join(F.broadcast(sample), "id"), max(1, -(-rows // settings.shard_rows)), settings)  # the sample is bounded
    weights = np.zeros((1 << settings.bits) + 1, np.float32)
    weights[places] = values
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(texts: list[bytes], rest: pa.RecordBatch) -> pa.RecordBatch:
        weights = shared.value
        sums = np.array([weights[f].sum(dtype=float) for f in features(texts, settings.bits)]) + float(weights[-1])
        return pa.RecordBatch.from_arrays([rest.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))], [id_col, "score"])

    return map_texts(documents, text_col, [id_col], f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, score double", run)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from three quarters of the labels.

    The documents held out of training are a fixed quarter by a checksum of their id.
    """
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id"))
    scores = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
