"""Near-duplicate vectors through an index of pivot permutations.

A few hundred reference points (pivots) are chosen from a bounded sample, far apart from each other.
Every vector is described by its nearest pivots in order of nearness: similar vectors see the same
pivots first. An inverted list holds, for every two pivots, the vectors that have both among their
nearest, so two vectors are candidates when they share at least two pivots. Candidates are then
compared by their cosine in double precision.

A pair that shares more than two pivots meets in several lists and is compared only in the least of
them, which is told from the two descriptions. Long lists are split into blocks that meet block by
block, so no task holds a whole list, and tasks report sums for each vector, never pairs. Equal
vectors are one entry with a multiplicity.

A pair of vectors at a cosine of exactly 0.9 shares two of seven pivots in about 97 of 100 cases in 64
dimensions, and at 0.95 in more than 99. More ``nearest`` pivots find more and cost more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilytics.llm.grouping import connected_components, local_components, runs_of_rows
from mobilytics.llm.storage import stored
from mobilytics.llm.text import tidy

STRIP = 128


@dataclass(frozen=True)
class PivotSettings:
    #: Least cosine of a link.
    limit: float = 0.9
    pivots: int = 512
    #: Greatest cosine between two pivots taken from the sample.
    closest: float = 0.7
    #: How many pivots describe a vector.
    nearest: int = 7
    #: Distinct vectors from which the pivots are chosen.
    sample: int = 8192
    #: Vectors of a list that are compared at once.
    block: int = 2048


def unit_vectors(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The rows of a list column scaled to length one, in double precision, with zeros up to ``width``."""
    sizes = np.asarray(column.value_lengths())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    width = width or int(sizes.max(initial=0))
    rows = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small values stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, count: int, closest: float, seed: int = 5) -> np.ndarray:
    """``count`` unit vectors: members of the sample, each the farthest from those before, then random directions.

    No two members at a cosine above ``closest`` are chosen: pivots inside a dense group would describe its members differently.
    """
    chosen: list[int] = []
    nearest = np.full(len(sample), -2.0)
    while len(chosen) < min(count, len(sample)):
        best = int(np.argmin(nearest))
        if nearest[best] > closest:
            break
        chosen.append(best)
        np.maximum(nearest, sample @ sample[best], out=nearest)
    random = np.random.default_rng(seed).normal(size=(count - len(chosen), sample.shape[1]))
    return np.concatenate([sample[chosen], random / np.linalg.norm(random, axis=1, keepdims=True)])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _described(nodes: DataFrame, settings: PivotSettings) -> DataFrame:
    """node, its nearest pivots in order, and the lists it belongs to: one for every two of them and the vector's size."""
    sample = nodes.select("vector").orderBy(F.xxhash64("vector")).limit(settings.sample).toArrow().column("vector").combine_chunks()
    schema = "node long, pivots array<short>, lists array<long>"
    if not len(sample):
        return nodes.sparkSession.createDataFrame([], schema)
    shared = nodes.sparkSession.sparkContext.broadcast(choose_pivots(unit_vectors(sample), settings.pivots, settings.closest))
    first, second = np.array(list(combinations(range(settings.nearest), 2))).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                vectors = part.column(1)
                units = unit_vectors(vectors, shared.value.shape[1])
                near = units[:, : shared.value.shape[1]] @ shared.value.T
                order = np.argsort(-near, axis=1, kind="stable")[:, : settings.nearest]
                ascending = np.sort(order, axis=1)
                lists = (np.asarray(vectors.value_lengths(), np.int64)[:, None] * settings.pivots + ascending[:, first]) * settings.pivots + ascending[:, second]
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(order.astype(np.int16)), _lists(lists)], ["node", "pivots", "lists"])

    return nodes.select("node", "vector").mapInArrow(tidy(run), schema)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _earlier_pivots(rows: pa.Table, settings: PivotSettings) -> np.ndarray:
    """As bits, each row's pivots that make a lesser list with one of this list's two.

    Two rows that have one in common meet in that lesser list.
    """
    key = rows.column("list")[0].as_py()
    low, high = key // settings.pivots % settings.pivots, key % settings.pivots
    pivots = rows.column("pivots").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1).astype(np.int64)
    at, place = np.nonzero((pivots < high) & (pivots != low))
    bits = np.zeros((rows.num_rows, settings.pivots // 64 + 1), np.uint64)
    found = pivots[at, place]
    np.bitwise_or.at(bits, (at, found // 64), np.uint64(1) << (found % 64).astype(np.uint64))
    return bits


def _linked(x: np.ndarray, y: np.ndarray, x_bits: np.ndarray, y_bits: np.ndarray, limit: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` are alike and meet in no lesser list."""
    found = np.zeros((len(x), len(y)), bool)
    order = np.lexsort(x_bits.T)  # rows with equal descriptions together
    for at in range(0, len(x), STRIP):
        rows = order[at : at + STRIP]
        common = np.bitwise_and.reduce(x_bits[rows], axis=0)
        others = np.flatnonzero(~(y_bits & common).any(axis=1))
        i, j = np.nonzero(x[rows] @ y[others].T >= limit)
        i, j = rows[i], others[j]
        new = ~(x_bits[i] & y_bits[j]).any(axis=1)
        found[i[new], j[new]] = True
    return found


def _compare(rows: pa.Table, settings: PivotSettings) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how many vectors of the list it is linked with, and the first row of its component."""
    units = unit_vectors(rows.column("vector").combine_chunks())
    copies = rows.column("copies").to_numpy()
    bits = _earlier_pivots(rows, settings)
    second = rows.column("second").to_numpy()
    if not second.any():
        one = two = np.arange(len(units))
    else:
        one, two = np.flatnonzero(~second), np.flatnonzero(second)
    found = _linked(units[one], units[two], bits[one], bits[two], settings.limit)
    if one is two:
        found |= found.T
        np.fill_diagonal(found, False)
    links, first = np.zeros(len(units), np.int64), np.arange(len(units))
    if not found.any():
        return links, first
    links[one] = found @ copies[two]
    links[two] = found.T @ copies[one]
    joined = np.flatnonzero(links)
    in_one, in_two = np.full(len(units), -1), np.full(len(units), -1)
    in_one[one], in_two[two] = np.arange(len(one)), np.arange(len(two))

    def neighbours(k: int) -> np.ndarray:
        linked = np.zeros(len(units), bool)
        if in_one[joined[k]] >= 0:
            linked[two] |= found[in_one[joined[k]]]
        if in_two[joined[k]] >= 0:
            linked[one] |= found[:, in_two[joined[k]]]
        return linked[joined]

    first[joined] = joined[local_components(len(joined), neighbours)]
    return links, first


def _links(nodes: DataFrame, described: DataFrame, settings: PivotSettings) -> DataFrame:
    """``(a, b, links)`` for each vector and list in which it has links: another member of its component there, and their number."""
    entries = described.select("node", F.explode("lists").alias("list"))
    lists = entries.groupBy("list").agg(F.count("*").alias("size"), F.min("node").alias("low"), F.max("node").alias("high"), F.bit_xor(F.xxhash64("node")).alias("members")).where("size > 1")
    lists = stored(lists.groupBy("size", "low", "high", "members").agg(F.min("list").alias("list")).select("list", "size"))  # of lists with equal members, the least

    blocks = F.ceil(F.col("size") / F.lit(settings.block)).cast("int")
    dealt = (
        entries.join(lists, "list").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("list", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("two"), (F.col("block") > F.col("partner")).alias("second"), "node")
        .join(nodes.select("node", "vector", "copies"), "node").join(described.select("node", "pivots"), "node")
        .repartition("list", "one", "two").sortWithinPartitions("list", "one", "two")
        .select("list", "one", "two", "second", "node", "vector", "copies", "pivots")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_rows(batches, 3):
            if rows.num_rows < 2:
                continue
            links, first = _compare(rows, settings)
            if links.any():
                ids, has = rows.column("node").to_numpy(), np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[has]), pa.array(ids[first[has]]), pa.array(links[has])], ["a", "b", "links"])

    return dealt.mapInArrow(tidy(run), "a long, b long, links long")


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", settings: PivotSettings | None = None) -> DataFrame:
    """id, ``n_links`` (other vectors at the least cosine or above), ``component_id`` (least id reachable by links) and ``kept`` for every row.

    Ids are integers. Vectors that are null, empty or zero, or hold null or non-finite values, are linked with nothing;
    neither are vectors of different lengths. Rows that repeat an id are vectors of their own. A row without
    an id has links like others but never names or represents its component. Other columns are ignored.
    """
    settings = settings or PivotSettings()
    values = vectors.schema[vector_col].dataType.elementType
    vector = F.col(vector_col) if isinstance(values, T.FloatType) else F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).withColumn("vector", F.when(_usable(F.col("vector")), F.col("vector")))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("least"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()))
    links = stored(_links(nodes, stored(_described(nodes, settings)), settings))

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("id", "node")
    judged = stored(nodes.join(counts, "node", "left").join(groups, "node", "left").select("vector", "copies", "least", "links", F.coalesce("component", "node").alias("component")))
    names = stored(judged.groupBy("component").agg(F.min("least").alias("component_id")))
    judged = judged.join(names, "component").select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    usable = rows.where("vector is not null").join(stored(judged), "vector").select("id", "n_links", "component_id")
    alone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return usable.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many embeddings each one is nearly equal to, and the group that they form."""
    return vector_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
