"""Groups of rows compared inside tasks, and connected components over the links found.

Large groups are split into blocks, and every two blocks meet in one task, so each pair of rows
is compared however large its group is, while a task holds two blocks at most. Tasks report one
link for each row rather than one for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilytics.llm.storage import stored
from mobilytics.llm.text import tidy

LINKS = "a long, b long"


def local_components(n: int, linked: Callable[[int], np.ndarray]) -> np.ndarray:
    """The first member of each row's component, where ``linked(i)`` marks the rows linked to ``i``."""
    first = np.full(n, -1)
    for start in range(n):
        if first[start] >= 0:
            continue
        first[start], waiting = start, [start]
        while waiting:
            new = np.flatnonzero(linked(waiting.pop()) & (first < 0))
            first[new] = start
            waiting.extend(new.tolist())
    return first


def runs_of_rows(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows with equal first ``keys`` columns, which may continue over batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        change[0] = last is not None and last != tuple(c[0] for c in columns)
        last = tuple(c[-1] for c in columns)
        at = 0
        for cut in np.flatnonzero(change).tolist():
            yield pa.Table.from_batches([*held, batch.slice(at, cut - at)] if cut > at else held)
            held, at = [], cut
        held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


def link_groups(rows: DataFrame, group: str, weight: str, most: int, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` between ids of the same group that connect all that ``compare`` links.

    ``rows`` has the long columns ``group`` and ``id`` and what ``compare`` needs; ``weight`` is
    the group's total size in the unit of ``most``, the size of a block. ``compare`` gets the rows
    of a group, or of two of its blocks, and returns for each the index of its component's first.
    """
    blocks = F.ceil(F.col(weight) / F.lit(most)).cast("int")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    partner = F.explode(F.when(F.col("blocks") < 2, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))))
    rest = [c for c in rows.columns if c not in (group, weight, "id")]
    dealt = (
        rows.withColumn("blocks", blocks).withColumn("block", block).withColumn("partner", partner)
        .select(F.col(group).alias("group"), F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "id", *rest)
        .repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0
        for rows in runs_of_rows(batches, 3):
            ids = rows.column("id").to_numpy()
            if len(ids) < 2:
                continue
            first = ids[compare(rows)]
            apart = first != ids
            found.append((ids[apart], first[apart]))
            held += int(apart.sum())
            if held > 10_000:
                yield _links(found)
                found, held = [], 0
        if found:
            yield _links(found)

    return dealt.mapInArrow(tidy(run), LINKS)


def _links(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(x).astype(np.int64) for x in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links (a, b)``: the smallest id that it reaches.

    Large-star and small-star steps alternate until the links no longer change. Each step joins
    every id with the least of its neighbours. The least ones are stored before the join, which lets
    Spark split an id with very many neighbours over several tasks.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")))
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge")).select("edge.*").where("a <> b").distinct()
        edges = stored(small)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
