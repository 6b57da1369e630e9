"""Document lengths from flat token files without an index.

Such files hold the token ids of all documents one after another, with an end-of-document id
between them. A folder of files, in the order of their names, is one stream: a document may begin in
one file and end in a later one. Files are cut into ranges of bytes, and every range is read and
searched on its own; a prefix scan over one row for each range then gives the documents that cross
ranges their true start.

Tasks read ranges through Arrow's file systems (local and mounted folders, HDFS, S3, GCS, Azure).
Files in a store that only Spark can open are read whole, which Spark limits to 2 GB a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobilytics.llm.storage import stored
from mobilytics.llm.text import small_batches, tidy

BLOCK = 1 << 20


def separators(content: memoryview | bytes, separator: int, dtype: str) -> tuple[int, np.ndarray]:
    """The number of ids in a file's bytes and the places of the separators among them."""
    ids = np.frombuffer(content, np.dtype(dtype))
    return len(ids), np.concatenate([np.zeros(0, np.int64), *(k + np.flatnonzero(ids[k : k + BLOCK] == separator) for k in range(0, len(ids), BLOCK))])


def _open(path: str) -> pa.NativeFile:
    """The file at a path as Spark writes it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    system, place = fs.FileSystem.from_uri(path.replace("s3a:", "s3:", 1))
    return system.open_input_file(place)


def _opens(path: str) -> bool:
    try:
        _open(path).close()
    except (pa.ArrowException, OSError, ValueError):
        return False
    return True


def document_lengths(spark: SparkSession, path: str, separator: int, dtype: str = "<u4", range_bytes: int = 1 << 22) -> DataFrame:
    """``document`` (its place in the stream), ``start``, ``n_tokens`` and ``complete`` for every document.

    ``start`` counts ids from the beginning of the stream, ``n_tokens`` leaves out the separator. Two
    separators in a row enclose an empty document. Ids after the last separator are a document that is
    not ``complete``. Files must hold whole ids; empty ones are allowed. A task holds ``range_bytes`` at once.
    """
    small_batches(spark)

    def found(name: str, begin: int, content: memoryview | bytes) -> pa.RecordBatch:
        size, places = separators(content, separator, dtype)
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([begin], pa.int64()), pa.array([size], pa.int64()), pa.array([places], pa.list_(pa.int64()))], ["path", "begin", "size", "ends"])

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["path"]) as file:
                    file.seek(row["begin"])
                    content = file.read(row["bytes"])
                if len(content) < row["bytes"]:
                    raise OSError(f"{row['path']} has become shorter")
                yield found(row["path"], row["begin"], content)

    def read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield found(name, 0, content.as_buffer())

    listed, schema = spark.read.format("binaryFile").load(path), "path string, begin long, size long, ends array<long>"
    one, total = listed.agg(F.min("path"), F.coalesce(F.sum("length"), F.lit(0))).first()
    if one is None or _opens(one):
        width = np.dtype(dtype).itemsize
        step = max(1, range_bytes // width) * width
        ranges = listed.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))).alias("begin"))
        ranges = ranges.select("path", "begin", F.least(F.lit(step), F.col("length") - F.col("begin")).alias("bytes"))
        files = stored(ranges.repartition(1 + total // step).mapInArrow(tidy(read_ranges), schema))
    else:
        files = stored(listed.select("path", "content").mapInArrow(tidy(read_whole), schema))
    summary = files.select("path", "begin", "size", F.size("ends").cast("long").alias("documents"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    earlier = Window.orderBy("path", "begin").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumns({"before": F.coalesce(F.sum("size").over(earlier), F.lit(0)), "first_document": F.coalesce(F.sum("documents").over(earlier), F.lit(0))})
    summary = summary.withColumn("after_last", F.col("before") + F.col("last") + 1)
    summary = stored(summary.withColumn("open_since", F.coalesce(F.max("after_last").over(earlier), F.lit(0))))

    ended = files.select("path", "begin", "ends", F.posexplode("ends").alias("k", "place")).join(summary.drop("size"), ["path", "begin"])
    start = F.when(F.col("k") == 0, F.col("open_since")).otherwise(F.col("before") + F.try_element_at("ends", F.greatest("k", F.lit(1))) + 1)
    ended = ended.select((F.col("first_document") + F.col("k")).alias("document"), start.alias("start"), (F.col("before") + F.col("place") - start).alias("n_tokens"), F.lit(True).alias("complete"))
    total = summary.agg(F.sum("documents").alias("document"), F.coalesce(F.max("after_last"), F.lit(0)).alias("start"), F.sum("size").alias("size"))
    rest = total.where("size > start").select("document", "start", (F.col("size") - F.col("start")).alias("n_tokens"), F.lit(False).alias("complete"))
    return ended.unionByName(rest)
