"""Readers for raw monthly drops.

Drops are read by column name (Parquet carries names; CSV is read with its header row), so a
drop that reorders its columns still lines up when the periods are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilytics.plans.feeds import feed
from mobilytics.sources.tables import CSV_OPTIONS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw drops of one feed (``reg``, ``topup``, ``call``, ``data`` or ``cancel``)."""
    return read_table(spark, folder, feed(name).table)


def read_csv_drop(spark: SparkSession, *paths: str) -> DataFrame:
    """Headered CSV drops, every column text, unioned by column name.

    Each path is read on its own so its header decides its column names; columns missing
    from one drop are null there. Values may hold line breaks and quotes, so a file is read by one
    task; a drop of many files is read in parallel.
    """
    frames = [spark.read.options(**CSV_OPTIONS).csv(p) for p in paths]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_csv_feed(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """The CSV drops of one feed, with nulls for columns of the feed that none of them has."""
    f, raw = feed(name), read_csv_drop(spark, *paths)
    return raw.withColumns({c: F.lit(None).cast("string") for c in f.columns if c not in raw.columns})


def read_csv_dimension(spark: SparkSession, path: str, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """A small headered CSV dimension with column types that follow from the values (one extra pass).

    ``text_columns`` stay text, as codes must: ``007`` is not ``7``.
    """
    inferred = spark.read.options(**CSV_OPTIONS, inferSchema=True).csv(path).schema
    types = {name: T.StringType() for name in text_columns}
    schema = T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in inferred])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
