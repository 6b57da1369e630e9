"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1_000_000


def labelled_sample(labelled: DataFrame, key: str, label: str, most: int) -> tuple[DataFrame, int, int]:
    """About ``most`` rows chosen by a hash of ``key`` (all, if there are fewer), their number, and that of distinct labels."""
    rows, kinds = labelled.agg(F.count("*"), F.count_distinct(label)).first()
    if rows > most:
        labelled = labelled.where(F.pmod(F.xxhash64(key), F.lit(PARTS)) < PARTS * most // rows)
    return labelled, min(rows, most), kinds
