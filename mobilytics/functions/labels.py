"""Feature labels: how a raw category value becomes part of a feature column name.

A label is the value with white space and the characters ``,;{}()=|#$%&'*+-.`` removed, then
lower-cased and NFC-normalized.  Null gives ``null`` and an empty result gives ``empty``;
values that reduce to the same label share one feature column.

Unicode normalization has no built-in Spark expression, so the label is computed by a
vectorized pandas UDF, and only over the *distinct* raw values of a column (a vocabulary of
a few hundred entries), never per event row.  The resulting mapping is joined back.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from mobilytics.functions.columns import NAME_STRIP


def label_text(value: str | None, *, normalize: bool = True, empty: str = "empty") -> str:
    """The label of one raw value (pure Python, used by the UDF and by tests)."""
    if value is None:
        return "null"
    text = NAME_STRIP.sub("", value).lower()
    if normalize:
        text = unicodedata.normalize("NFC", text)
    return text if text else empty


@pandas_udf(StringType())
def feature_label(values: pd.Series) -> pd.Series:
    """Vectorized :func:`label_text` for a column of raw values."""
    return values.map(lambda v: label_text(None if v is None or v is pd.NA else v))


def label_vocabulary(df: DataFrame, category_col: str, value_col: str) -> list[tuple[str, str, str]]:
    """Distinct ``(category, value)`` pairs of ``df`` (null values included) with labels.

    One job: the pairs are de-duplicated on the executors (partial aggregation, so a value
    held by a third of all rows costs nothing extra), labeled there by the pandas UDF, and
    only the vocabulary reaches the driver, which needs it to name the columns of a wide table.
    Results in long form use :func:`with_labels` instead.
    """
    rows = (
        df.select(F.col(category_col).alias("c"), F.col(value_col).alias("v"))
        .distinct()
        .withColumn("l", feature_label(F.col("v")))
        .collect()
    )
    return [(r["c"], r["v"], r["l"]) for r in rows]


def with_labels(
    df: DataFrame, category_col: str, value_col: str, label_col: str = "label"
) -> DataFrame:
    """Add ``label_col`` for ``value_col`` within each category of ``category_col``.

    Each distinct value is labeled once, on the executors; there may be any number of them.
    """
    mapping = (
        df.select(F.col(category_col).alias("_c"), F.col(value_col).alias("_v"))
        .distinct()
        .withColumn(label_col, feature_label(F.col("_v")))
    )
    same = (df[category_col] == mapping["_c"]) & df[value_col].eqNullSafe(mapping["_v"])
    return df.join(mapping, same, "left").drop("_c", "_v")
