"""Column-level utilities for wide feature tables.

* :func:`sanitize_name` / :func:`prefix_columns`: feature column names from raw labels: an
  optional token is deleted first, then white space and ``,;{}()=|#$%&'*+-.``, then the
  prefix is prepended with no separator; key columns keep their names.  All renames happen
  in one projection.
* :func:`prune_columns`: drop a denylist of feature columns; absent names are ignored.
* :func:`zero_fill`: numeric nulls become 0, text is untouched.
* :func:`merge_features`: add two feature columns into one and drop them; the sum is null
  when either is null, and a missing column counts as null.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space and the characters removed from feature names: , ; { } ( ) = | and # through .
NAME_STRIP = re.compile(r"[\s,;{}()=|#$%&'*+\-.]")


def sanitize_name(name: str, prefix: str = "", token: str | None = None) -> str:
    """``prefix`` + the name with ``token`` and the stripped characters removed."""
    if token:
        name = name.replace(token, "")
    return prefix + NAME_STRIP.sub("", name)


def prefix_columns(
    df: DataFrame, prefix: str, token: str | None = None, keys: tuple[str, ...] = ("sub_id",)
) -> DataFrame:
    """Rename every non-key column with :func:`sanitize_name`, rejecting collisions."""
    names = [c if c in keys else sanitize_name(c, prefix, token) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {old!r} both become {new!r}")
        seen[new.lower()] = old
    return df.toDF(*names)


def prune_columns(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Drop the listed columns that exist."""
    return df.drop(*[n for n in names if n in df.columns])


def zero_fill(df: DataFrame) -> DataFrame:
    """Numeric nulls become 0; other columns are unchanged."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.fillna(0, subset=numeric) if numeric else df


def merge_features(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """``name = a + b`` (null if either is null or missing), dropping ``a`` and ``b``."""
    ca = F.col(a) if a in df.columns else F.lit(None).cast("double")
    cb = F.col(b) if b in df.columns else F.lit(None).cast("double")
    return df.withColumn(name, ca + cb).drop(a, b)
