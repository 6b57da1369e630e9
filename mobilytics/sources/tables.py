"""Layered tables, the table catalog and document collections.

Tables live at ``<root>/<project>/<layer>/<name>``.  Publishing a table writes it there and
appends one record to the catalog table at ``<root>/_catalog``: a fresh id, the project,
layer and name, the producing run, the path and the field list.  :func:`reopen` reads the
table back from the record alone, applying the recorded schema.

Documents are one JSON object per row (null fields omitted); a document store connector can
be used instead by passing its format and options.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_FORMAT = "parquet"
DOCUMENT_FORMAT = "json"
ROOT_CONF = "spark.mobilytics.root"

FIELD_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("typ", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("producer", T.StringType()),
        T.StructField("fields", T.ArrayType(FIELD_TYPE)),
        T.StructField("schema_json", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


class Layout:
    """Paths of a deployment: layered tables, the catalog and stream checkpoints."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, source: str | None = None) -> "Layout":
        """The session's layout: ``spark.mobilytics.root`` if set, else the warehouse.

        With ``source`` given, results of different inputs get separate sub-folders, so
        streaming checkpoints never mix two sources.
        """
        root = spark.conf.get(ROOT_CONF, None)
        if not root:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/mobilytics"
        if source is not None:
            root = f"{root}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"
        return cls(root)

    def path(self, project: str, layer: str, name: str) -> str:
        return f"{self.root}/{project}/{layer}/{name}"

    def new_run(self, project: str, layer: str, name: str) -> str:
        """A new folder for one run's result, so no run touches what others wrote.

        Names begin with the time, so the latest run of a table sorts last.
        """
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.path(project, layer, name)}/{now}-{uuid.uuid4().hex[:8]}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def catalog(self) -> str:
        return catalog_path(self.root)


def catalog_path(root: str) -> str:
    return f"{root.rstrip('/')}/_catalog"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if any."""
    directory = spark.sparkContext.getCheckpointDir()
    return directory or spark.conf.get("spark.checkpoint.dir", None)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    fmt: str = TABLE_FORMAT,
    partition_by: list[str] | None = None,
    order_by: list[str] | None = None,
    gather: bool = True,
) -> None:
    """Write a table; ``overwrite`` replaces an earlier run, ``append`` adds to it.

    ``order_by`` sorts the table globally (a range shuffle) so files hold key ranges in order;
    ``partition_by`` lays it out in one folder per value, whose rows are brought together first
    and split by size, so that a folder gets few, full files. Rows that are read by value already
    need no ``gather``.
    """
    if order_by:
        df = df.orderBy(*order_by)
    elif partition_by and gather:
        df = df.hint("rebalance", *(F.col(c) for c in partition_by))
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, path: str, fmt: str = TABLE_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headered CSV folder; values are written exactly, white space and line breaks included."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


#: What :func:`write_csv` writes comes back unchanged with these options. The writer quotes empty strings
#: and leaves nulls unquoted; a null marker that never occurs keeps the two apart on the way back.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder written by :func:`write_csv` with a known schema.

    As values may hold line breaks, a file is read by one task; the folder's files are read in parallel.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_documents(
    df: DataFrame,
    path: str | None,
    mode: str = "append",
    fmt: str = DOCUMENT_FORMAT,
    options: dict | None = None,
) -> None:
    """One document per row.  JSON lines omit null fields, as a document store would."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.save(path)


def read_documents(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = DOCUMENT_FORMAT
) -> DataFrame:
    """Read a document collection back with a known schema (absent fields are null)."""
    return spark.read.format(fmt).schema(schema).load(path)


def fields_of(schema: T.StructType) -> list[dict]:
    """Field descriptors of a schema: name, type name, description and nullable flag."""
    out = []
    for f in schema.fields:
        out.append(
            {
                "name": f.name,
                "typ": f.dataType.simpleString(),
                "description": (f.metadata or {}).get("description", ""),
                "nullable": True,
            }
        )
    return out


def publish(
    df: DataFrame,
    layout: Layout,
    project: str,
    layer: str,
    name: str,
    producer: str,
    mode: str = "overwrite",
    fmt: str = TABLE_FORMAT,
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` at its layered path (or ``path``) and append its record to the catalog.

    Returns the record as a one-row DataFrame.  Every call adds a record with a new id.
    """
    spark = df.sparkSession
    path = path or layout.path(project, layer, name)
    write_table(df, path, mode=mode, fmt=fmt)
    nullable_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True, f.metadata) for f in df.schema.fields]
    )
    record = Row(
        id=uuid.uuid4().hex,
        project=project,
        layer=layer,
        name=name,
        path=path,
        producer=producer,
        fields=[Row(**f) for f in fields_of(df.schema)],
        schema_json=nullable_schema.json(),
        format=fmt,
        published_at=None,
    )
    record_df = spark.createDataFrame([record], CATALOG_SCHEMA).withColumn(
        "published_at", F.current_timestamp()
    )
    write_table(record_df, layout.catalog, mode="append")
    return record_df


def reopen(spark: SparkSession, record: Row | dict) -> DataFrame:
    """Read a published table back from its catalog record alone."""
    rec = record.asDict() if isinstance(record, Row) else dict(record)
    if rec.get("schema_json"):
        schema = T.StructType.fromJson(json.loads(rec["schema_json"]))
    else:
        schema = ", ".join(f"`{f['name']}` {f['typ']}" for f in rec["fields"])
    return spark.read.format(rec.get("format") or TABLE_FORMAT).schema(schema).load(rec["path"])
