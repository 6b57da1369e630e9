"""Intermediate tables kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mobilytics.sources.tables import Layout, checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_folder(spark) -> str:
    """A new folder name below the session's ``spark.checkpoint.dir``, or its table root without one."""
    root = checkpoint_root(spark) or Layout.for_session(spark).checkpoint("texts")
    return f"{root.rstrip('/')}/stored-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps read the table instead of computing it again, also after an executor was lost.
    """
    return _written(df, scratch_folder(df.sparkSession))


class Intermediates:
    """Stored tables that go together, as soon as what was made from them is stored itself."""

    def __init__(self):
        self._made: list[tuple[SparkSession, str]] = []

    def stored(self, df: DataFrame) -> DataFrame:
        """As :func:`stored`, until :meth:`remove`."""
        path = scratch_folder(df.sparkSession)
        self._made.append((df.sparkSession, path))
        return _written(df, path)

    def remove(self) -> None:
        """Remove the tables stored here, and nothing else."""
        for spark, name in self._made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        self._made.clear()


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")  # once the table is written, nothing reads its shuffles again
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before) if before else spark.conf.unset(SHUFFLE_CLEANUP)
    return spark.read.schema(df.schema).parquet(path)
