"""Materializing an intermediate result that several branches of one job read.

Spark recomputes a DataFrame for every branch that uses it unless the exchanges happen to be
reused.  :func:`materialize` writes the result once with a reliable checkpoint, into the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), and returns a frame that reads
it back: later branches start from the stored rows, and lineage is cut there, so a lost
executor does not send recomputation back to the raw scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mobilytics.sources.tables import Layout, checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """``df`` checkpointed (eagerly) to the session's shared checkpoint folder.

    When the session names no checkpoint folder, one beside the session's tables is used.
    """
    spark = df.sparkSession
    if not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(Layout.for_session(spark).checkpoint("lineage"))
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
