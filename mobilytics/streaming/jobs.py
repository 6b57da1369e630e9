"""Streaming queries: sources, sinks and stateful aggregations (see the package doc)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mobilytics.plans.feeds import FEEDS, consolidate, events
from mobilytics.plans.sql_views import EVENTS_SQL
from mobilytics.sources.tables import write_csv, write_documents


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files: int = 100
) -> DataFrame:
    """A stream over Parquet files matching ``source`` (a folder or a glob).

    Each micro-batch takes at most ``max_files`` new files, which bounds a batch's size when a
    backlog of drops is waiting.
    """
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)
    )


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream(
    stream: DataFrame, feed_name: str, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Consolidate a feed's drops as they arrive into a Parquet file sink."""
    out = consolidate(stream, FEEDS[feed_name])
    writer = (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def fan_out_batch(
    documents: str | None,
    csv_root: str,
    document_format: str = "json",
    document_options: dict | None = None,
):
    """A ``foreachBatch`` function writing each batch to a document sink and a CSV folder.

    The batch is cached once for both writes and released afterwards.  The CSV folder of a
    batch is ``<csv_root>/batch_id=<id>`` in overwrite mode, so a batch replayed after a
    failure replaces its own files; documents are appended (at least once).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_documents(batch, documents, "append", document_format, document_options)
            write_csv(batch, f"{csv_root}/batch_id={batch_id}", mode="overwrite")
        finally:
            batch.unpersist()

    return write


def fan_out_stream(
    stream: DataFrame,
    documents: str | None,
    csv_root: str,
    checkpoint: str,
    available_now: bool = True,
    document_format: str = "json",
    document_options: dict | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(
        fan_out_batch(documents, csv_root, document_format, document_options)
    ).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _changelog(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def latest(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """The newest row per key across a changelog written one folder per batch id."""
    log = spark.read.parquet(changelog)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return newest.select(*keys, "_v.*")


def spend_stream(
    calls: DataFrame, data: DataFrame, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running call and data spend per subscriber and month, updated per micro-batch.

    No watermark: a late row updates its month whenever it arrives.
    """
    frames = []
    for name, stream in (("call", calls), ("data", data)):
        ev = events(stream, FEEDS[name]).where(
            F.col("sub_id").isNotNull() & F.col("event_date").isNotNull()
        )
        frames.append(ev.select("sub_id", "month", F.lit(name).alias("feed"), "amount"))
    both = frames[0].unionByName(frames[1])
    totals = both.groupBy("sub_id", "month").agg(
        F.coalesce(F.sum(F.when(F.col("feed") == "call", F.col("amount"))), F.lit(0))
        .cast("bigint")
        .alias("call_amount"),
        F.coalesce(F.sum(F.when(F.col("feed") == "data", F.col("amount"))), F.lit(0))
        .cast("bigint")
        .alias("data_amount"),
    ).withColumn("total", F.col("call_amount") + F.col("data_amount"))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_changelog(changelog))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def dedup_stream(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Each distinct whole record once, whichever batch its copies arrive in."""
    writer = (
        stream.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def daily_topup_stream(
    stream: DataFrame, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running top-up rows and amount per event day and subscriber.

    State is kept per ``(day, sub_id)`` so distinct subscribers per day can be counted from
    the changelog; rows are never dropped for lateness.
    """
    ev = events(stream, FEEDS["topup"]).where(F.col("event_date").isNotNull())
    per = ev.groupBy(F.col("event_date").alias("day"), "sub_id").agg(
        F.count(F.lit(1)).alias("topups"), F.sum("amount").alias("amount")
    )
    writer = (
        per.writeStream.outputMode("update")
        .foreachBatch(_changelog(changelog))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def daily_topup_totals(per_day_sub: DataFrame) -> DataFrame:
    """Roll the per-day-and-subscriber state up to one row per day."""
    return per_day_sub.groupBy("day").agg(
        F.sum("topups").cast("bigint").alias("topups"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.count("sub_id").cast("bigint").alias("subscribers"),
    )



# ----------------------------------------------------------------------------- DuckDB statements
# DuckDB statements of what each stream's final table holds once all input is processed.

STREAM_FAN_OUT_SQL = (
    "SELECT period, sub_id_hashed, refill_datetime, refill_amount, cen_code, sale_info FROM topup_drops"
)

STREAMING_CALL_DEDUP_SQL = "SELECT DISTINCT * FROM call_drops"

STREAMING_MONTHLY_SPEND_SQL = f"""WITH {EVENTS_SQL},
g AS (SELECT sub_id, month, COALESCE(SUM(amount) FILTER (WHERE feed = 'call'), 0)::BIGINT AS call_amount,
  COALESCE(SUM(amount) FILTER (WHERE feed = 'data'), 0)::BIGINT AS data_amount
  FROM all_ev WHERE feed IN ('call', 'data') AND sub_id IS NOT NULL AND event_date IS NOT NULL GROUP BY sub_id, month)
SELECT *, call_amount + data_amount AS total FROM g"""

STREAMING_DAILY_TOPUP_TOTALS_SQL = f"""WITH {EVENTS_SQL}
SELECT event_date AS day, COUNT(*)::BIGINT AS topups, SUM(amount)::BIGINT AS amount,
  COUNT(DISTINCT sub_id)::BIGINT AS subscribers FROM topup_ev WHERE event_date IS NOT NULL GROUP BY event_date"""
