"""Streaming jobs across stops and restarts from the same checkpoint."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from mobilytics import streaming
from mobilytics.plans.feeds import FEEDS, consolidate
from mobilytics.sources.tables import read_csv, write_documents


@pytest.fixture(scope="module")
def drops_by_period(spark, data_dir):
    """The sf0.01 call and top-up drops split into one Parquet folder per period."""
    root = tempfile.mkdtemp(prefix="drops-", dir="/tmp")
    out = {}
    for table in ("call_drops", "topup_drops"):
        raw = spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet")
        periods = sorted(r[0] for r in raw.select("period").distinct().collect())
        for p in periods:
            raw.where(F.col("period") == p).coalesce(1).write.parquet(f"{root}/{table}/{p}")
        out[table] = (raw, periods, f"{root}/{table}")
    return out


def _stage(src_root, periods, dest):
    """Copy the given periods' files into the stream's landing folder."""
    os.makedirs(dest, exist_ok=True)
    for p in periods:
        for name in os.listdir(f"{src_root}/{p}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{src_root}/{p}/{name}", f"{dest}/{p}-{name}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_resumes_without_loss_or_duplicates(spark, drops_by_period, scratch):
    raw, periods, src = drops_by_period["call_drops"]
    landing, sink, ckpt = (f"{scratch}/ingest/{x}" for x in ("landing", "sink", "ckpt"))
    _stage(src, periods[:1], landing)
    streaming.ingest_stream(streaming.file_stream(spark, landing, raw.schema), "call", sink, ckpt).awaitTermination()
    first = spark.read.parquet(sink).count()
    _stage(src, periods[1:], landing)
    streaming.ingest_stream(streaming.file_stream(spark, landing, raw.schema), "call", sink, ckpt).awaitTermination()
    streaming.ingest_stream(streaming.file_stream(spark, landing, raw.schema), "call", sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    assert 0 < first < got.count()
    assert _rows(got) == _rows(consolidate(raw, FEEDS["call"]))


def test_fan_out_after_failure_between_sinks(spark, drops_by_period, scratch):
    raw, periods, src = drops_by_period["topup_drops"]
    landing, docs, csv_root, ckpt = (f"{scratch}/fan2/{x}" for x in ("landing", "docs", "csv", "ckpt"))
    _stage(src, periods, landing)

    def crash_after_documents(batch, batch_id):
        write_documents(batch, docs, "append")
        raise RuntimeError("stopped between the two sinks")

    failing = (
        streaming.file_stream(spark, landing, raw.schema)
        .writeStream.foreachBatch(crash_after_documents)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        failing.awaitTermination()
    streaming.fan_out_stream(streaming.file_stream(spark, landing, raw.schema), docs, csv_root, ckpt).awaitTermination()
    assert _rows(read_csv(spark, csv_root, raw.schema).select(*raw.columns)) == _rows(raw)
    documents = spark.read.schema(raw.schema).json(docs)
    assert documents.count() > raw.count()
    assert documents.distinct().count() == raw.distinct().count()


def test_monthly_spend_counts_late_rows_once(spark, drops_by_period, data_dir, scratch):
    calls, periods, src = drops_by_period["call_drops"]
    data = spark.read.parquet(f"{data_dir}/sf0.01/data_drops.parquet")
    data_root = tempfile.mkdtemp(prefix="data-", dir="/tmp")
    data.write.parquet(f"{data_root}/all")
    landing, changes, ckpt = (f"{scratch}/spend/{x}" for x in ("calls", "changes", "ckpt"))
    # The newest drop arrives first and the older drops (late rows) after it.
    for step in (periods[-1:], periods[:-1]):
        _stage(src, step, landing)
        streaming.spend_stream(
            streaming.file_stream(spark, landing, calls.schema),
            streaming.file_stream(spark, f"{data_root}/all", data.schema),
            changes,
            ckpt,
        ).awaitTermination()
    got = streaming.latest(spark, changes, ["sub_id", "month"])
    from mobilytics.plans.feeds import activity

    ev = activity({"call": calls, "data": data}, ("call", "data"))
    want = ev.groupBy("sub_id", "month").agg(
        F.coalesce(F.sum(F.when(F.col("feed") == "call", F.col("amount"))), F.lit(0)).cast("bigint").alias("call_amount"),
        F.coalesce(F.sum(F.when(F.col("feed") == "data", F.col("amount"))), F.lit(0)).cast("bigint").alias("data_amount"),
    ).withColumn("total", F.col("call_amount") + F.col("data_amount"))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_rerunning_stream_jobs_changes_nothing(spark, data_dir):
    from mobilytics import jobs

    folder = f"{data_dir}/odd"
    for job in (jobs.streaming_drop_ingest, jobs.stream_fan_out, jobs.streaming_daily_topup_totals):
        first = _rows(job(spark, folder))
        second = _rows(job(spark, folder))
        assert first == second, job.__name__
