"""Distributed running totals, approximate hot keys, the catalog round trip and the
two-sink stream with a failure between its writes."""

import random

from pyspark.sql import functions as F

from mobilytics.operators import approx
from mobilytics.sources.tables import Layout, publish, reopen
from mobilytics.streaming import fan_out_batch


def test_hot_keys_bounds(spark):
    # Made-up subscriber ids: one hot key with a third of the rows, one near one percent.
    rows = [("H",)] * 3000 + [("W",)] * 95 + [(f"s{i % 2000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "sub_id_hashed string").withColumn("period", F.lit("T112022"))
    empty = df.limit(0)
    drops = {"reg": df, "topup": empty, "call": empty.withColumnRenamed("sub_id_hashed", "sub_id"),
             "data": empty.withColumn("id_hashed", F.lit(None).cast("string")), "cancel": empty}
    got = {r.sub_id: r.rows_estimate for r in approx.approx_hot_keys(drops, tracked=1000).collect()}
    n = len(rows)
    assert "H" in got and abs(got["H"] - 3000) <= 0.005 * n
    assert "W" in got
    assert all(v >= 0.005 * n for v in got.values())
    assert not any(k.startswith("s") for k in got)


def test_publish_and_reopen(spark, scratch):
    layout = Layout(f"{scratch}/publish")
    df = spark.createDataFrame([("A", 1, 2.5), ("B", None, None)], "sub_id string, n bigint, x double")
    first = publish(df, layout, "SUBS", "silver", "t", producer="run-1").first()
    second = publish(df, layout, "SUBS", "silver", "t", producer="run-2").first()
    assert first.id != second.id and first.path == f"{layout.root}/SUBS/silver/t"
    assert [f.name for f in first.fields] == ["sub_id", "n", "x"]
    back = reopen(spark, first)
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(back.collect()) == sorted(df.collect())
    assert spark.read.parquet(layout.catalog).count() == 2


def test_fan_out_replay_keeps_csv_exact(spark, scratch):
    docs, csv_root = f"{scratch}/fan/docs", f"{scratch}/fan/csv"
    # Made-up top-up rows with spaces and an empty value that the CSV sink must keep.
    batch = spark.createDataFrame([("T1", " 1500 ", ""), ("T1", "x", None)], "period string, amt string, c string")
    write = fan_out_batch(docs, csv_root)
    write(batch, 0)
    write(batch, 0)  # the same batch replayed after a failure between the two sinks
    from mobilytics.sources.tables import read_csv

    back = read_csv(spark, csv_root, batch.schema).select("period", "amt", "c")
    assert sorted(back.collect(), key=repr) == sorted(batch.collect(), key=repr)
    assert spark.read.json(docs).count() == 4  # documents are at least once
