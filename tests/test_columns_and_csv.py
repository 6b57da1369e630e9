"""Column utilities, and consolidation of drops delivered as headered CSV with drift."""

import pytest
from pyspark.sql import functions as F

from mobilytics.functions.columns import merge_features, prefix_columns, prune_columns, sanitize_name, zero_fill
from mobilytics.plans.feeds import FEEDS, consolidate
from mobilytics.sources.drops import read_csv_dimension, read_csv_drop
from mobilytics.sources.tables import read_csv, write_csv, write_table


def test_sanitize_names():
    assert sanitize_name("a-b.c", "x") == "xabc"
    assert sanitize_name("108/801", "x") == "x108/801"
    assert sanitize_name("region", "x", token="reg") == "xion"
    assert sanitize_name("2022-11-01 00:00:00", "reg") == "reg2022110100:00:00"
    assert sanitize_name("reg_active", "", token=None) == "reg_active"


def test_prefix_columns_rejects_collisions(spark):
    df = spark.createDataFrame([("s", 1, 2)], "sub_id string, `A.B` int, ab int")
    with pytest.raises(ValueError):
        prefix_columns(df, "p")
    ok = prefix_columns(df.drop("ab"), "p")
    assert ok.columns == ["sub_id", "pAB"]


def test_prune_fill_merge(spark):
    df = spark.createDataFrame([("s", None, 1.0, None, "t")], "sub_id string, a int, b double, c double, note string")
    assert prune_columns(df, ["a", "missing"]).columns == ["sub_id", "b", "c", "note"]
    filled = zero_fill(df).first()
    assert (filled.a, filled.c, filled.note) == (0, 0.0, "t")
    merged = merge_features(df, "b", "c", "bc")
    assert "b" not in merged.columns and merged.first().bc is None
    assert merge_features(zero_fill(df), "b", "c", "bc").first().bc == 1.0
    assert merge_features(df, "b", "zzz", "bz").first().bz is None


def test_csv_drops_with_reordered_columns(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/data_drops.parquet")
    paths = []
    for i, period in enumerate(["T112022", "T122022", "T012023"]):
        part = raw.where(F.col("period") == period)
        if period == "T012023":
            part = part.select(*reversed(part.columns))  # the January extract changed column order
        path = f"{scratch}/csv_drops/{period}"
        part.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(path)
        paths.append(path)
    from_csv = consolidate(read_csv_drop(spark, *paths), FEEDS["data"])
    from_parquet = consolidate(raw, FEEDS["data"])
    # CSV cannot tell an empty string from a null, so compare with empty text read as null.
    def canon(df):
        cols = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dict(df.dtypes)[c] == "string" else F.col(c) for c in df.columns]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    assert canon(from_csv) == canon(from_parquet)


def test_inferred_csv_dimension(spark, data_dir, scratch):
    catalog = spark.read.parquet(f"{data_dir}/sf0.01/package_catalog.parquet")
    path = f"{scratch}/catalog_csv"
    catalog.write.mode("overwrite").option("header", True).csv(path)
    back = read_csv_dimension(spark, path)
    types = dict(back.dtypes)
    assert types["validity_days"] == "int" and types["list_price"] in ("int", "bigint")
    assert back.count() == catalog.count()


def test_csv_keeps_every_value(spark, scratch):
    values = ["a\nb", "a\rb", "a\r\nb", "\r", "\n", "", None, " x ", 'say "hi"', "back\\", 'mix\\",\n"', ",", "last"]
    df = spark.createDataFrame([(i, v, "end") for i, v in enumerate(values)], "id int, text string, mark string").coalesce(1)
    write_csv(df, f"{scratch}/csv_values")
    back = read_csv(spark, f"{scratch}/csv_values", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_partitioned_write_has_few_files(spark, scratch):
    path = f"{scratch}/few_files"
    df = spark.range(0, 6000, 1, 16).select("id", (F.col("id") % 3).alias("period"))
    write_table(df, path, partition_by=["period"])
    stored = spark.read.parquet(path)
    assert stored.count() == 6000
    assert len(stored.inputFiles()) == 3


def test_rows_read_by_period_are_written_where_they_are(spark, tmp_path):
    rows = spark.range(0, 100, 1, 2).selectExpr("id", "if(id < 50, 'T112022', 'T122022') AS period")
    for gather, shuffled in ((True, True), (False, False)):
        before = spark.sparkContext._jsc.sc().newShuffleId()
        write_table(rows, f"{tmp_path}/{gather}", partition_by=["period"], gather=gather)
        assert (spark.sparkContext._jsc.sc().newShuffleId() - before > 1) == shuffled
        assert spark.read.parquet(f"{tmp_path}/{gather}").count() == 100
