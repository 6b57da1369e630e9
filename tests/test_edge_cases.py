"""Hand-built edge cases for the feature and profile rules, and plan checks."""

import datetime as dt
import re

from pyspark.sql import functions as F

from mobilytics.operators import features, packages, revenue

REG = "period string, sub_id_hashed string, code string, reg_datetime string, charge_price string, reg_code string"
CAT = "package_code string, package_name string, validity_days int, billing_cycle string, package_type string, list_price bigint"
TOPUP = "period string, sub_id_hashed string, refill_datetime string, refill_amount string, cen_code string, sale_info string"
CALL = ("period string, sub_id string, issue_date string, credit string, total_credit string, province_id string, "
        "sub_item_id string, bus_type string, sub_type string, profile string, name string, item_id string, tlpc_ttvas string")
DATA = "period string, sub_id_hashed string, id_hashed string, issue_date string, doanhthu string, data string"


def cells(table, sub):
    return {r.feature: r.value for r in table.long().where(F.col("sub_id") == sub).collect()}


def test_validity_expiry_boundaries(spark):
    # Made-up registrations: one subscriber, registered 2022-12-02 on three packages.
    reg = spark.createDataFrame(
        [("T122022", "S", c, "02-DEC-22", "1000", "APP") for c in ("P30", "P31", "PN")], REG
    )
    cat = spark.createDataFrame(
        [("P30", "a", 30, "THANG", "DATA", 1), ("P31", "b", 31, "THANG", "DATA", 1), ("PN", "c", None, None, None, 1)], CAT
    )
    got = {r.package_code: r.active for r in packages.package_validity(reg, cat).collect()}
    assert got == {"P30": 0, "P31": 1, "PN": 0}


def test_catalog_repeats_and_conflicts(spark):
    reg = spark.createDataFrame([("T122022", "S", "A", "02-DEC-22", "1", "APP"), ("T122022", "S", "B", "02-DEC-22", "1", "APP")], REG)
    cat = spark.createDataFrame(
        [("A", "x", 30, "THANG", "DATA", 1), ("A", "x", 30, "THANG", "DATA", 1),
         ("B", "y", 30, "THANG", "DATA", 1), ("B", "y", 60, "THANG", "DATA", 1)], CAT
    )
    rows = packages.package_validity(reg, cat).groupBy("package_code").count().collect()
    assert {r.package_code: r["count"] for r in rows} == {"A": 1, "B": 2}
    conflicts = packages.package_conflicts(cat).collect()
    assert [(r.package_code, r.versions, r.validity_values, r.copies) for r in conflicts] == [("B", 2, [30, 60], 2)]


def test_only_excluded_channels_keep_a_row_with_zero_counts(spark):
    reg = spark.createDataFrame(
        [("T122022", "S", "A", "02-DEC-22", "1", "TEST"), ("T122022", "S", "A", "03-DEC-22", "1", None),
         ("T122022", "T", "A", "03-DEC-22", "1", "SMS")], REG
    )
    cat = spark.createDataFrame([("A", "x", 30, "THANG", "DATA", 1)], CAT)
    table = features.registration_features(packages.package_validity(reg, cat))
    s = cells(table, "S")
    assert s["reg_channel_sms"] == 0.0 and "reg_channel_test" not in s and "reg_channel_null" not in s


def test_topup_default_needs_both_kinds(spark):
    rows = [("T122022", "K", "05-DEC-22", "1000", "TT2", "1"), ("T122022", "K", "06-DEC-22", "1000", "TT2", "0"),
            ("T122022", "D", "05-DEC-22", "1000", "TT1", "1")]
    topups = spark.createDataFrame(rows, TOPUP)
    kept = {r.sub_id for r in features.topup_features(topups).wide.collect()}
    everyone = {r.sub_id for r in features.topup_features(topups, keep_all=True).wide.collect()}
    assert kept == {"K"} and everyone == {"K", "D"}


def test_data_first_and_last_ages(spark):
    data = spark.createDataFrame(
        [("T112022", "S", None, "2022-11-01", "0", "0.0"), ("T122022", "S", None, "31-DEC-22", "100", "0.4"),
         ("T012023", None, "S", "02-Jan-23", "5", "1")], DATA
    )
    s = cells(features.data_usage_features(data), "S")
    assert s["data_days_since_first"] == 61 and s["data_days_since_last"] == 1
    assert s["data_zero_volume"] == 1 and s["data_zero_amount"] == 1


def test_fractions_are_cut_per_row_before_summing(spark):
    calls = spark.createDataFrame(
        [("T112022", "S", "05-NOV-22", "12.7", "1", "1", "A", "B", "C", "D", "E", "1", "0.0")] * 2, CALL
    )
    assert cells(features.call_features(calls), "S")["call_amount_2022_11"] == 24


def test_profile_families_stay_null_when_absent(spark):
    empty_reg = spark.createDataFrame([], "sub_id string, reg_amount_2022_11 double")
    data_only = spark.createDataFrame([("S", 5.0, 3.0, 2.0)], "sub_id string, data_amount_2022_11 double, data_days_since_first double, data_days_since_last double")
    calls = spark.createDataFrame([("C", 1.0, 4.0, 6.0)], "sub_id string, call_days_since_last double, `call_service_gọidiđộngmạngsaomai` double, `call_service_gọidiđộngmạngbìnhminh` double")
    profile = features.subscriber_profile({"reg": empty_reg, "call": calls, "data": data_only})
    rows = {r.sub_id: r for r in profile.collect()}
    assert set(rows) == {"S", "C"}
    assert rows["S"].call_service_other_mobile is None and rows["S"].reg_amount_2022_11 is None
    assert rows["C"].call_service_other_mobile == 10.0 and rows["C"].data_amount_2022_11 is None
    assert rows["S"].last_active == 60 and rows["S"].days_since_activity == 2
    assert rows["C"].last_active == 60 and rows["C"].days_since_activity == 1


def test_calls_only_subscriber_has_no_combined_spend(spark):
    calls = spark.createDataFrame([("T112022", "C", "05-NOV-22", "10", "1", "1", "A", "B", "C", "D", "E", "1", "0.0")], CALL)
    data = spark.createDataFrame([("T112022", "D", None, "2022-11-05", "10", "1")], DATA)
    drops = {"call": calls, "data": data}
    assert revenue.combined_monthly_spend(drops).count() == 0


def test_partitioning_does_not_change_features(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/call_drops.parquet")
    a = {(r.sub_id, r.feature): r.value for r in features.call_features(raw).long().collect()}
    b = {(r.sub_id, r.feature): r.value for r in features.call_features(raw.repartition(7).orderBy(F.rand(3))).long().collect()}
    assert a == b


def test_spend_plan_is_one_shuffle_without_python(spark, data_dir):
    drops = {n: spark.read.parquet(f"{data_dir}/sf0.01/{n}_drops.parquet") for n in ("call", "data")}
    plan = revenue.combined_monthly_spend(drops)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "Python" not in plan


def test_feature_plan_keeps_python_out_of_the_row_path(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/call_drops.parquet")
    table = features.call_features(raw)
    plan = table.wide._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    exchanges = {re.sub(r"#\d+|plan_id=\d+", "", e) for e in re.findall(r"Exchange hashpartitioning[^\n]*", plan)}
    # The reduced cells are stored; after them, rows move once, by subscriber.
    assert len(exchanges) == 1
    assert "InMemoryTableScan" not in plan
