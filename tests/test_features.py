"""Feature tables against brute-force Python over small hand-built drops with odd rows."""

import datetime as dt
import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from mobilytics.functions.labels import label_text
from mobilytics.operators import features

CALL_COLS = ("period sub_id issue_date credit total_credit province_id sub_item_id bus_type sub_type "
             "profile name item_id tlpc_ttvas").split()

# Made-up call rows for the test: repeats, a null subscriber, unreadable dates, an NFD name,
# trailing spaces, null categories, a row on the as-of date and an October row.
CALLS = [
    ("T112022", "A", "05-NOV-22", "100", "0", "1", "ON.NET", "PRI", "PRE", "BASE", "Gọi nội mạng", "1", "0.0"),
    ("T112022", "A", "05-NOV-22", "100", "0", "1", "ON.NET", "PRI", "PRE", "BASE", "Gọi nội mạng", "1", "0.0"),
    ("T112022", "A", "20-OCT-22", "7.9", "5", "2", "on net", None, "PRE", "BASE", "Gọi nội mạng ", "2", "1.0"),
    ("T122022", "A", "31-DEC-22", "1e3", "0.4", None, "OFF NET", "GOV", "POST", None, "Gọi nội mạng", "3", ""),
    ("T012023", "A", "01-Jan-23", "999", "0", "1", "ON.NET", "PRI", "PRE", "BASE", "X", "1", "0"),
    ("T122022", "B", "02-DEC-22", "N/A", "0", "1", "K90", "PRI", "PRE", "BASE", "Y", "1", None),
    ("T122022", "B", "31-NOV-22", "50", "0", "1", "K90", "PRI", "PRE", "BASE", "Y", "1", None),
    ("T122022", None, "02-DEC-22", "50", "0", "1", "K90", "PRI", "PRE", "BASE", "Y", "1", None),
]

MONTHS = {10: "2022_10", 11: "2022_11", 12: "2022_12"}
PARSED = {"05-NOV-22": dt.date(2022, 11, 5), "20-OCT-22": dt.date(2022, 10, 20),
          "31-DEC-22": dt.date(2022, 12, 31), "01-Jan-23": dt.date(2023, 1, 1), "02-DEC-22": dt.date(2022, 12, 2)}
AMOUNT = {"100": 100, "7.9": 7, "1e3": 1000, "999": 999, "N/A": None, "50": 50, "0": 0, "5": 5, "0.4": 0}
CATS = [("province_id", "call_province_"), ("sub_item_id", "call_sub_item_"), ("bus_type", "call_bus_type_"),
        ("sub_type", "call_sub_type_"), ("profile", "call_profile_"), ("name", "call_service_"),
        ("item_id", "call_item_"), ("tlpc_ttvas", "call_vas_")]


def brute_force(as_of=dt.date(2023, 1, 1)):
    rows = [dict(zip(CALL_COLS, r)) for r in CALLS]
    kept = [r for r in rows if r["sub_id"] and PARSED.get(r["issue_date"]) and PARSED[r["issue_date"]] < as_of]
    cols = {"call_days_since_last", "call_zero_total_credit"}
    for r in kept:
        cols.add("call_amount_" + MONTHS[PARSED[r["issue_date"]].month])
        for c, p in CATS:
            cols.add(p + label_text(r[c]))
    cols |= {c.replace("call_amount_", "call_log_") for c in cols if c.startswith("call_amount_")}
    out = defaultdict(lambda: defaultdict(float))
    subs = {r["sub_id"] for r in kept}
    for s in subs:
        mine = [r for r in kept if r["sub_id"] == s]
        for c in cols:
            out[s][c] = 0.0
        out[s]["call_days_since_last"] = min((as_of - PARSED[r["issue_date"]]).days for r in mine)
        for r in mine:
            m = MONTHS[PARSED[r["issue_date"]].month]
            out[s]["call_amount_" + m] += AMOUNT[r["credit"]] or 0
            out[s]["call_zero_total_credit"] += AMOUNT[r["total_credit"]] == 0
            for c, p in CATS:
                out[s][p + label_text(r[c])] += 1
        for c in cols:
            if c.startswith("call_log_"):
                total = out[s][c.replace("call_log_", "call_amount_")]
                out[s][c] = math.log10(total + 1) if total > -1 else 0.0
    return {(s, f): v for s, d in out.items() for f, v in d.items()}


def test_call_features_match_brute_force(spark):
    raw = spark.createDataFrame(CALLS, ", ".join(f"{c} string" for c in CALL_COLS))
    table = features.call_features(raw)
    got = {(r.sub_id, r.feature): r.value for r in table.long().collect()}
    want = brute_force()
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, abs_tol=1e-9), k


def test_events_on_or_after_as_of_change_nothing(spark):
    raw = spark.createDataFrame(CALLS, ", ".join(f"{c} string" for c in CALL_COLS))
    later = spark.createDataFrame(
        [("T012023", "A", "15-Jan-23", "5", "0", "9", "NEW", "NEW", "NEW", "NEW", "NEW", "9", "9")],
        ", ".join(f"{c} string" for c in CALL_COLS),
    )
    a = {(r.sub_id, r.feature): r.value for r in features.call_features(raw).long().collect()}
    b = {(r.sub_id, r.feature): r.value for r in features.call_features(raw.unionByName(later)).long().collect()}
    assert a == b


def test_last_active_expression(spark):
    df = spark.createDataFrame([(10, 3), (3, 10), (5, 5), (None, 3)], "c int, d int")
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(features.last_active_expr(F.col("c"), F.col("d"))).collect()]
    assert got == [10, 60, 60, 60]


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([("A", 1.0, 2.0), ("B", 3.0, 4.0)], "sub_id string, x double, y double")
    fresh = spark.createDataFrame([("B", 5.0, 9.0), ("C", 6.0, 8.0)], "sub_id string, x double, z double")
    once = features.upsert(stored, fresh)
    twice = features.upsert(once, fresh)
    def rows(df):
        return sorted(tuple(r) for r in df.select("sub_id", "x", "y", "z").collect())

    assert rows(once) == rows(twice) == [("A", 1.0, 2.0, 0.0), ("B", 5.0, 0.0, 9.0), ("C", 6.0, 0.0, 8.0)]


def test_upsert_job_twice_changes_nothing(spark, data_dir):
    from mobilytics import jobs

    folder = f"{data_dir}/odd"
    first = sorted(map(tuple, jobs.incremental_profile_upsert(spark, folder).collect()))
    second = sorted(map(tuple, jobs.incremental_profile_upsert(spark, folder).collect()))
    assert first == second


def test_as_many_features_as_topups(spark):
    """21,000 top-ups by 300 subscribers, each with a sale code of its own."""
    rows = spark.range(21_000).selectExpr(
        "'T122022' AS period", "concat('S', id % 300) AS sub_id_hashed", "'05-DEC-22' AS refill_datetime", "'1000' AS refill_amount",
        "'TT2' AS cen_code", "string(id + 1) AS sale_info",
    )
    table = features.topup_features(rows)
    assert len(table.features) == 21_000 + 4
    long = table.long().groupBy("sub_id").agg({"value": "count"}).collect()
    assert len(long) == 300 and {r[1] for r in long} == {21_004}
    kept = table.long().where("feature LIKE 'topup_sale_%' AND value > 0")
    assert kept.count() == 21_000 and kept.where("value = 1 AND (substr(feature, 12) - 1) % 300 = substr(sub_id, 2)").count() == 21_000


def test_stored_features_keep_their_names(spark, tmp_path):
    raw = spark.createDataFrame(CALLS, ", ".join(f"{c} string" for c in CALL_COLS))
    table = features.call_features(raw)
    table.described.write.parquet(f"{tmp_path}/calls")
    stored = features.FeatureTable.of_stored(spark.read.parquet(f"{tmp_path}/calls"))
    assert sorted(map(tuple, stored.long().collect())) == sorted(map(tuple, table.long().collect()))
    assert stored.wide.columns == ["sub_id", *table.features]


def test_cells_move_together_and_tables_are_read_once(spark):
    raw = spark.createDataFrame(CALLS, ", ".join(f"{c} string" for c in CALL_COLS))
    table = features.call_features(raw)
    plan = table.wide._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(sub_id[^\n]*\n[^\n]*ObjectHashAggregate[^\n]*partial_collect_list", plan)
    profile = features.subscriber_profile({"call": table.wide, "again": table.wide.select("sub_id", F.lit(1.0).alias("other"))})
    assert "Join FullOuter" in profile._jdf.queryExecution().optimizedPlan().toString()


def test_busy_subscribers_have_the_same_features(spark, monkeypatch):
    raw = spark.createDataFrame(CALLS * 3, ", ".join(f"{c} string" for c in CALL_COLS))
    found = []
    for busiest in (1, 1000):
        monkeypatch.setattr(features, "BUSIEST", busiest)
        found.append(sorted(map(tuple, features.call_features(raw).long().collect())))
    assert found[0] == found[1]


def test_an_event_stays_one_row_until_its_subscriber_is_summed(spark):
    raw = spark.createDataFrame(CALLS, ", ".join(f"{c} string" for c in CALL_COLS))
    plan = features.call_features(raw).vectors._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "feature" not in " ".join(re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan))


def test_topups_with_odd_rows(spark, monkeypatch):
    """Made-up top-ups: a repeated row, unreadable amounts, a centre that is left out, and nulls."""
    cols = "period string, sub_id_hashed string, refill_datetime string, refill_amount string, cen_code string, sale_info string"
    rows = [
        ("T112022", "A", "05-NOV-22", "100", "TT2", "7"),
        ("T112022", "A", "05-NOV-22", "100", "TT2", "7"),
        ("T122022", "A", "31-DEC-22", "N/A", None, "0"),
        ("T122022", "B", "02-DEC-22", None, "TT1", None),
        ("T122022", None, "02-DEC-22", "50", "TT2", "7"),
        ("T122022", "C", None, "50", "TT2", "7"),
    ]
    names = ["topup_days_since_last", "topup_amount_2022_11", "topup_amount_2022_12", "topup_center_TT2", "topup_sale_7"]
    for busiest in (1, 1000):
        monkeypatch.setattr(features, "BUSIEST", busiest)
        table = features.topup_features(spark.createDataFrame(rows, cols), keep_all=True)
        assert sorted(map(tuple, table.wide.select("sub_id", *names).collect())) == [("A", 1.0, 200.0, 0.0, 2.0, 2.0), ("B", 30.0, 0.0, 0.0, 0.0, 0.0)]
    assert features.topup_features(spark.createDataFrame(rows[:0], cols), keep_all=True).vectors.count() == 0


def test_the_widest_table_joins_the_profile_last(spark):
    raw = spark.createDataFrame(CALLS, ", ".join(f"{c} string" for c in CALL_COLS))
    calls = spark.createDataFrame(features.call_features(raw).wide.collect())
    tables = {"call": calls, "one": spark.createDataFrame([("A", 1.0)], "sub_id string, one double"), "two": spark.createDataFrame([("Z", 2.0, 3.0)], "sub_id string, two double, three double")}
    profile = features.subscriber_profile(tables)
    inputs = [line for line in profile._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LogicalRDD" in line]
    assert [next(c for c in ("one#", "two#", "call_") if c in line) for line in inputs] == ["one#", "two#", "call_"]
    assert profile.columns[:2] == calls.columns[:2] and profile.columns.index("one") < profile.columns.index("two")
    assert sorted((r.sub_id, r.one, r.two, r.call_days_since_last) for r in profile.collect()) == [("A", 1.0, None, 1.0), ("B", None, None, 30.0), ("Z", None, 2.0, None)]
