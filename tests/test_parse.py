"""Parsing and labeling rules on hand-built values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobilytics.functions.labels import label_text, label_vocabulary
from mobilytics.functions.parse import log_scale, parse_amount, parse_drop_date, parse_number


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_drop_dates(spark):
    values = ["05-NOV-22", "05-Nov-22", "05-jan-23", "junk", None, "31-NOV-22", "5-Dec-22",
              "05-DEC-2022 08:15:00", "2022-11-05", "", "  ", "NULL", "2022/12/05", "00-000-00"]
    got = [r[0] for r in one_column(spark, values).select(parse_drop_date("v")).collect()]
    assert got[:3] == [dt.date(2022, 11, 5), dt.date(2022, 11, 5), dt.date(2023, 1, 5)]
    assert got[3:] == [None] * (len(values) - 3)


def test_iso_dates_only_where_allowed(spark):
    df = one_column(spark, ["2022-11-05", "05-DEC-22", "2022-13-01"])
    iso = [r[0] for r in df.select(parse_drop_date("v", True)).collect()]
    plain = [r[0] for r in df.select(parse_drop_date("v", False)).collect()]
    assert iso == [dt.date(2022, 11, 5), dt.date(2022, 12, 5), None]
    assert plain == [None, dt.date(2022, 12, 5), None]


@pytest.mark.parametrize(
    "text, expected",
    [("1500", 1500), (" 1500 ", 1500), ("12.7", 12), ("-12.7", -12), ("1e3", 1000), ("N/A", None),
     ("12,500", None), ("3000000000", None), ("2147483647", 2147483647), ("-2147483648", -2147483648),
     ("2147483648", None), ("0x10", None), ("-", None), ("", None), (None, None), ("1e400", None),
     ("NaN", None), ("Infinity", None), (".5", 0)],
)
def test_amounts(spark, text, expected):
    assert one_column(spark, [text]).select(parse_amount("v")).first()[0] == expected


def test_numbers_keep_fractions(spark):
    got = [r[0] for r in one_column(spark, ["0.0", "0.4", "abc", "8"]).select(parse_number("v")).collect()]
    assert got == [0.0, 0.4, None, 8.0]


def test_log_scale(spark):
    df = spark.createDataFrame([(0,), (9,), (99,), (-5,), (None,)], "v int")
    got = [round(r[0], 9) for r in df.select(log_scale("v")).collect()]
    assert got == [0.0, 1.0, 2.0, 0.0, 0.0]


def test_labels():
    assert label_text("ON.NET") == "onnet"
    assert label_text("OFF NET") == "offnet"
    assert label_text("a-b.c") == "abc"
    assert label_text("108/801") == "108/801"
    assert label_text("0.0") == "00"
    assert label_text(None) == "null"
    assert label_text("") == "empty"
    assert label_text(" .") == "empty"
    decomposed = "Gọi di động"
    assert label_text(decomposed) == label_text("Gọi di động")
    assert label_text("Gọi nội mạng ") == label_text("Gọi nội mạng")


def test_label_vocabulary_runs_on_executors(spark):
    df = spark.createDataFrame(
        [("a", "ON.NET"), ("a", "on net"), ("a", None), ("b", "X")], "c string, v string"
    )
    vocab = sorted(label_vocabulary(df, "c", "v"), key=repr)
    assert ("a", None, "null") in vocab
    assert {label for c, _, label in vocab if c == "a"} == {"onnet", "null"}
