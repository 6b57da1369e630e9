"""Reports over a few made-up rows, with answers worked out by hand."""

import datetime as dt

import pytest

from mobilytics import jobs
from mobilytics.operators import activity, ingest, packages, revenue
from mobilytics.plans.feeds import FEEDS

D = dt.date


def drops(spark, **rows):
    """Raw drops of all feeds, ``(subscriber, date, amount)`` for each row given."""
    out = {}
    for name, feed in FEEDS.items():
        columns = list(feed.columns) + ([feed.renamed_key] if feed.renamed_key else [])
        filled = []
        for sub, date, amount in rows.get(name, []):
            row = dict.fromkeys(columns)
            row |= {"period": "T122022", feed.key_col: sub, feed.date_col: date}
            if feed.amount_col:
                row[feed.amount_col] = amount
            filled.append(tuple(row.values()))
        out[name] = spark.createDataFrame(filled, ", ".join(f"{c} string" for c in columns))
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_top_spenders(spark):
    made = drops(
        spark,
        call=[("A", "05-NOV-22", "10"), ("A", "06-NOV-22", "5"), ("B", "05-NOV-22", "15"), ("C", "05-NOV-22", "x")],
        data=[("C", "07-DEC-22", "3")],
    )
    # A and B both spent 15 in November; the id decides. C's amount there is unreadable.
    assert rows(revenue.top_spenders(made, k=2)) == [
        (D(2022, 11, 1), 1, "A", 15),
        (D(2022, 11, 1), 2, "B", 15),
        (D(2022, 12, 1), 1, "C", 3),
    ]


def test_spend_deciles_and_concentration(spark):
    # Twenty subscribers spend 1 to 20: boundaries are the even numbers, and the two highest hold 39 of 210.
    made = drops(spark, call=[(f"s{n:02d}", "05-NOV-22", str(n)) for n in range(1, 21)])
    month = D(2022, 11, 1)
    assert sorted(map(tuple, revenue.spend_deciles(made).collect())) == [(month, d, 2 * d, 20) for d in range(1, 10)]
    (row,) = revenue.revenue_concentration(made).collect()
    assert tuple(row) == (month, 20, 210, pytest.approx(20 / 210), pytest.approx(39 / 210))


def test_topup_gaps(spark):
    days = ["01-NOV-22", "01-NOV-22", "03-NOV-22", "10-NOV-22", "30-NOV-22", "02-DEC-22"]
    made = drops(spark, topup=[("A", d, "1") for d in days] + [("B", "01-NOV-22", "1")])
    # Gaps of 2, 7, 20 and 2 days; the lower median of 2, 2, 7, 20 is 2. B has one day only.
    assert rows(activity.topup_gaps(made)) == [("A", 5, 7.75, 20, 2)]


def test_dormant_subscribers(spark):
    made = drops(
        spark,
        reg=[("A", "01-NOV-22", "1"), ("B", "01-NOV-22", "1")],
        topup=[("C", "31-DEC-22", "1")],
        call=[("A", "01-DEC-22", "1"), ("B", "02-DEC-22", "1"), ("D", "01-NOV-22", "1")],
    )
    # The window starts on 2 December: A used the day before, B on that day, C never; D never paid.
    assert rows(activity.dormant_subscribers(made)) == [
        ("A", D(2022, 12, 1), D(2022, 11, 1)),
        ("C", None, D(2022, 12, 31)),
    ]


def test_cohort_retention(spark):
    made = drops(
        spark,
        reg=[("A", "05-NOV-22", "1"), ("A", "05-DEC-22", "1"), ("B", "06-NOV-22", "1"), ("C", "01-DEC-22", "1")],
        call=[("A", "07-NOV-22", "1"), ("A", "08-NOV-22", "1"), ("C", "30-NOV-22", "1")],
        data=[("A", "07-DEC-22", "1"), ("B", "07-DEC-22", "1")],
    )
    nov, dec, jan = D(2022, 11, 1), D(2022, 12, 1), D(2023, 1, 1)
    assert sorted(map(tuple, activity.cohort_retention(made).collect())) == [
        (nov, nov, 2, 1, 0.5),
        (nov, dec, 2, 2, 1.0),
        (nov, jan, 2, 0, 0.0),
        (dec, dec, 1, 0, 0.0),
        (dec, jan, 1, 0, 0.0),
    ]


def test_package_renewals(spark):
    catalog = spark.createDataFrame(
        [("P", 10, "THANG", "DATA", 5)],
        "package_code string, validity_days int, billing_cycle string, package_type string, list_price int",
    )
    raw = drops(spark, reg=[("A", "01-NOV-22", "1"), ("A", "14-NOV-22", "1"), ("A", "28-NOV-22", "1")])["reg"]
    raw = raw.fillna("P", subset=["code"])
    # Held until 11 November: the 14th is within three days of it. That one ends on the 24th, four days before the 28th.
    assert rows(packages.package_renewals(raw, catalog)) == [("P", 3, 1, pytest.approx(1 / 3))]


def test_layout_names_a_field_twice(spark):
    raw = drops(spark, call=[("A", "01-NOV-22", "1.5"), ("B", "never", "x")])["call"]
    fields = [
        {"name": "credit", "typ": "STRING"},
        {"name": "credit", "typ": "INT"},
        {"name": "issue_date", "typ": "DATE"},
        {"name": "absent", "typ": "INT"},
    ]
    got = [r[3:] for r in ingest.layout_report("s", "call_drops", raw, fields, FEEDS["call"])]
    assert got == [
        ("credit", "string", True, 2, 2),
        ("credit", "int", True, 2, 1),
        ("issue_date", "date", True, 2, 1),
        ("absent", "int", False, 0, 0),
    ]


def test_only_jobs_that_store_write(spark, data_dir, monkeypatch):
    written = []
    keep = jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda df, path, **options: (written.append(path), keep(df, path, **options)))
    folder = f"{data_dir}/sf0.001"
    jobs.profile_summary_stats(spark, folder).collect()
    jobs.subscriber_sample(spark, folder).collect()
    assert written == []
    jobs.feature_store_export(spark, folder, denylist=["last_active"])
    assert [path.split("/")[-2] for path in written] == ["feature_store"]
