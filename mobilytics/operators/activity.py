"""Subscriber activity over time: daily timelines, cohorts, dormancy, reactivation and
top-up rhythm.  Each report is one union of typed feeds and one aggregation keyed by
subscriber, so the shuffle carries partial aggregates, never raw event lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilytics.plans.feeds import activity
from mobilytics.plans.lineage import materialize
from mobilytics.plans.sql_views import EVENTS_SQL

ALL_FEEDS = ("reg", "topup", "call", "data", "cancel")


def subscriber_daily_activity(drops: dict[str, DataFrame]) -> DataFrame:
    """Events per feed for each subscriber and day with any activity."""
    ev = activity(drops, ALL_FEEDS)
    return ev.groupBy("sub_id", F.col("event_date").alias("day")).agg(
        *[F.count_if(F.col("feed") == f).cast("bigint").alias(f) for f in ALL_FEEDS]
    )


def cohort_retention(drops: dict[str, DataFrame], last: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Subscribers by month of first registration, and how many use voice or data later.

    Active months are reduced to distinct ``(sub_id, month)`` before the join with cohorts;
    the calendar of months per cohort is generated from the (small) cohort table.
    """
    # One row per registering subscriber, read by the sizes and the join: stored once.
    cohorts = materialize(
        activity(drops, ("reg",)).groupBy("sub_id").agg(F.min("month").alias("cohort"))
    )
    used = activity(drops, ("call", "data")).select("sub_id", "month").distinct()
    active = (
        used.join(cohorts, "sub_id")
        .where((F.col("month") >= F.col("cohort")) & (F.col("month") <= F.lit(last)))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort",
        "cohort_size",
        F.explode(F.sequence("cohort", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    ).where(F.col("cohort") <= F.lit(last))
    out = grid.join(active, ["cohort", "month"], "left")
    return out.select(
        "cohort",
        "month",
        F.col("cohort_size").cast("bigint"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).cast("double").alias("rate"),
    )


def dormant_subscribers(
    drops: dict[str, DataFrame],
    as_of: dt.date = dt.date(2023, 1, 1),
    window_days: int = 30,
) -> DataFrame:
    """Paying subscribers (registration or top-up) with no call or data use in the window.

    The window is the ``window_days`` days before ``as_of``.
    """
    start = as_of - dt.timedelta(days=window_days)
    ev = activity(drops, ("reg", "topup", "call", "data")).where(
        F.col("event_date") < F.lit(as_of)
    )
    pays = F.col("feed").isin("reg", "topup")
    uses = F.col("feed").isin("call", "data")
    per_sub = ev.groupBy("sub_id").agg(
        F.max(F.when(uses, F.col("event_date"))).alias("last_usage"),
        F.max(F.when(pays, F.col("event_date"))).alias("last_payment"),
        F.count_if(uses & (F.col("event_date") >= F.lit(start))).alias("_recent"),
    )
    return per_sub.where(F.col("last_payment").isNotNull() & (F.col("_recent") == 0)).select(
        "sub_id", "last_usage", "last_payment"
    )


def reactivated_subscribers(drops: dict[str, DataFrame]) -> DataFrame:
    """Subscribers using voice or data in November, not December, and again in January."""
    nov, dec, jan = dt.date(2022, 11, 1), dt.date(2022, 12, 1), dt.date(2023, 1, 1)
    ev = activity(drops, ("call", "data")).where(F.col("month").isin(nov, dec, jan))
    in_jan = F.col("month") == F.lit(jan)
    per_sub = ev.groupBy("sub_id").agg(
        F.count_if(F.col("month") == F.lit(nov)).alias("_nov"),
        F.count_if(F.col("month") == F.lit(dec)).alias("_dec"),
        F.count_if(in_jan).cast("bigint").alias("jan_rows"),
        F.coalesce(F.sum(F.when(in_jan, F.col("amount"))), F.lit(0)).cast("bigint").alias(
            "jan_spend"
        ),
    )
    return per_sub.where(
        (F.col("_nov") > 0) & (F.col("_dec") == 0) & (F.col("jan_rows") > 0)
    ).select("sub_id", "jan_rows", "jan_spend")


def topup_gaps(drops: dict[str, DataFrame]) -> DataFrame:
    """Days between consecutive distinct top-up days per subscriber: mean, max, lower median.

    Rows are reduced to distinct ``(sub_id, day)`` first, so each subscriber's ordered window
    holds at most one row per calendar day, however often it tops up.
    """
    days = activity(drops, ("topup",)).select("sub_id", F.col("event_date").alias("day")).distinct()
    w = Window.partitionBy("sub_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    per_sub = gaps.groupBy("sub_id").agg(
        F.count(F.lit(1)).alias("topup_days"),
        F.avg("gap").alias("mean_gap"),
        F.max("gap").alias("max_gap"),
        F.array_sort(F.collect_list("gap")).alias("_gaps"),
    )
    median = F.element_at(F.col("_gaps"), (F.expr("(size(_gaps) - 1) div 2") + 1).cast("int"))
    return per_sub.where(F.col("topup_days") >= 2).select(
        "sub_id",
        F.col("topup_days").cast("bigint"),
        F.col("mean_gap").cast("double"),
        F.col("max_gap").cast("int"),
        median.cast("int").alias("median_gap"),
    )


# ----------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw drops stating what each report returns (used by tests).

_DATED = "sub_id IS NOT NULL AND event_date IS NOT NULL"

SUBSCRIBER_DAILY_ACTIVITY_SQL = f"""WITH {EVENTS_SQL}
SELECT sub_id, event_date AS day, COUNT(*) FILTER (WHERE feed = 'reg')::BIGINT AS reg,
  COUNT(*) FILTER (WHERE feed = 'topup')::BIGINT AS topup, COUNT(*) FILTER (WHERE feed = 'call')::BIGINT AS call,
  COUNT(*) FILTER (WHERE feed = 'data')::BIGINT AS data, COUNT(*) FILTER (WHERE feed = 'cancel')::BIGINT AS cancel
FROM all_ev WHERE {_DATED} GROUP BY sub_id, event_date"""

DORMANT_SUBSCRIBERS_SQL = f"""WITH {EVENTS_SQL},
e AS (SELECT * FROM all_ev WHERE {_DATED} AND feed <> 'cancel' AND event_date < DATE '2023-01-01'),
g AS (SELECT sub_id, MAX(event_date) FILTER (WHERE feed IN ('call','data')) AS last_usage,
  MAX(event_date) FILTER (WHERE feed IN ('reg','topup')) AS last_payment,
  COUNT(*) FILTER (WHERE feed IN ('call','data') AND event_date >= DATE '2022-12-02') AS recent FROM e GROUP BY sub_id)
SELECT sub_id, last_usage, last_payment FROM g WHERE last_payment IS NOT NULL AND recent = 0"""

REACTIVATED_SUBSCRIBERS_SQL = f"""WITH {EVENTS_SQL},
g AS (SELECT sub_id, COUNT(*) FILTER (WHERE month = DATE '2022-11-01') AS nov, COUNT(*) FILTER (WHERE month = DATE '2022-12-01') AS dec,
  COUNT(*) FILTER (WHERE month = DATE '2023-01-01') AS jan_rows,
  COALESCE(SUM(amount) FILTER (WHERE month = DATE '2023-01-01'), 0) AS jan_spend
  FROM all_ev WHERE {_DATED} AND feed IN ('call','data') GROUP BY sub_id)
SELECT sub_id, jan_rows::BIGINT AS jan_rows, jan_spend::BIGINT AS jan_spend FROM g WHERE nov > 0 AND dec = 0 AND jan_rows > 0"""

COHORT_RETENTION_SQL = f"""WITH {EVENTS_SQL},
c AS (SELECT sub_id, MIN(month) AS cohort FROM all_ev WHERE {_DATED} AND feed = 'reg' GROUP BY sub_id),
sz AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, unnest(generate_series(cohort, DATE '2023-01-01', INTERVAL 1 MONTH))::DATE AS month FROM sz WHERE cohort <= DATE '2023-01-01'),
u AS (SELECT DISTINCT sub_id, month FROM all_ev WHERE {_DATED} AND feed IN ('call','data')),
a AS (SELECT c.cohort, u.month, COUNT(*) AS active FROM u JOIN c USING (sub_id) GROUP BY ALL)
SELECT grid.cohort, grid.month, cohort_size::BIGINT AS cohort_size, COALESCE(active, 0)::BIGINT AS active,
  COALESCE(active, 0)::DOUBLE / cohort_size AS rate FROM grid LEFT JOIN a USING (cohort, month)"""

TOPUP_GAPS_SQL = f"""WITH {EVENTS_SQL},
d AS (SELECT DISTINCT sub_id, event_date AS day FROM topup_ev WHERE {_DATED}),
g AS (SELECT sub_id, day - lag(day) OVER (PARTITION BY sub_id ORDER BY day) AS gap FROM d),
s AS (SELECT sub_id, COUNT(*) AS topup_days, AVG(gap) AS mean_gap, MAX(gap) AS max_gap,
  list_sort(list(gap) FILTER (WHERE gap IS NOT NULL)) AS gaps FROM g GROUP BY sub_id)
SELECT sub_id, topup_days::BIGINT AS topup_days, mean_gap::DOUBLE AS mean_gap, max_gap::INTEGER AS max_gap,
  gaps[(len(gaps) - 1) // 2 + 1]::INTEGER AS median_gap FROM s WHERE topup_days >= 2"""
