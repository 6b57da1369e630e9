"""Revenue and usage reports over the typed feeds.

Inputs are the raw drops keyed by feed short name (``reg``, ``topup``, ``call``, ``data``,
``cancel``).  Every report starts from :func:`mobilytics.plans.feeds.activity`, whose filters
and projections Catalyst pushes down to the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilytics.functions.parse import parse_number
from mobilytics.plans.feeds import ACTIVITY_FEEDS, FEEDS, USAGE_FEEDS, activity, events
from mobilytics.plans.lineage import materialize
from mobilytics.plans.ranking import running_totals
from mobilytics.plans.sql_views import EVENTS_SQL, MONTHLY_SPEND_SQL, number

REPORT_MONTHS = (dt.date(2022, 11, 1), dt.date(2022, 12, 1), dt.date(2023, 1, 1))


def _months_frame(spark, months) -> DataFrame:
    return spark.createDataFrame([(m,) for m in months], "month date")


def combined_monthly_spend(drops: dict[str, DataFrame], months=REPORT_MONTHS) -> DataFrame:
    """Voice spend, data revenue and their total per subscriber and month.

    Subscribers need at least one call row and one data row, whatever their dates; each
    month's sums are 0 when the subscriber has no row dated in it.  Both feeds go through a
    single aggregation keyed by subscriber (one shuffle, partial sums map-side) instead of
    two aggregations and a join.
    """
    ev = activity(drops, USAGE_FEEDS, dated=False)
    aggs = [
        F.max(F.when(F.col("feed") == "call", 1)).alias("_has_call"),
        F.max(F.when(F.col("feed") == "data", 1)).alias("_has_data"),
    ]
    names = []
    for f in USAGE_FEEDS:
        for m in months:
            name = f"{f}_{m:%Y_%m}"
            names.append(name)
            aggs.append(
                F.sum(
                    F.when((F.col("feed") == f) & (F.col("month") == F.lit(m)), F.col("amount"))
                ).alias(name)
            )
    per_sub = ev.groupBy("sub_id").agg(*aggs).where("_has_call = 1 AND _has_data = 1")
    cols = [F.col("sub_id")]
    cols += [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    out = per_sub.select(*cols)
    totals = [
        (F.col(f"call_{m:%Y_%m}") + F.col(f"data_{m:%Y_%m}")).alias(f"total_{m:%Y_%m}")
        for m in months
    ]
    return out.select("*", *totals)


def monthly_revenue_by_feed(drops: dict[str, DataFrame]) -> DataFrame:
    """Rows, money and unreadable amounts per revenue feed and event month."""
    ev = activity(drops, ACTIVITY_FEEDS, subscribed=False)
    return ev.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.count_if(F.col("amount").isNull()).cast("bigint").alias("null_amounts"),
    )


def daily_revenue_series(drops: dict[str, DataFrame]) -> DataFrame:
    """Daily rows and money per feed over every day of its span, with a trailing 7-day sum.

    Each day with events also emits the empty days up to the next such day (``lead`` and
    ``sequence``), so the calendar needs no join; both windows run per feed over at most a few
    hundred days.
    """
    ev = activity(drops, ACTIVITY_FEEDS, subscribed=False)
    daily = ev.groupBy("feed", F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
    )
    by_day = Window.partitionBy("feed").orderBy("day")
    with_next = daily.withColumn("_next", F.lead("day").over(by_day))
    filled = with_next.select(
        "feed",
        "rows",
        "amount",
        F.explode(
            F.sequence(F.col("day"), F.coalesce(F.date_sub("_next", 1), F.col("day")))
        ).alias("d"),
        F.col("day").alias("_first"),
    ).select(
        "feed",
        F.col("d").alias("day"),
        F.when(F.col("d") == F.col("_first"), F.col("rows")).otherwise(0).cast("bigint").alias("rows"),
        F.when(F.col("d") == F.col("_first"), F.coalesce("amount", F.lit(0)))
        .otherwise(0)
        .cast("bigint")
        .alias("amount"),
    )
    week = Window.partitionBy("feed").orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("amount_7d", F.sum("amount").over(week).cast("bigint"))


def monthly_spend(drops: dict[str, DataFrame], months=REPORT_MONTHS) -> DataFrame:
    """Per subscriber and month, call credit plus data revenue over rows dated in the month."""
    ev = activity(drops, USAGE_FEEDS).where(F.col("month").isin(*months))
    return ev.groupBy("month", "sub_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("spend")
    )


def arpu_by_month(drops: dict[str, DataFrame], months=REPORT_MONTHS) -> DataFrame:
    """Active subscribers, revenue and revenue per active subscriber for each report month."""
    spend = monthly_spend(drops, months)
    per_month = spend.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("spend").alias("revenue")
    )
    out = _months_frame(drops["call"].sparkSession, months).join(
        F.broadcast(per_month), "month", "left"
    )
    return out.select(
        "month",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
        F.try_divide(F.col("revenue").cast("double"), F.col("active")).alias("arpu"),
    )


def monthly_active_subscribers(drops: dict[str, DataFrame]) -> DataFrame:
    """Distinct subscribers per feed and month, plus ``any`` across the four feeds.

    Rows are first reduced to distinct ``(feed, month, sub_id)``; the per-feed and ``any``
    counts then come from one rollup over that much smaller set.
    """
    ev = activity(drops, ACTIVITY_FEEDS).select("feed", "month", "sub_id").distinct()
    rolled = ev.rollup("month", "feed").agg(F.countDistinct("sub_id").alias("subscribers"))
    return rolled.where(F.col("month").isNotNull()).select(
        F.coalesce("feed", F.lit("any")).alias("feed"),
        "month",
        F.col("subscribers").cast("bigint"),
    )


def top_spenders(drops: dict[str, DataFrame], k: int = 100, months=REPORT_MONTHS) -> DataFrame:
    """The ``k`` highest-spending subscribers per month (ties by subscriber id).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the shuffle,
    so each task forwards at most ``k`` rows per month.
    """
    spend = monthly_spend(drops, months)
    w = Window.partitionBy("month").orderBy(F.col("spend").desc(), F.col("sub_id").asc())
    ranked = spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "sub_id", "spend")


def _spend_histogram(drops, months) -> DataFrame:
    """Subscribers per month and spend, stored once: every later branch reads it back."""
    hist = monthly_spend(drops, months).groupBy("month", "spend").agg(F.count(F.lit(1)).alias("n"))
    return materialize(hist)


def spend_deciles(drops: dict[str, DataFrame], months=REPORT_MONTHS) -> DataFrame:
    """Exact decile boundaries of monthly spend per subscriber.

    The boundary of decile ``d`` is the smallest spend ``v`` with at least ``d/10`` of the
    month's subscribers at or below ``v``, decided in integers (``10 * cum >= d * n``).
    Running counts come from a histogram of spends with distributed prefix sums, so no task
    holds a whole month.
    """
    hist = _spend_histogram(drops, months)
    sizes = hist.groupBy("month").agg(F.sum("n").alias("subscribers"))
    run = running_totals(hist, "month", "spend", "n").join(F.broadcast(sizes), "month")
    # Decile d has this spend as boundary exactly when 10*prev < d*n <= 10*cum.
    lo = F.expr("(prev_count * 10) div subscribers") + 1
    hi = F.least(F.expr("(cum_count * 10) div subscribers"), F.lit(9))
    covered = run.where(lo <= hi).select(
        "month",
        "spend",
        "subscribers",
        F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("decile"),
    )
    return covered.select(
        "month",
        F.col("decile").cast("int"),
        F.col("spend").cast("bigint").alias("boundary"),
        F.col("subscribers").cast("bigint"),
    )


def revenue_concentration(drops: dict[str, DataFrame], months=REPORT_MONTHS) -> DataFrame:
    """Share of each month's spend held by the top 1% and top 10% of active subscribers.

    The top ``k = ceil(p * n)`` spends are summed from descending running totals of the spend
    histogram: whole histogram rows before the cut plus part of the row it falls in.
    """
    hist = _spend_histogram(drops, months)
    sizes = hist.groupBy("month").agg(
        F.sum("n").alias("subscribers"), F.sum(F.col("spend") * F.col("n")).alias("total")
    )
    run = running_totals(hist, "month", "spend", "n", descending=True).join(
        F.broadcast(sizes), "month"
    )
    k1 = F.expr("(subscribers + 99) div 100")
    k10 = F.expr("(subscribers + 9) div 10")

    def top_sum(k):
        part = F.col("prev_sum") + (k - F.col("prev_count")) * F.col("spend")
        return F.sum(
            F.when(F.col("cum_count") <= k, F.col("spend") * F.col("n")).when(
                F.col("prev_count") < k, part
            )
        )

    agg = run.groupBy("month").agg(
        F.first("subscribers").alias("subscribers"),
        F.first("total").alias("total_spend"),
        top_sum(k1).alias("top1"),
        top_sum(k10).alias("top10"),
    )

    def share(c):
        return F.when(F.col("total_spend") != 0, F.col(c).cast("double") / F.col("total_spend"))

    return agg.select(
        "month",
        F.col("subscribers").cast("bigint"),
        F.col("total_spend").cast("bigint"),
        share("top1").alias("share_top1"),
        share("top10").alias("share_top10"),
    )


def data_volume_summary(drops: dict[str, DataFrame]) -> DataFrame:
    """Monthly data volume (MB), users, records and share of zero-volume records."""
    d = FEEDS["data"]
    ev = events(drops["data"], d, "data").where(F.col("event_date").isNotNull())
    vol = parse_number(F.col("data"))
    per_sub = ev.groupBy("month", "sub_id").agg(
        F.sum(vol).alias("volume_mb"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(vol == 0).alias("_zero"),
    )
    agg = per_sub.groupBy("month").agg(
        F.sum("volume_mb").alias("volume_mb"),
        F.count("sub_id").alias("users"),
        F.sum("records").alias("records"),
        F.sum("_zero").alias("_zero"),
    )
    return agg.select(
        "month",
        F.col("volume_mb").cast("double"),
        F.col("users").cast("bigint"),
        F.col("records").cast("bigint"),
        (F.col("_zero") / F.col("records")).cast("double").alias("zero_share"),
    )


def spend_trend_classes(drops: dict[str, DataFrame], months=REPORT_MONTHS) -> DataFrame:
    """Each subscriber's combined spend per report month and its trend class."""
    spend = monthly_spend(drops, months)
    names = [f"spend_{m:%Y_%m}" for m in months]
    wide = spend.groupBy("sub_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("month") == F.lit(m), F.col("spend"))), F.lit(0))
            .cast("bigint")
            .alias(n)
            for m, n in zip(months, names)
        ]
    )
    a, b, c = (F.col(n) for n in names)
    trend = (
        F.when((b > a) & (c > b), "rising")
        .when((b < a) & (c < b), "falling")
        .when((a == b) & (b == c), "flat")
        .otherwise("mixed")
    )
    return wide.withColumn("trend", trend)


def topup_center_mix(drops: dict[str, DataFrame]) -> DataFrame:
    """Top-ups, amount and subscribers per top-up centre (as written) and month."""
    ev = events(drops["topup"], FEEDS["topup"], "cen_code").where(
        F.col("event_date").isNotNull()
    )
    per_sub = ev.groupBy("month", "cen_code", "sub_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    return per_sub.groupBy("month", "cen_code").agg(
        F.sum("n").alias("topups"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.count("sub_id").alias("subscribers"),
    )


def topup_denomination_histogram(drops: dict[str, DataFrame]) -> DataFrame:
    """How often each readable top-up amount occurs per month."""
    ev = events(drops["topup"], FEEDS["topup"]).where(
        F.col("event_date").isNotNull() & F.col("amount").isNotNull()
    )
    per_sub = ev.groupBy("month", "amount", "sub_id").agg(F.count(F.lit(1)).alias("n"))
    return per_sub.groupBy("month", "amount").agg(
        F.sum("n").alias("topups"), F.count("sub_id").alias("subscribers")
    )


def province_call_summary(drops: dict[str, DataFrame]) -> DataFrame:
    """Calls, callers, credit and zero-credit calls per province (as written) and month."""
    ev = events(drops["call"], FEEDS["call"], "province_id").where(
        F.col("event_date").isNotNull()
    )
    per_sub = ev.groupBy("province_id", "month", "sub_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("credit"),
        F.count_if(F.col("amount") == 0).alias("zero"),
    )
    return per_sub.groupBy("province_id", "month").agg(
        F.sum("n").alias("calls"),
        F.count("sub_id").alias("callers"),
        F.sum("credit").cast("bigint").alias("credit"),
        F.sum("zero").cast("bigint").alias("zero_credit"),
    )


def feature_drift_report(drops: dict[str, DataFrame]) -> DataFrame:
    """November versus December: active subscribers and mean amount per subscriber per feed."""
    nov, dec = dt.date(2022, 11, 1), dt.date(2022, 12, 1)
    ev = activity(drops, ACTIVITY_FEEDS).where(F.col("month").isin(nov, dec))
    per_sub = ev.groupBy("feed", "month", "sub_id").agg(F.sum("amount").alias("amt"))
    per_feed = per_sub.groupBy("feed").agg(
        F.count_if(F.col("month") == F.lit(nov)).alias("subs_nov"),
        F.count_if(F.col("month") == F.lit(dec)).alias("subs_dec"),
        F.avg(F.when(F.col("month") == F.lit(nov), F.coalesce("amt", F.lit(0)))).alias(
            "mean_nov"
        ),
        F.avg(F.when(F.col("month") == F.lit(dec), F.coalesce("amt", F.lit(0)))).alias(
            "mean_dec"
        ),
    )
    spark = drops["call"].sparkSession
    feeds = spark.createDataFrame([(f,) for f in ACTIVITY_FEEDS], "feed string")
    out = feeds.join(F.broadcast(per_feed), "feed", "left")
    return out.select(
        "feed",
        F.coalesce("subs_nov", F.lit(0)).cast("bigint").alias("subs_nov"),
        F.coalesce("subs_dec", F.lit(0)).cast("bigint").alias("subs_dec"),
        F.col("mean_nov").cast("double"),
        F.col("mean_dec").cast("double"),
        F.when(F.col("mean_nov") != 0, F.col("mean_dec") / F.col("mean_nov") - 1).alias(
            "change"
        ),
    )


__all__ = [
    "combined_monthly_spend",
    "monthly_revenue_by_feed",
    "daily_revenue_series",
    "monthly_spend",
    "arpu_by_month",
    "monthly_active_subscribers",
    "top_spenders",
    "spend_deciles",
    "revenue_concentration",
    "data_volume_summary",
    "spend_trend_classes",
    "topup_center_mix",
    "topup_denomination_histogram",
    "province_call_summary",
    "feature_drift_report",
]


def topup_spend_balance(drops: dict[str, DataFrame]) -> DataFrame:
    """Per subscriber and month: money topped up, money spent, and the running difference."""
    amount, topup = F.coalesce("amount", F.lit(0)).cast("long"), F.col("feed") == "topup"
    months = activity(drops, ACTIVITY_FEEDS).groupBy("sub_id", "month").agg(
        F.sum(F.when(topup, amount).otherwise(0)).alias("topped_up"), F.sum(F.when(topup, 0).otherwise(amount)).alias("spent")
    )
    so_far = Window.partitionBy("sub_id").orderBy("month")  # a subscriber has no more rows than there are months
    return months.withColumn("balance", F.sum(F.col("topped_up") - F.col("spent")).over(so_far))


# ----------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw drop tables that state what each report returns; the tests
# compare the Spark reports with them.

COMBINED_MONTHLY_SPEND_SQL = f"""WITH {EVENTS_SQL},
u AS (SELECT * FROM all_ev WHERE feed IN ('call','data') AND sub_id IS NOT NULL),
p AS (SELECT sub_id,
  COALESCE(SUM(amount) FILTER (WHERE feed='call' AND month=DATE '2022-11-01'),0)::BIGINT AS call_2022_11,
  COALESCE(SUM(amount) FILTER (WHERE feed='call' AND month=DATE '2022-12-01'),0)::BIGINT AS call_2022_12,
  COALESCE(SUM(amount) FILTER (WHERE feed='call' AND month=DATE '2023-01-01'),0)::BIGINT AS call_2023_01,
  COALESCE(SUM(amount) FILTER (WHERE feed='data' AND month=DATE '2022-11-01'),0)::BIGINT AS data_2022_11,
  COALESCE(SUM(amount) FILTER (WHERE feed='data' AND month=DATE '2022-12-01'),0)::BIGINT AS data_2022_12,
  COALESCE(SUM(amount) FILTER (WHERE feed='data' AND month=DATE '2023-01-01'),0)::BIGINT AS data_2023_01
  FROM u GROUP BY sub_id HAVING COUNT(*) FILTER (WHERE feed='call') > 0 AND COUNT(*) FILTER (WHERE feed='data') > 0)
SELECT *, call_2022_11 + data_2022_11 AS total_2022_11, call_2022_12 + data_2022_12 AS total_2022_12,
  call_2023_01 + data_2023_01 AS total_2023_01 FROM p"""

MONTHLY_REVENUE_BY_FEED_SQL = f"""WITH {EVENTS_SQL}
SELECT feed, month, COUNT(*)::BIGINT AS rows, SUM(amount)::BIGINT AS amount,
  COUNT(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amounts
FROM all_ev WHERE feed <> 'cancel' AND event_date IS NOT NULL GROUP BY feed, month"""

ARPU_BY_MONTH_SQL = f"""WITH {EVENTS_SQL}, {MONTHLY_SPEND_SQL},
m AS (SELECT * FROM (VALUES (DATE '2022-11-01'), (DATE '2022-12-01'), (DATE '2023-01-01')) t(month)),
a AS (SELECT month, COUNT(*) AS active, SUM(spend) AS revenue FROM spend GROUP BY month)
SELECT m.month, COALESCE(active, 0)::BIGINT AS active, COALESCE(revenue, 0)::BIGINT AS revenue,
  CASE WHEN active > 0 THEN revenue::DOUBLE / active END AS arpu FROM m LEFT JOIN a USING (month)"""

MONTHLY_ACTIVE_SUBSCRIBERS_SQL = f"""WITH {EVENTS_SQL},
e AS (SELECT * FROM all_ev WHERE feed <> 'cancel' AND sub_id IS NOT NULL AND event_date IS NOT NULL)
SELECT feed, month, COUNT(DISTINCT sub_id)::BIGINT AS subscribers FROM e GROUP BY feed, month
UNION ALL SELECT 'any', month, COUNT(DISTINCT sub_id)::BIGINT FROM e GROUP BY month"""

TOP_SPENDERS_SQL = f"""WITH {EVENTS_SQL}, {MONTHLY_SPEND_SQL},
r AS (SELECT month, row_number() OVER (PARTITION BY month ORDER BY spend DESC, sub_id) AS rank, sub_id, spend FROM spend)
SELECT month, rank::INTEGER AS rank, sub_id, spend FROM r WHERE rank <= 100"""

SPEND_DECILES_SQL = f"""WITH {EVENTS_SQL}, {MONTHLY_SPEND_SQL},
n AS (SELECT month, COUNT(*) AS n FROM spend GROUP BY month),
c AS (SELECT s.month, s.spend, n.n, COUNT(*) OVER (PARTITION BY s.month ORDER BY s.spend RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM spend s JOIN n USING (month)),
d AS (SELECT * FROM range(1, 10) t(decile))
SELECT c.month, d.decile::INTEGER AS decile, MIN(c.spend)::BIGINT AS boundary, MIN(c.n)::BIGINT AS subscribers
FROM c, d WHERE 10 * c.cum >= d.decile * c.n GROUP BY c.month, d.decile"""

DATA_VOLUME_SUMMARY_SQL = f"""WITH {EVENTS_SQL},
v AS (SELECT date_trunc('month', event_date)::DATE AS month, sub_id, ({number('data')}) AS vol FROM data_ev WHERE event_date IS NOT NULL)
SELECT month, SUM(vol::DECIMAL(38,9))::DOUBLE AS volume_mb, COUNT(DISTINCT sub_id)::BIGINT AS users, COUNT(*)::BIGINT AS records,
  (COUNT(*) FILTER (WHERE vol = 0))::DOUBLE / COUNT(*) AS zero_share FROM v GROUP BY month"""

SPEND_TREND_CLASSES_SQL = f"""WITH {EVENTS_SQL}, {MONTHLY_SPEND_SQL},
w AS (SELECT sub_id,
  COALESCE(SUM(spend) FILTER (WHERE month = DATE '2022-11-01'), 0)::BIGINT AS spend_2022_11,
  COALESCE(SUM(spend) FILTER (WHERE month = DATE '2022-12-01'), 0)::BIGINT AS spend_2022_12,
  COALESCE(SUM(spend) FILTER (WHERE month = DATE '2023-01-01'), 0)::BIGINT AS spend_2023_01 FROM spend GROUP BY sub_id)
SELECT *, CASE WHEN spend_2022_12 > spend_2022_11 AND spend_2023_01 > spend_2022_12 THEN 'rising'
  WHEN spend_2022_12 < spend_2022_11 AND spend_2023_01 < spend_2022_12 THEN 'falling'
  WHEN spend_2022_11 = spend_2022_12 AND spend_2022_12 = spend_2023_01 THEN 'flat' ELSE 'mixed' END AS trend FROM w"""

TOPUP_CENTER_MIX_SQL = f"""WITH {EVENTS_SQL}
SELECT date_trunc('month', event_date)::DATE AS month, cen_code, COUNT(*)::BIGINT AS topups, SUM(amount)::BIGINT AS amount,
  COUNT(DISTINCT sub_id)::BIGINT AS subscribers FROM topup_ev WHERE event_date IS NOT NULL GROUP BY ALL"""

TOPUP_DENOMINATION_HISTOGRAM_SQL = f"""WITH {EVENTS_SQL}
SELECT date_trunc('month', event_date)::DATE AS month, amount, COUNT(*)::BIGINT AS topups,
  COUNT(DISTINCT sub_id)::BIGINT AS subscribers FROM topup_ev WHERE event_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""

PROVINCE_CALL_SUMMARY_SQL = f"""WITH {EVENTS_SQL}
SELECT province_id, date_trunc('month', event_date)::DATE AS month, COUNT(*)::BIGINT AS calls,
  COUNT(DISTINCT sub_id)::BIGINT AS callers, SUM(amount)::BIGINT AS credit,
  COUNT(*) FILTER (WHERE amount = 0)::BIGINT AS zero_credit FROM call_ev WHERE event_date IS NOT NULL GROUP BY ALL"""

DAILY_REVENUE_SERIES_SQL = f"""WITH {EVENTS_SQL},
e AS (SELECT feed, event_date AS day, amount FROM all_ev WHERE feed <> 'cancel' AND event_date IS NOT NULL),
span AS (SELECT feed, MIN(day) AS lo, MAX(day) AS hi FROM e GROUP BY feed),
cal AS (SELECT feed, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span),
d AS (SELECT feed, day, COUNT(*) AS rows, SUM(amount) AS amount FROM e GROUP BY feed, day),
f AS (SELECT cal.feed, cal.day, COALESCE(rows, 0)::BIGINT AS rows, COALESCE(amount, 0)::BIGINT AS amount FROM cal LEFT JOIN d USING (feed, day))
SELECT *, SUM(amount) OVER (PARTITION BY feed ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS amount_7d FROM f"""

REVENUE_CONCENTRATION_SQL = f"""WITH {EVENTS_SQL}, {MONTHLY_SPEND_SQL},
r AS (SELECT month, spend, row_number() OVER (PARTITION BY month ORDER BY spend DESC) AS rn,
      COUNT(*) OVER (PARTITION BY month) AS n, SUM(spend) OVER (PARTITION BY month) AS total FROM spend)
SELECT month, MIN(n)::BIGINT AS subscribers, MIN(total)::BIGINT AS total_spend,
  CASE WHEN MIN(total) <> 0 THEN (SUM(spend) FILTER (WHERE rn <= (n + 99) // 100))::DOUBLE / MIN(total) END AS share_top1,
  CASE WHEN MIN(total) <> 0 THEN (SUM(spend) FILTER (WHERE rn <= (n + 9) // 10))::DOUBLE / MIN(total) END AS share_top10
FROM r GROUP BY month"""

FEATURE_DRIFT_REPORT_SQL = f"""WITH {EVENTS_SQL},
s AS (SELECT feed, month, sub_id, COALESCE(SUM(amount), 0) AS amt FROM all_ev
      WHERE feed IN ('reg','topup','call','data') AND sub_id IS NOT NULL AND event_date IS NOT NULL
        AND month IN (DATE '2022-11-01', DATE '2022-12-01') GROUP BY ALL),
g AS (SELECT feed, COUNT(*) FILTER (WHERE month = DATE '2022-11-01') AS subs_nov,
  COUNT(*) FILTER (WHERE month = DATE '2022-12-01') AS subs_dec,
  AVG(amt) FILTER (WHERE month = DATE '2022-11-01') AS mean_nov, AVG(amt) FILTER (WHERE month = DATE '2022-12-01') AS mean_dec
  FROM s GROUP BY feed),
f AS (SELECT * FROM (VALUES ('reg'), ('topup'), ('call'), ('data')) t(feed))
SELECT f.feed, COALESCE(subs_nov, 0)::BIGINT AS subs_nov, COALESCE(subs_dec, 0)::BIGINT AS subs_dec,
  mean_nov::DOUBLE AS mean_nov, mean_dec::DOUBLE AS mean_dec,
  CASE WHEN mean_nov <> 0 THEN mean_dec / mean_nov - 1 END AS change FROM f LEFT JOIN g USING (feed)"""

TOPUP_SPEND_BALANCE_SQL = f"""WITH {EVENTS_SQL},
m AS (SELECT sub_id, month, COALESCE(SUM(amount) FILTER (WHERE feed = 'topup'), 0)::BIGINT AS topped_up,
  COALESCE(SUM(amount) FILTER (WHERE feed <> 'topup'), 0)::BIGINT AS spent
  FROM all_ev WHERE feed <> 'cancel' AND sub_id IS NOT NULL AND month IS NOT NULL GROUP BY sub_id, month)
SELECT sub_id, month, topped_up, spent, (SUM(topped_up - spent) OVER (PARTITION BY sub_id ORDER BY month))::BIGINT AS balance FROM m"""
