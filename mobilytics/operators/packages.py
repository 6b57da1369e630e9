"""Package analytics: the catalog lookup, validity of each registration, renewals,
expiries, popularity, cancellations and sales channels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilytics.functions.parse import parse_flag
from mobilytics.plans.feeds import FEEDS, events
from mobilytics.plans.sql_views import EVENTS_SQL

# Sales channels whose registrations the features leave out (exact match).
EXCLUDED_CHANNELS = ("TEST", "BILLING", "BILLING_SMS")


def distinct_packages(catalog: DataFrame) -> DataFrame:
    """The catalog with whole-row repeats removed (nulls equal to nulls)."""
    return catalog.distinct()


def package_conflicts(catalog: DataFrame) -> DataFrame:
    """Codes listed with differing terms: distinct versions, validity values and copies."""
    copies = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy("package_code")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("validity_days")).alias("validity_values"),
            F.sum("_copies").alias("copies"),
        )
        .where(F.col("versions") > 1)
        .select(
            "package_code",
            F.col("versions").cast("bigint"),
            F.col("validity_values").cast("array<int>"),
            F.col("copies").cast("bigint"),
        )
    )


def package_validity(
    reg_raw: DataFrame, catalog: DataFrame, as_of: dt.date | None = dt.date(2023, 1, 1)
) -> DataFrame:
    """Each registration joined to its catalog terms, with expiry and an active flag.

    ``expiry = reg_date + validity_days``; ``active`` is 1 when the expiry is strictly after
    ``as_of``.  With ``as_of`` given only registrations dated before it are kept; with
    ``None`` every dated registration is.
    """
    reg = events(reg_raw, FEEDS["reg"], "code", "reg_code").where(
        F.col("sub_id").isNotNull() & F.col("event_date").isNotNull()
    )
    if as_of is not None:
        reg = reg.where(F.col("event_date") < F.lit(as_of))
    dim = distinct_packages(catalog)
    joined = reg.join(dim, reg["code"] == dim["package_code"], "inner")
    expiry = F.date_add(F.col("event_date"), F.col("validity_days"))
    ref = F.lit(as_of or dt.date(2023, 1, 1))
    return joined.select(
        "sub_id",
        "package_code",
        F.col("event_date").alias("reg_date"),
        "validity_days",
        expiry.alias("expiry"),
        F.when(expiry > ref, 1).otherwise(0).cast("int").alias("active"),
        F.col("month").alias("reg_month"),
        F.trunc(expiry, "month").alias("expiry_month"),
        "amount",
        F.col("reg_code").alias("channel"),
        "billing_cycle",
        "package_type",
    )


def package_renewals(reg_raw: DataFrame, catalog: DataFrame, grace_days: int = 3) -> DataFrame:
    """Registrations that renew a package held earlier and still valid ``grace_days`` before.

    Rows are first reduced to one per subscriber, package and day (rows, latest expiry), so
    the ordered window per subscriber and package holds at most one row per calendar day.
    """
    pv = package_validity(reg_raw, catalog, as_of=None)
    daily = pv.groupBy("sub_id", "package_code", "reg_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("expiry").alias("day_expiry")
    )
    earlier = (
        Window.partitionBy("sub_id", "package_code")
        .orderBy(F.unix_date("reg_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = daily.withColumn("_prior_expiry", F.max("day_expiry").over(earlier)).withColumn(
        "_renewal", F.col("_prior_expiry") >= F.date_sub("reg_date", grace_days)
    )
    out = flagged.groupBy("package_code").agg(
        F.sum("rows").cast("bigint").alias("registrations"),
        F.sum(F.when(F.col("_renewal"), F.col("rows")).otherwise(0)).cast("bigint").alias(
            "renewals"
        ),
    )
    return out.withColumn("rate", F.col("renewals") / F.col("registrations"))


def active_package_snapshot(pv: DataFrame) -> DataFrame:
    """Per subscriber: active packages, registrations, latest expiry and monthly-cycle rows."""
    active = pv.where(F.col("active") == 1)
    per_package = active.groupBy("sub_id", "package_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("expiry").alias("expiry"),
        F.count_if(F.upper(F.trim("billing_cycle")) == "THANG").alias("monthly"),
    )
    return per_package.groupBy("sub_id").agg(
        F.count("package_code").alias("packages"),
        F.sum("n").alias("registrations"),
        F.max("expiry").alias("latest_expiry"),
        F.sum("monthly").cast("bigint").alias("monthly_cycle"),
    )


def package_expiry_calendar(
    pv: DataFrame, first: dt.date = dt.date(2023, 1, 2), last: dt.date = dt.date(2023, 1, 31)
) -> DataFrame:
    """Active packages expiring on each day from ``first`` to ``last``."""
    window = pv.where(
        (F.col("active") == 1) & F.col("expiry").between(F.lit(first), F.lit(last))
    )
    per_sub = window.groupBy("expiry", "sub_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    return per_sub.groupBy("expiry").agg(
        F.sum("n").alias("packages"),
        F.count("sub_id").alias("subscribers"),
        F.sum("amount").cast("bigint").alias("amount"),
    )


def revenue_by_package_type(pv: DataFrame) -> DataFrame:
    """Registrations, charges and active packages by type, billing cycle and month."""
    return pv.groupBy("package_type", "billing_cycle", "reg_month").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.count_if(F.col("active") == 1).cast("bigint").alias("active"),
    )


def package_popularity(reg_raw: DataFrame) -> DataFrame:
    """Registrations, subscribers, charges and free registrations per code and month."""
    reg = events(reg_raw, FEEDS["reg"], "code").where(F.col("event_date").isNotNull())
    per_sub = reg.groupBy("code", "month", "sub_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("amount") == 0).alias("free"),
    )
    return per_sub.groupBy("code", "month").agg(
        F.sum("n").alias("registrations"),
        F.count("sub_id").alias("subscribers"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.sum("free").cast("bigint").alias("free"),
    )


def unknown_package_report(reg_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Registration codes missing from the catalog, with the catalog code they resemble."""
    reg = events(reg_raw, FEEDS["reg"], "code")
    per_sub = reg.groupBy("code", "sub_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    per_code = per_sub.groupBy("code").agg(
        F.sum("n").alias("rows"),
        F.count("sub_id").alias("subscribers"),
        F.sum("amount").cast("bigint").alias("amount"),
    )
    codes = catalog.select("package_code").distinct()
    near = codes.groupBy(F.upper(F.trim("package_code")).alias("_norm")).agg(
        F.min("package_code").alias("close_match")
    )
    unknown = per_code.join(codes, per_code["code"] == codes["package_code"], "left_anti")
    out = unknown.join(near, F.upper(F.trim(unknown["code"])) == near["_norm"], "left")
    return out.select("code", "rows", "subscribers", "close_match", "amount")


def cancellation_summary(cancel_raw: DataFrame) -> DataFrame:
    """Cancellations and subscribers per code, month and automatic flag."""
    ev = events(cancel_raw, FEEDS["cancel"], "code", "is_auto").where(
        F.col("event_date").isNotNull()
    )
    per_sub = ev.groupBy("code", "month", parse_flag("is_auto").alias("auto"), "sub_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_sub.groupBy("code", "month", "auto").agg(
        F.sum("n").alias("cancellations"), F.count("sub_id").alias("subscribers")
    )


def net_package_change(reg_raw: DataFrame, cancel_raw: DataFrame) -> DataFrame:
    """Registrations minus cancellations per package code and month."""
    reg = events(reg_raw, FEEDS["reg"], "code").select("code", "month", F.lit(1).alias("_r"))
    can = events(cancel_raw, FEEDS["cancel"], "code").select(
        "code", "month", F.lit(0).alias("_r")
    )
    both = reg.unionByName(can).where(F.col("code").isNotNull() & F.col("month").isNotNull())
    out = both.groupBy("code", "month").agg(
        F.count_if(F.col("_r") == 1).cast("bigint").alias("registrations"),
        F.count_if(F.col("_r") == 0).cast("bigint").alias("cancellations"),
    )
    return out.withColumn("net", F.col("registrations") - F.col("cancellations"))


def channel_mix(reg_raw: DataFrame) -> DataFrame:
    """Share of each month's registrations per sales channel, flagging excluded channels."""
    reg = events(reg_raw, FEEDS["reg"], "reg_code").where(F.col("event_date").isNotNull())
    per = reg.groupBy("month", "reg_code").agg(F.count(F.lit(1)).alias("registrations"))
    # One row per event month; parsed years are 2000-2099, so at most 1200 rows.
    totals = per.groupBy("month").agg(F.sum("registrations").alias("_total"))
    out = per.join(F.broadcast(totals), "month")
    excluded = F.when(F.col("reg_code").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("reg_code").isin(*EXCLUDED_CHANNELS)
    )
    return out.select(
        "month",
        "reg_code",
        F.col("registrations").cast("bigint"),
        (F.col("registrations") / F.col("_total")).cast("double").alias("share"),
        excluded.alias("excluded"),
    )


__all__ = [
    "EXCLUDED_CHANNELS",
    "distinct_packages",
    "package_conflicts",
    "package_validity",
    "package_renewals",
    "active_package_snapshot",
    "package_expiry_calendar",
    "revenue_by_package_type",
    "package_popularity",
    "unknown_package_report",
    "cancellation_summary",
    "net_package_change",
    "channel_mix",
]


# ----------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables stating what each report returns (used by tests).

PACKAGE_VALIDITY_SQL = f"""WITH {EVENTS_SQL},
cat AS (SELECT DISTINCT * FROM package_catalog),
j AS (SELECT r.sub_id, c.package_code, r.event_date AS reg_date, c.validity_days,
  (r.event_date + c.validity_days)::DATE AS expiry, r.amount, r.reg_code AS channel, c.billing_cycle, c.package_type
  FROM reg_ev r JOIN cat c ON r.code = c.package_code
  WHERE r.sub_id IS NOT NULL AND r.event_date IS NOT NULL AND r.event_date < DATE '2023-01-01')
SELECT sub_id, package_code, reg_date, validity_days, expiry,
  (CASE WHEN expiry > DATE '2023-01-01' THEN 1 ELSE 0 END)::INTEGER AS active,
  date_trunc('month', reg_date)::DATE AS reg_month, date_trunc('month', expiry)::DATE AS expiry_month,
  amount, channel, billing_cycle, package_type FROM j"""

DISTINCT_PACKAGES_SQL = "SELECT DISTINCT * FROM package_catalog"

PACKAGE_POPULARITY_SQL = f"""WITH {EVENTS_SQL}
SELECT code, date_trunc('month', event_date)::DATE AS month, COUNT(*)::BIGINT AS registrations,
  COUNT(DISTINCT sub_id)::BIGINT AS subscribers, SUM(amount)::BIGINT AS amount,
  COUNT(*) FILTER (WHERE amount = 0)::BIGINT AS free FROM reg_ev WHERE event_date IS NOT NULL GROUP BY ALL"""

CANCELLATION_SUMMARY_SQL = f"""WITH {EVENTS_SQL}
SELECT code, date_trunc('month', event_date)::DATE AS month,
  CASE WHEN upper(trim(is_auto)) IN ('Y','1') THEN TRUE WHEN upper(trim(is_auto)) IN ('N','0') THEN FALSE END AS auto,
  COUNT(*)::BIGINT AS cancellations, COUNT(DISTINCT sub_id)::BIGINT AS subscribers
FROM cancel_ev WHERE event_date IS NOT NULL GROUP BY ALL"""

NET_PACKAGE_CHANGE_SQL = f"""WITH {EVENTS_SQL},
u AS (SELECT code, date_trunc('month', event_date)::DATE AS month, 1 AS r FROM reg_ev WHERE event_date IS NOT NULL AND code IS NOT NULL
      UNION ALL SELECT code, date_trunc('month', event_date)::DATE, 0 FROM cancel_ev WHERE event_date IS NOT NULL AND code IS NOT NULL),
g AS (SELECT code, month, COUNT(*) FILTER (WHERE r = 1)::BIGINT AS registrations,
      COUNT(*) FILTER (WHERE r = 0)::BIGINT AS cancellations FROM u GROUP BY code, month)
SELECT *, registrations - cancellations AS net FROM g"""

CHANNEL_MIX_SQL = f"""WITH {EVENTS_SQL},
g AS (SELECT date_trunc('month', event_date)::DATE AS month, reg_code, COUNT(*) AS registrations FROM reg_ev
      WHERE event_date IS NOT NULL GROUP BY ALL)
SELECT month, reg_code, registrations::BIGINT AS registrations,
  registrations::DOUBLE / SUM(registrations) OVER (PARTITION BY month) AS share,
  CASE WHEN reg_code IS NULL THEN NULL ELSE reg_code IN ('TEST', 'BILLING', 'BILLING_SMS') END AS excluded FROM g"""

ACTIVE_PACKAGE_SNAPSHOT_SQL = f"""WITH pv AS ({PACKAGE_VALIDITY_SQL})
SELECT sub_id, COUNT(DISTINCT package_code)::BIGINT AS packages, COUNT(*)::BIGINT AS registrations,
  MAX(expiry) AS latest_expiry, COUNT(*) FILTER (WHERE upper(trim(billing_cycle)) = 'THANG')::BIGINT AS monthly_cycle
FROM pv WHERE active = 1 GROUP BY sub_id"""

PACKAGE_EXPIRY_CALENDAR_SQL = f"""WITH pv AS ({PACKAGE_VALIDITY_SQL})
SELECT expiry, COUNT(*)::BIGINT AS packages, COUNT(DISTINCT sub_id)::BIGINT AS subscribers, SUM(amount)::BIGINT AS amount
FROM pv WHERE active = 1 AND expiry BETWEEN DATE '2023-01-02' AND DATE '2023-01-31' GROUP BY expiry"""

REVENUE_BY_PACKAGE_TYPE_SQL = f"""WITH pv AS ({PACKAGE_VALIDITY_SQL})
SELECT package_type, billing_cycle, reg_month, COUNT(*)::BIGINT AS registrations, SUM(amount)::BIGINT AS amount,
  COUNT(*) FILTER (WHERE active = 1)::BIGINT AS active FROM pv GROUP BY ALL"""

UNKNOWN_PACKAGE_REPORT_SQL = f"""WITH {EVENTS_SQL},
g AS (SELECT code, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT sub_id)::BIGINT AS subscribers, SUM(amount)::BIGINT AS amount
      FROM reg_ev GROUP BY code),
near AS (SELECT upper(trim(package_code)) AS norm, MIN(package_code) AS close_match FROM package_catalog GROUP BY 1)
SELECT g.code, g.rows, g.subscribers, near.close_match, g.amount FROM g LEFT JOIN near ON upper(trim(g.code)) = near.norm
WHERE g.code IS NULL OR g.code NOT IN (SELECT package_code FROM package_catalog)"""

PACKAGE_CONFLICTS_SQL = """WITH c AS (SELECT *, COUNT(*) AS copies FROM package_catalog GROUP BY ALL)
SELECT package_code, COUNT(*)::BIGINT AS versions,
  list_sort(list(DISTINCT validity_days) FILTER (WHERE validity_days IS NOT NULL))::INTEGER[] AS validity_values,
  SUM(copies)::BIGINT AS copies FROM c GROUP BY package_code HAVING COUNT(*) > 1"""

PACKAGE_RENEWALS_SQL = f"""WITH pv AS ({PACKAGE_VALIDITY_SQL.replace("AND r.event_date < DATE '2023-01-01'", "")}),
f AS (SELECT p.package_code, EXISTS (SELECT 1 FROM pv q WHERE q.sub_id = p.sub_id AND q.package_code = p.package_code
      AND q.reg_date < p.reg_date AND q.expiry >= p.reg_date - 3) AS renewal FROM pv p)
SELECT package_code, COUNT(*)::BIGINT AS registrations, COUNT(*) FILTER (WHERE renewal)::BIGINT AS renewals,
  (COUNT(*) FILTER (WHERE renewal))::DOUBLE / COUNT(*) AS rate FROM f GROUP BY package_code"""
