"""How subscribers hold packages: for how long, which together, and at what price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobilytics.functions.parse import parse_amount
from mobilytics.plans.feeds import FEEDS, events
from mobilytics.plans.lineage import materialize
from mobilytics.plans.sql_views import EVENTS_SQL, amount

#: Codes of one subscriber that are paired with each other in one task.
BASKET_BLOCK = 256


def package_lifetimes(reg_raw: DataFrame, cancel_raw: DataFrame) -> DataFrame:
    """Per package code: holdings, how many were cancelled and after how many days.

    A cancellation ends the latest holding of the same subscriber and code that began on or before
    its day. Registrations and cancellations are sorted together once, by subscriber, code and day,
    and each cancellation takes over the day of the last registration before it; nothing is joined.
    """
    days = [
        events(raw, FEEDS[name], "code").select("sub_id", "code", F.col("event_date").alias("day"), F.lit(name == "cancel").alias("cancels"))
        for name, raw in (("reg", reg_raw), ("cancel", cancel_raw))
    ]
    known = days[0].unionByName(days[1]).dropna().distinct()
    order = Window.partitionBy("sub_id", "code").orderBy("day", "cancels").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = known.withColumn("start", F.last(F.when(~F.col("cancels"), F.col("day")), ignorenulls=True).over(order))
    holdings = begun.groupBy("sub_id", "code", "start").agg(
        F.min(F.when(F.col("cancels"), F.col("day"))).alias("end"), F.count_if("cancels").alias("cancellations")
    )
    held = F.col("start").isNotNull()
    lasted = F.datediff("end", "start")  # null for holdings that go on, and for cancellations without one
    return holdings.groupBy("code").agg(
        F.count_if(held).alias("holdings"),
        F.count(lasted).alias("ended"),
        F.coalesce(F.sum(F.when(~held, F.col("cancellations"))), F.lit(0)).alias("unmatched"),
        F.avg(lasted).alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY datediff(end, start))").cast("int").alias("median_days"),
    )


def package_cross_sell(reg_raw: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of package codes held by the same subscribers, and how much more often than by chance.

    A subscriber with very many codes has them dealt over blocks, and every two blocks meet in a task
    of their own.
    """
    held = materialize(reg_raw.select(F.col("sub_id_hashed").alias("sub_id"), "code").dropna().distinct())
    sizes = held.groupBy("sub_id").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
    dealt = held.join(sizes, "sub_id").withColumn("block", F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("sub_id", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "block", "code")
    a, b = (dealt.select("sub_id", "low", "high", F.col("block").alias(f"block_{x}"), F.col("code").alias(f"package_{x}")) for x in "ab")
    # Codes of one block meet with every partner of it, and count where the block is its own.
    once = (F.col("package_a") < F.col("package_b")) & ((F.col("block_a") == F.col("block_b")) == (F.col("low") == F.col("high")))
    pairs = a.join(b, ["sub_id", "low", "high"]).where(once).groupBy("package_a", "package_b").agg(F.count("*").alias("holders_both"))

    holders = held.groupBy("code").agg(F.count("*").alias("holders"))
    for x in "ab":
        pairs = pairs.join(holders.select(F.col("code").alias(f"package_{x}"), F.col("holders").alias(f"holders_{x}")), f"package_{x}")
    subscribers = held.agg(F.count_distinct("sub_id")).first()[0]
    lift = F.col("holders_both").cast("double") * subscribers / (F.col("holders_a").cast("double") * F.col("holders_b"))
    return pairs.select("package_a", "package_b", "holders_both", "holders_a", "holders_b", lift.alias("lift"))


def package_price_check(reg_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per package code and list price: what registrations were charged, compared with that price."""
    charges = reg_raw.groupBy(F.col("code").alias("package_code"), parse_amount("charge_price").alias("charge")).agg(F.count("*").alias("rows"))
    prices = catalog.select("package_code", F.col("list_price").cast("long").alias("list_price")).distinct()
    charge, price = F.col("charge"), F.col("list_price")
    paid = charge != 0

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return charges.join(prices, "package_code").groupBy("package_code", "list_price").agg(
        F.sum("rows").alias("registrations"),
        rows(charge == 0).alias("free"),
        rows(paid & (charge < price)).alias("below"),
        rows(paid & (charge == price)).alias("at_list"),
        rows(paid & (charge > price)).alias("above"),
        rows(charge.isNull()).alias("unread"),
        F.sum((charge - price) * F.col("rows")).alias("gap"),
    )


# ----------------------------------------------------------------------------- DuckDB statements

PACKAGE_LIFETIMES_SQL = f"""WITH {EVENTS_SQL},
h AS (SELECT DISTINCT sub_id, code, event_date AS d FROM reg_ev WHERE sub_id IS NOT NULL AND code IS NOT NULL AND event_date IS NOT NULL),
x AS (SELECT DISTINCT sub_id, code, event_date AS d FROM cancel_ev WHERE sub_id IS NOT NULL AND code IS NOT NULL AND event_date IS NOT NULL),
m AS (SELECT x.sub_id, x.code, x.d, MAX(h.d) AS start FROM x LEFT JOIN h ON h.sub_id = x.sub_id AND h.code = x.code AND h.d <= x.d GROUP BY ALL),
e AS (SELECT code, start, MIN(d) - start AS days FROM m WHERE start IS NOT NULL GROUP BY sub_id, code, start)
SELECT code, (SELECT COUNT(*) FROM h WHERE h.code = c.code) AS holdings, (SELECT COUNT(*) FROM e WHERE e.code = c.code) AS ended,
  (SELECT COUNT(*) FROM m WHERE m.code = c.code AND start IS NULL) AS unmatched,
  (SELECT AVG(days) FROM e WHERE e.code = c.code) AS mean_days, (SELECT quantile_disc(days, 0.5) FROM e WHERE e.code = c.code)::INTEGER AS median_days
FROM (SELECT code FROM h UNION SELECT code FROM x) c"""

PACKAGE_CROSS_SELL_SQL = """WITH h AS (SELECT DISTINCT sub_id_hashed AS s, code FROM reg_drops WHERE sub_id_hashed IS NOT NULL AND code IS NOT NULL),
k AS (SELECT code, COUNT(*) AS holders FROM h GROUP BY code),
p AS (SELECT a.code AS package_a, b.code AS package_b, COUNT(*) AS holders_both FROM h a JOIN h b ON a.s = b.s AND a.code < b.code GROUP BY ALL)
SELECT package_a, package_b, holders_both, a.holders AS holders_a, b.holders AS holders_b,
  holders_both::DOUBLE * (SELECT COUNT(DISTINCT s) FROM h) / (a.holders::DOUBLE * b.holders) AS lift
FROM p JOIN k a ON a.code = package_a JOIN k b ON b.code = package_b"""

PACKAGE_PRICE_CHECK_SQL = f"""WITH r AS (SELECT code, {amount('charge_price')} AS charge FROM reg_drops),
p AS (SELECT DISTINCT package_code, list_price FROM package_catalog)
SELECT package_code, list_price, COUNT(*) AS registrations, COUNT(*) FILTER (WHERE charge = 0) AS free,
  COUNT(*) FILTER (WHERE charge <> 0 AND charge < list_price) AS below, COUNT(*) FILTER (WHERE charge <> 0 AND charge = list_price) AS at_list,
  COUNT(*) FILTER (WHERE charge <> 0 AND charge > list_price) AS above, COUNT(*) FILTER (WHERE charge IS NULL) AS unread,
  SUM(charge - list_price)::BIGINT AS gap
FROM r JOIN p ON r.code = p.package_code GROUP BY package_code, list_price"""
