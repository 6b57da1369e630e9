"""Voice services by name, with names restored that lost characters to a wrong encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilytics.operators.quality import service_norm
from mobilytics.plans.feeds import FEEDS, events
from mobilytics.plans.sql_views import amount, drop_date

#: What stands for one lost character in a normalized name.
LOST = "?�"


def restored_names(norms: DataFrame) -> DataFrame:
    """``(norm, service)`` for each normalized name with lost characters that exactly one whole name fits.

    A whole name fits if it is as long and has the same characters wherever none is lost. Names are
    found by the longest part of the damaged one that is left, which must stand at the same place, so
    only names that share that much are compared.
    """
    norms = norms.select("norm").dropna().distinct().withColumn("size", F.length("norm"))
    damaged = norms.where(F.translate("norm", LOST, "") != F.col("norm"))
    longest = F.array_max(F.transform(F.split("norm", f"[{LOST}]"), lambda part: F.struct(F.length(part).alias("width"), part.alias("part"))))
    damaged = damaged.withColumn("longest", longest).select("norm", "size", "longest.*").withColumn("at", F.expr("locate(part, norm)"))

    whole = norms.join(damaged.select("norm"), "norm", "left_anti").withColumnRenamed("norm", "service")
    places = damaged.select("size", "at", "width").distinct()
    index = whole.join(places, "size").select("service", "size", "at", F.expr("substr(service, at, width)").alias("part"))
    pattern = F.translate(F.regexp_replace("norm", "([!%_])", "!$1"), LOST, "__")
    fits = damaged.withColumn("pattern", pattern).join(index, ["size", "at", "part"]).where("service LIKE pattern ESCAPE '!'")
    return fits.groupBy("norm").agg(F.min("service").alias("service"), F.count("*").alias("fits")).where("fits = 1").drop("fits")


def service_revenue(call_raw: DataFrame) -> DataFrame:
    """Calls, callers and credit per voice service and month."""
    names = call_raw.select("name").dropna().distinct().withColumn("norm", service_norm("name"))
    names = names.join(restored_names(names), "norm", "left").select("name", "norm", F.coalesce("service", "norm").alias("service"))
    calls = events(call_raw, FEEDS["call"], "name").where(F.col("month").isNotNull()).join(names, "name", "left")
    return calls.groupBy("service", "month").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("norm") != F.col("service")).alias("restored"),
        F.count_distinct("sub_id").alias("callers"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("credit"),
    )


SERVICE_REVENUE_SQL = f"""WITH n AS (SELECT DISTINCT name, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS norm FROM call_drops),
d AS (SELECT DISTINCT norm FROM n WHERE contains(norm, '?') OR contains(norm, '�')),
w AS (SELECT DISTINCT norm FROM n WHERE norm NOT IN (SELECT norm FROM d)),
f AS (SELECT d.norm, MIN(w.norm) AS service FROM d JOIN w ON length(w.norm) = length(d.norm)
  AND w.norm LIKE translate(regexp_replace(d.norm, '([!%_])', '!\\1', 'g'), '?�', '__') ESCAPE '!' GROUP BY d.norm HAVING COUNT(*) = 1),
c AS (SELECT COALESCE(f.service, n.norm) AS service, n.norm, date_trunc('month', {drop_date('issue_date')})::DATE AS month, sub_id, {amount('credit')} AS credit
  FROM call_drops x JOIN n ON n.name IS NOT DISTINCT FROM x.name LEFT JOIN f ON f.norm = n.norm)
SELECT service, month, COUNT(*) AS calls, COUNT(*) FILTER (WHERE norm <> service) AS restored, COUNT(DISTINCT sub_id) AS callers,
  COALESCE(SUM(credit), 0)::BIGINT AS credit FROM c WHERE month IS NOT NULL GROUP BY service, month"""
