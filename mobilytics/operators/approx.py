"""Approximate summaries that stay cheap over long histories.

* distinct subscribers: HyperLogLog sketches per feed and month, merged for ``any``;
  sketches are mergeable, so months can be stored and combined later;
* spend quantiles: ``approx_percentile`` with a rank error far below 1% of the count;
* hot keys: a frequent-items sketch per feed, built in one pass and merged.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilytics.operators.quality import _union
from mobilytics.operators.revenue import REPORT_MONTHS, monthly_spend
from mobilytics.plans.feeds import ACTIVITY_FEEDS, FEEDS, activity, subscriber
from mobilytics.plans.lineage import materialize

HLL_LG_K = 14  # about 0.8% relative standard error per sketch


def approx_distinct_subscribers(drops: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct subscribers per feed and month, plus ``any`` across feeds."""
    ev = activity(drops, ACTIVITY_FEEDS)
    # One sketch per feed and month, stored once and read by both outputs.
    sketches = materialize(
        ev.groupBy("feed", "month").agg(F.hll_sketch_agg("sub_id", HLL_LG_K).alias("sketch"))
    )
    per_feed = sketches.select(
        "feed", "month", F.hll_sketch_estimate("sketch").cast("double").alias("estimate")
    )
    any_feed = sketches.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("estimate")
    )
    return per_feed.unionByName(any_feed.select(F.lit("any").alias("feed"), "month", "estimate"))


def approx_spend_quantiles(
    drops: dict[str, DataFrame], ps=(0.5, 0.9, 0.99), accuracy: int = 10000, months=REPORT_MONTHS
) -> DataFrame:
    """Approximate percentiles of monthly spend per subscriber, with the exact count."""
    spend = monthly_spend(drops, months)
    agg = spend.groupBy("month").agg(
        F.approx_percentile("spend", list(ps), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("subscribers"),
    )
    return agg.select(
        "month",
        F.posexplode("_q").alias("_i", "value"),
        "subscribers",
    ).select(
        "month",
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"),
        F.col("value").cast("bigint"),
        F.col("subscribers").cast("bigint"),
    )


def approx_hot_keys(drops: dict[str, DataFrame], share: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Subscribers with at least ``share`` of a feed's rows, from a frequent-items sketch.

    The sketch tracks ``tracked`` keys per feed; its estimates are off by at most 4 rows in every
    ``tracked``, and the threshold is lowered by that much, so every subscriber at ``share`` is
    returned. ``share`` has to be well above that error.
    """
    error = 4 / tracked
    if share <= 2 * error:
        raise ValueError(f"a share of {share} needs more than {math.ceil(8 / share)} tracked keys")
    most = math.ceil(1 / (share - 2 * error))  # more keys than this cannot reach the threshold
    frames = []
    for name, f in FEEDS.items():
        raw = drops[name]
        frames.append(raw.select(F.lit(f.table).alias("feed"), subscriber(raw, f).alias("sub_id")))
    found = (
        _union(frames)
        .where(F.col("sub_id").isNotNull())
        .groupBy("feed")
        .agg(F.expr(f"approx_top_k(sub_id, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    )
    keys = found.select("feed", "n", F.inline("top").alias("sub_id", "rows_estimate"))
    return keys.where(F.col("rows_estimate") >= (share - error) * F.col("n")).drop("n")
