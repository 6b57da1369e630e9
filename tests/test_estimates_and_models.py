"""Queries without one exact answer, checked against exact counterparts, size bounds and
held-out accuracy."""

import math

import pytest
from pyspark.sql import functions as F

from mobilytics import jobs
from mobilytics.operators import models
from mobilytics.plans.lineage import materialize


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_estimates_within_bounds(spark, folder):
    exact = {(r.feed, r.month): r.subscribers for r in jobs.monthly_active_subscribers(spark, folder).collect()}
    est = {(r.feed, r.month): r.estimate for r in jobs.approx_distinct_subscribers(spark, folder).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(est[key] - n) <= bound, key


def test_spend_quantiles_rank_within_one_percent(spark, folder):
    from mobilytics.operators.revenue import monthly_spend

    per_month = {}
    for r in monthly_spend(jobs.drops(spark, folder)).collect():
        per_month.setdefault(r.month, []).append(r.spend)
    for r in jobs.approx_spend_quantiles(spark, folder).collect():
        values = sorted(per_month[r.month])
        n = len(values)
        assert r.subscribers == n and r.value in values
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_reproducible_and_sized(spark, folder):
    sample = jobs.subscriber_sample(spark, folder)
    second_ids = {r.sub_id for r in jobs.subscriber_sample(spark, folder).select("sub_id").distinct().collect()}
    first = sorted(map(tuple, sample.collect()), key=repr)  # read after a second run has written
    ids = {row[0] for row in first}
    assert ids == second_ids
    profile = jobs.subscriber_enrichment(spark, folder)
    n = profile.select("sub_id").distinct().count()
    assert abs(len(ids) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    chosen = profile.where(F.col("sub_id").isin(list(ids)))
    assert first == sorted(map(tuple, chosen.collect()), key=repr)


def test_publish_table_record(spark, folder):
    rec = jobs.publish_table(spark, folder).first()
    again = jobs.publish_table(spark, folder).first()
    assert rec.id != again.id
    assert rec.path.endswith("/SUBS/silver/combined_spend") and (rec.project, rec.layer) == ("SUBS", "silver")
    assert [f.name for f in rec.fields][:2] == ["sub_id", "call_2022_11"]


def test_churn_model_beats_chance_on_held_out(spark, folder):
    profile = materialize(jobs._profile(spark, folder))
    scored, auc = models.churn_model(profile, jobs.read_feed(spark, folder, "cancel"))
    assert scored.count() == profile.count()
    assert auc > 0.5


def test_forecast_beats_zero_on_held_out(spark, folder):
    predictions, rmse = models.spend_forecast(jobs.drops(spark, folder))
    assert "FileScan" not in predictions._jdf.queryExecution().executedPlan().toString()  # the feeds are read once
    held = predictions.where("held_out").toPandas()
    for feed in ("call", "data"):
        actual = held[f"{feed}_2023_01"].astype(float)
        naive = math.sqrt(((actual.apply(lambda v: math.log10(v + 1) if v > -1 else 0)) ** 2).mean())
        assert rmse[feed] < naive


def test_segments_cover_every_subscriber(spark, folder):
    profile = materialize(jobs._profile(spark, folder))
    seg = models.segment_subscribers(profile)
    assert seg.count() == profile.count()
    assert seg.select("segment").distinct().count() > 1
