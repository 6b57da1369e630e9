"""Models on the subscriber profile, trained and scored with Spark ML (distributed).

* segmentation: k-means on standardized, log-scaled profile features, run until the
  centres move less than the tolerance;
* churn: logistic regression predicting a package cancellation in the month after the
  as-of date, evaluated on subscribers held out by a hash of their id;
* spend forecast: linear regressions predicting next-month call and data spend from the two
  previous months, evaluated on held-out subscribers.

Feature columns are the profile's numeric columns, nulls as 0 (a missing family means no
activity), each passed through ``sign(x) * log10(1 + |x|)`` so the heavy-tailed amounts do
not dominate distances and gradients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilytics.plans.feeds import FEEDS, activity, events
from mobilytics.plans.lineage import materialize


def _signed_log(c: Column) -> Column:
    return F.signum(c) * F.log10(F.abs(c) + F.lit(1.0))


def model_frame(profile: DataFrame, columns: list[str]) -> DataFrame:
    """``sub_id`` plus each feature column null-filled and log-scaled."""
    return profile.select(
        "sub_id", *[_signed_log(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in columns]
    )


def held_out(sub_id: Column, share: float = 0.2, seed: int = 11) -> Column:
    """True for the subscribers (chosen by hash of id and seed) kept out of training."""
    return F.pmod(F.xxhash64(sub_id, F.lit(seed)), F.lit(1000)) < F.lit(int(share * 1000))


def segment_subscribers(
    profile: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 100, tol: float = 1e-4
) -> DataFrame:
    """Usage segment per subscriber and its distance to the segment centre."""
    columns = [c for c in profile.columns if c != "sub_id"]
    frame = model_frame(profile, columns)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features"),
        ]
    )
    model = pipeline.fit(frame)
    scored = model.transform(frame)
    centres = model.stages[-1].clusterCenters()
    spark = profile.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "prediction int, centre array<double>"
    )
    with_centre = scored.join(F.broadcast(centre_df), "prediction")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return with_centre.select(
        "sub_id", F.col("prediction").cast("int").alias("segment"), distance.alias("distance")
    )


def churn_labels(cancel_raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Subscribers with a cancellation dated from ``start`` to ``end`` (inclusive)."""
    ev = events(cancel_raw, FEEDS["cancel"]).where(
        F.col("sub_id").isNotNull() & F.col("event_date").between(F.lit(start), F.lit(end))
    )
    return ev.select("sub_id").distinct().withColumn("label", F.lit(1.0))


def churn_model(
    profile: DataFrame,
    cancel_raw: DataFrame,
    start: dt.date = dt.date(2023, 1, 1),
    end: dt.date = dt.date(2023, 1, 31),
) -> tuple[DataFrame, float]:
    """Churn probability per subscriber, and the held-out area under the ROC curve."""
    columns = [c for c in profile.columns if c != "sub_id"]
    frame = model_frame(profile, columns).join(churn_labels(cancel_raw, start, end), "sub_id", "left")
    frame = frame.fillna(0.0, subset=["label"]).withColumn("held_out", held_out(F.col("sub_id")))
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    # Strong L2 shrinkage: a few hundred correlated features against a small positive class.
    lr = LogisticRegression(maxIter=100, regParam=0.3, elasticNetParam=0.0, standardization=True)
    model = Pipeline(stages=[assembler, lr]).fit(frame.where(~F.col("held_out")))
    scored = model.transform(frame)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        scored.where(F.col("held_out"))
    )
    out = scored.select(
        "sub_id",
        F.col("label").cast("int").alias("churned"),
        vector_to_array("probability")[1].alias("churn_probability"),
        "held_out",
    )
    return out, auc


def spend_history(drops: dict[str, DataFrame], months: tuple[dt.date, ...]) -> DataFrame:
    """Per subscriber: call and data spend and row counts for each of ``months``."""
    ev = activity(drops, ("call", "data")).where(F.col("month").isin(*months))
    aggs = []
    for feed in ("call", "data"):
        for m in months:
            cond = (F.col("feed") == feed) & (F.col("month") == F.lit(m))
            aggs.append(
                F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast("double").alias(f"{feed}_{m:%Y_%m}")
            )
            aggs.append(F.count_if(cond).cast("double").alias(f"{feed}_rows_{m:%Y_%m}"))
    return ev.groupBy("sub_id").agg(*aggs)


def spend_forecast(
    drops: dict[str, DataFrame],
    history: tuple[dt.date, dt.date] = (dt.date(2022, 11, 1), dt.date(2022, 12, 1)),
    target: dt.date = dt.date(2023, 1, 1),
) -> tuple[DataFrame, dict[str, float]]:
    """Predicted next-month call and data spend per subscriber, with held-out RMSE.

    Models are fit on log-scaled values and predictions transformed back to money. The spend is stored
    once, as training and scoring read it many times.
    """
    months = (*history, target)
    spend = materialize(spend_history(drops, months).withColumn("held_out", held_out(F.col("sub_id"))))
    values = [c for c in spend.columns if c not in ("sub_id", "held_out")]
    inputs = [c for c in values if not c.endswith(f"{target:%Y_%m}")]
    logged = spend.select("sub_id", "held_out", *[_signed_log(F.col(c)).alias(c) for c in values])
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    feats = assembler.transform(logged)
    targets = (f"call_{target:%Y_%m}", f"data_{target:%Y_%m}")
    out = spend.select("sub_id", "held_out", *[F.col(c).cast("bigint") for c in targets])
    rmse = {}
    for feed in ("call", "data"):
        label = f"{feed}_{target:%Y_%m}"
        lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="pred", regParam=0.01)
        model = lr.fit(feats.where(~F.col("held_out")))
        scored = model.transform(feats)
        rmse[feed] = RegressionEvaluator(labelCol=label, predictionCol="pred").evaluate(
            scored.where(F.col("held_out"))
        )
        back = F.greatest(F.lit(0.0), F.pow(F.lit(10.0), F.col("pred")) - 1)
        out = out.join(scored.select("sub_id", back.cast("bigint").alias(f"predicted_{label}")), "sub_id")
    return out, rmse
