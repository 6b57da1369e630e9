"""How well each profile feature alone tells two groups of subscribers apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilytics.operators.features import ACTIVITY_AGES, DEFAULT_ACTIVITY_AGE, SUBSCRIBER_ENRICHMENT_SQL, feature_at, profile_columns
from mobilytics.plans.lineage import materialize
from mobilytics.plans.ranking import running_totals
from mobilytics.plans.sql_views import drop_date


def filled_vectors(profile: DataFrame) -> DataFrame:
    """``(sub_id, values)``: all profile features in one array, null cells as 0 or the default activity age."""
    missing = {name: DEFAULT_ACTIVITY_AGE for name in ACTIVITY_AGES}
    values = [F.coalesce(F.col(c).cast("double"), F.lit(float(missing.get(c, 0)))) for c in profile_columns(profile)]
    return profile.select("sub_id", F.array(*values).cast("array<double>").alias("values"))


def feature_strength(profile: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Per feature: area under the ROC curve for the subscribers in ``cancelled``, and the means of both groups.

    The area is the share of pairs of a cancelled and another subscriber in which the cancelled one has
    the greater value; equal values count half. All features are ranked together: their values
    are reduced to counts per distinct value, and running counts over these give how many lie below.
    Zeros, most of all cells, are not sorted but counted as what is left.
    """
    features = profile_columns(profile)
    marked = filled_vectors(profile).join(cancelled.select("sub_id", F.lit(1).alias("yes")).distinct(), "sub_id", "left")
    marked = materialize(marked.select(F.coalesce("yes", F.lit(0)).alias("yes"), "values"))
    total, yes = marked.agg(F.count("*"), F.coalesce(F.sum("yes"), F.lit(0))).first()

    cells = marked.select("yes", F.posexplode("values").alias("place", "value")).where("value <> 0")
    counts = materialize(cells.groupBy("place", "value").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no")))
    places = profile.sparkSession.range(len(features)).select(F.col("id").cast("int").alias("place"))
    seen = counts.groupBy("place").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    zeros = places.join(seen, "place", "left").select(
        "place", F.lit(0.0).alias("value"), (yes - F.coalesce("yes", F.lit(0))).alias("yes"), (total - yes - F.coalesce("no", F.lit(0))).alias("no")
    )
    ranked = running_totals(counts.unionByName(zeros), "place", "value", "no")
    wins = F.sum(F.col("yes").cast("decimal(19, 0)") * (2 * F.col("prev_count") + F.col("no")))  # twice the pairs won

    def mean(group: str, size: int):
        return F.when(F.lit(size > 0), F.sum(F.col("value") * F.col(group)) / max(size, 1))

    return ranked.groupBy("place").agg(
        F.when(F.lit(0 < yes < total), wins.cast("double") / max(2.0 * yes * (total - yes), 1.0)).alias("auc"),
        mean("yes", yes).alias("mean_cancelled"), mean("no", total - yes).alias("mean_other"),
    ).select(feature_at(features, "place").alias("feature"), "auc", "mean_cancelled", "mean_other")


CHURN_FEATURE_STRENGTH_SQL = f"""WITH p AS ({SUBSCRIBER_ENRICHMENT_SQL}),
x AS (SELECT DISTINCT sub_id_hashed AS sub_id FROM cancel_drops WHERE {drop_date('cancel_datetime')} BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
c AS (SELECT feature, COALESCE(value, CASE WHEN feature IN ('last_active', 'days_since_activity') THEN 60 ELSE 0 END) AS v,
  p.sub_id IN (SELECT sub_id FROM x WHERE sub_id IS NOT NULL) AS yes FROM p),
g AS (SELECT feature, v, COUNT(*) FILTER (WHERE yes) AS y, COUNT(*) FILTER (WHERE NOT yes) AS n FROM c GROUP BY feature, v),
r AS (SELECT *, SUM(n) OVER (PARTITION BY feature ORDER BY v) - n AS below FROM g)
SELECT feature, CASE WHEN SUM(y) > 0 AND SUM(n) > 0 THEN SUM(y * (below + n / 2.0)) / (SUM(y)::DOUBLE * SUM(n)) END::DOUBLE AS auc,
  CASE WHEN SUM(y) > 0 THEN SUM(v * y) / SUM(y) END AS mean_cancelled, CASE WHEN SUM(n) > 0 THEN SUM(v * n) / SUM(n) END AS mean_other
FROM r GROUP BY feature"""
