"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables
(``<folder>/<table>.parquet``), performs the job's writes, and returns its result.

Outputs go under :class:`mobilytics.sources.Layout` for the session: the folder named by
``spark.mobilytics.root`` if set, else ``<warehouse>/mobilytics``, one sub-folder per input
folder.  Tables are written at ``<root>/SUBS/<layer>/<name>``: ``bronze`` for consolidated
feeds, ``silver`` for typed and published tables, ``features`` for feature tables and the
profile.  Each run writes to a new folder below that, so results of earlier or simultaneous runs
stay readable; a job that appends says so.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilytics.operators import activity as act
from mobilytics.operators import approx, features, holdings, ingest, packages, quality, revenue, services, strength
from mobilytics.plans.feeds import FEEDS, consolidate, events
from mobilytics.plans.lineage import materialize
from mobilytics.functions.columns import prefix_columns, prune_columns
from mobilytics.sources.drops import read_csv_dimension, read_csv_feed, read_feed, read_table
from mobilytics.sources.tables import (
    Layout,
    publish,
    read_back,
    read_documents,
    reopen,
    write_documents,
    write_table,
)

PROJECT = "SUBS"
AS_OF = dt.date(2023, 1, 1)

# Consolidated table name per feed.
CONSOLIDATED = {
    "reg": "registrations",
    "topup": "topups",
    "call": "calls",
    "data": "data_usage",
    "cancel": "cancellations",
}


def drops(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw drops of all five feeds, keyed by feed short name."""
    return {name: read_feed(spark, folder, name) for name in FEEDS}


def layout(spark: SparkSession, folder: str) -> Layout:
    return Layout.for_session(spark, folder)


# ----------------------------------------------------------------------------- consolidation


def _consolidate(
    spark: SparkSession, folder: str, name: str, raw: DataFrame | None = None, gather: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Write one feed's consolidated table; return raw and stored.

    The table is partitioned by drop period, so readers of one drop prune the others; the
    stored frame is read back with the feed's column order.
    """
    raw = read_feed(spark, folder, name) if raw is None else raw
    path = layout(spark, folder).new_run(PROJECT, "bronze", CONSOLIDATED[name])
    write_table(consolidate(raw, FEEDS[name]), path, partition_by=["period"], gather=gather)
    return raw, read_back(spark, path).select(*FEEDS[name].columns)


def consolidate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Registration drops as one table with parsed dates."""
    return _consolidate(spark, folder, "reg")[1]


def consolidate_topups(spark: SparkSession, folder: str) -> DataFrame:
    """Top-up drops as one table with parsed dates."""
    return _consolidate(spark, folder, "topup")[1]


def consolidate_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Call drops as one table with parsed dates."""
    return _consolidate(spark, folder, "call")[1]


def consolidate_data_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Data drops as one table: January key renamed, dates parsed."""
    return _consolidate(spark, folder, "data")[1]


def consolidate_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation drops as one table with parsed dates."""
    return _consolidate(spark, folder, "cancel")[1]


def consolidate_csv_drops(spark: SparkSession, folder: str, deliveries: dict[str, list[str]]) -> DataFrame:
    """Feeds delivered as headered CSV, one file or folder for each drop, as one table per feed.

    ``deliveries`` has the paths of each feed. ``folder`` only names the place of the results, as for the
    other jobs. Returns the rows of all feeds in their common columns.
    """
    tables = []
    for name, paths in deliveries.items():
        stored = _consolidate(spark, folder, name, read_csv_feed(spark, name, paths), gather=False)[1]  # a file holds one drop
        tables.append(ingest.common_rows(stored, FEEDS[name]))
    return reduce(DataFrame.unionByName, tables)


def monthly_drop_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate every feed and report each drop's intake."""
    reports = []
    for name in FEEDS:
        raw, stored = _consolidate(spark, folder, name)
        reports.append(ingest.drop_intake(raw, stored, FEEDS[name]))
    return quality._union(reports)


def date_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set rows without a usable date aside; write the clean rows as their own tables."""
    lay = layout(spark, folder)
    frames = []
    for name in FEEDS:
        raw = read_feed(spark, folder, name)
        frames.append(ingest.date_quarantine(raw, FEEDS[name]))
        write_table(
            ingest.clean_rows(raw, FEEDS[name]),
            lay.new_run(PROJECT, "bronze", CONSOLIDATED[name] + "_dated"),
        )
    path = lay.new_run(PROJECT, "quarantine", "undated_rows")
    write_table(quality._union(frames), path)
    return read_back(spark, path)


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each written consolidated table with its drops; fail when any drop differs."""
    frames = []
    for name in FEEDS:
        raw, stored = _consolidate(spark, folder, name)
        frames.append(ingest.reconcile(raw, stored, FEEDS[name]))
    report = materialize(quality._union(frames))
    bad = report.where(~F.col("ok")).count()
    if bad:
        raise RuntimeError(f"{bad} drops do not reconcile with their consolidated tables")
    return report


# ----------------------------------------------------------------------------- typed layouts


def _specs(spark: SparkSession, folder: str) -> list:
    # field_specs is a fixed handful of layout requests, read once on the driver.
    return read_table(spark, folder, "field_specs").collect()


def typed_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested field: resolved type, presence and values surviving the cast."""
    rows = []
    tables = {f.table: f for f in FEEDS.values()}
    for spec in _specs(spark, folder):
        if spec["table_name"] not in tables:
            continue
        f = tables[spec["table_name"]]
        raw = read_feed(spark, folder, f.name)
        rows += ingest.layout_report(spec["spec_id"], f.table, raw, spec["fields"] or [], f)
    return spark.createDataFrame(rows, ingest.LAYOUT_REPORT_SCHEMA)


def typed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The call feed typed by its requested layout, descriptions kept as metadata."""
    specs = [s for s in _specs(spark, folder) if s["table_name"] == "call_drops"]
    fields = specs[0]["fields"] if specs else []
    typed = ingest.apply_layout(read_feed(spark, folder, "call"), fields, FEEDS["call"])
    path = layout(spark, folder).new_run(PROJECT, "silver", "calls_typed")
    write_table(typed, path)
    return read_back(spark, path)


def feed_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five call rows by subscriber, date and the other columns."""
    calls = consolidate(read_feed(spark, folder, "call"), FEEDS["call"])
    order = ["sub_id", "issue_date"] + [c for c in calls.columns if c not in ("sub_id", "issue_date")]
    return ingest.preview(calls, order, 5)


# ----------------------------------------------------------------------------- revenue


def combined_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Voice plus data spend per subscriber; appended to the spend table with a record.

    The result is stored once (checkpoint) and both the append and the caller read it.
    """
    result = materialize(revenue.combined_monthly_spend(drops(spark, folder)))
    publish(
        result,
        layout(spark, folder),
        PROJECT,
        "silver",
        "combined_spend_history",
        producer=f"combined_monthly_spend-{uuid.uuid4().hex[:8]}",
        mode="append",
    )
    return result


def publish_table(spark: SparkSession, folder: str, producer: str | None = None) -> DataFrame:
    """Publish combined spend at its layered path; return the catalog record added.

    ``producer`` is the id of the run that publishes; without one, the id of the Spark application.
    """
    result = revenue.combined_monthly_spend(drops(spark, folder))
    record = publish(
        result,
        layout(spark, folder),
        PROJECT,
        "silver",
        "combined_spend",
        producer=producer or spark.sparkContext.applicationId,
    )
    reopen(spark, record.first())
    return record.select("id", "project", "layer", "name", "path", "producer", "fields")


def monthly_revenue_by_feed(spark, folder):
    """Rows, money and unreadable amounts per revenue feed and month."""
    return revenue.monthly_revenue_by_feed(drops(spark, folder))


def daily_revenue_series(spark, folder):
    """Daily rows and money per feed over its whole span, with a trailing 7-day sum."""
    return revenue.daily_revenue_series(drops(spark, folder))


def arpu_by_month(spark, folder):
    """Active subscribers, revenue and revenue per active subscriber per report month."""
    return revenue.arpu_by_month(drops(spark, folder))


def monthly_active_subscribers(spark, folder):
    """Distinct subscribers per feed and month, and across the four feeds."""
    return revenue.monthly_active_subscribers(drops(spark, folder))


def top_spenders(spark, folder):
    """The hundred highest-spending subscribers per report month."""
    return revenue.top_spenders(drops(spark, folder))


def spend_deciles(spark, folder):
    """Exact decile boundaries of monthly spend per subscriber."""
    return revenue.spend_deciles(drops(spark, folder))


def revenue_concentration(spark, folder):
    """Share of monthly spend held by the top 1% and 10% of subscribers."""
    return revenue.revenue_concentration(drops(spark, folder))


def data_volume_summary(spark, folder):
    """Monthly data volume, users, records and zero-volume share."""
    return revenue.data_volume_summary(drops(spark, folder))


def spend_trend_classes(spark, folder):
    """Monthly spend per subscriber and whether it rises, falls, stays flat or mixes."""
    return revenue.spend_trend_classes(drops(spark, folder))


def topup_center_mix(spark, folder):
    """Top-ups, amount and subscribers per top-up centre and month."""
    return revenue.topup_center_mix(drops(spark, folder))


def topup_denomination_histogram(spark, folder):
    """How often each top-up amount occurs per month."""
    return revenue.topup_denomination_histogram(drops(spark, folder))


def province_call_summary(spark, folder):
    """Calls, callers, credit and zero-credit calls per province and month."""
    return revenue.province_call_summary(drops(spark, folder))


def topup_spend_balance(spark, folder):
    """Money topped up against money spent per subscriber and month, with a running balance."""
    return revenue.topup_spend_balance(drops(spark, folder))


def service_revenue(spark, folder):
    """Calls, callers and credit per voice service and month, with damaged service names restored."""
    return services.service_revenue(read_feed(spark, folder, "call"))


def feature_drift_report(spark, folder):
    """November versus December subscribers and mean amount per feed."""
    return revenue.feature_drift_report(drops(spark, folder))


# ----------------------------------------------------------------------------- quality


def amount_parse_quarantine(spark, folder):
    """Amount texts that are not plain integers, how each is read, and why."""
    return quality.amount_parse_quarantine(drops(spark, folder))


def duplicate_rows_report(spark, folder):
    """Exact repeated rows per feed and drop."""
    return quality.duplicate_rows_report(drops(spark, folder))


def late_arrival_report(spark, folder):
    """Rows per drop and event month, marked on time, late, early or undated."""
    return quality.late_arrival_report(drops(spark, folder))


def column_null_rates(spark, folder):
    """Nulls, blanks and distinct values per drop column."""
    return quality.column_null_rates(drops(spark, folder))


def hot_subscriber_report(spark, folder):
    """Subscribers holding at least 1% of a feed's rows, ranked."""
    return quality.hot_subscriber_report(drops(spark, folder))


def cross_feed_coverage(spark, folder):
    """Subscribers per combination of feeds they appear in."""
    return quality.cross_feed_coverage(drops(spark, folder))


def service_name_variants(spark, folder):
    """Call service names grouped by normalized spelling."""
    return quality.service_name_variants(drops(spark, folder))


def feature_name_collisions(spark, folder):
    """Raw category values whose feature names would collide."""
    return quality.feature_name_collisions(drops(spark, folder))


def vocabulary_discovery(spark, folder):
    """Every label of each call category before the as-of date, with rows and spellings."""
    return quality.vocabulary_discovery(drops(spark, folder), AS_OF)


def category_counts_long(spark, folder):
    """Call rows per subscriber, category and label, in long form."""
    return quality.category_counts_long(drops(spark, folder), AS_OF)


# ----------------------------------------------------------------------------- packages


def _catalog(spark, folder):
    return read_table(spark, folder, "package_catalog")


def _validity(spark, folder, as_of=AS_OF):
    return packages.package_validity(read_feed(spark, folder, "reg"), _catalog(spark, folder), as_of)


def distinct_packages(spark, folder):
    """The package catalog without whole-row repeats."""
    return packages.distinct_packages(_catalog(spark, folder))


def package_conflicts(spark, folder):
    """Package codes the catalog lists with differing terms."""
    return packages.package_conflicts(_catalog(spark, folder))


def unknown_package_report(spark, folder):
    """Registration codes missing from the catalog, with a likely match."""
    return packages.unknown_package_report(read_feed(spark, folder, "reg"), _catalog(spark, folder))


def package_validity(spark, folder):
    """Registrations with their catalog terms, expiry and active flag."""
    return _validity(spark, folder)


def csv_package_validity(spark, folder, catalog_path):
    """Registrations with their terms from a package catalog kept as a headered CSV file."""
    catalog = read_csv_dimension(spark, catalog_path, text_columns=("package_code",))
    return packages.package_validity(read_feed(spark, folder, "reg"), catalog, AS_OF)


def package_price_check(spark, folder, catalog_path):
    """Charges of registrations against the list prices of a package catalog kept as a headered CSV file."""
    catalog = read_csv_dimension(spark, catalog_path, text_columns=("package_code",))
    return holdings.package_price_check(read_feed(spark, folder, "reg"), catalog)


def package_lifetimes(spark, folder):
    """How long subscribers keep each package before they cancel it."""
    return holdings.package_lifetimes(read_feed(spark, folder, "reg"), read_feed(spark, folder, "cancel"))


def package_cross_sell(spark, folder):
    """Packages that the same subscribers hold, and how much more often than by chance."""
    return holdings.package_cross_sell(read_feed(spark, folder, "reg"))


def package_renewals(spark, folder):
    """Renewal counts and rates per package code."""
    return packages.package_renewals(read_feed(spark, folder, "reg"), _catalog(spark, folder))


def active_package_snapshot(spark, folder):
    """Packages each subscriber still holds on the as-of date."""
    return packages.active_package_snapshot(_validity(spark, folder))


def package_expiry_calendar(spark, folder):
    """Active packages expiring on each of the 30 days after the as-of date."""
    return packages.package_expiry_calendar(_validity(spark, folder))


def revenue_by_package_type(spark, folder):
    """Registrations, charges and active packages by type, cycle and month."""
    return packages.revenue_by_package_type(_validity(spark, folder))


def package_popularity(spark, folder):
    """Registrations, subscribers and charges per package code and month."""
    return packages.package_popularity(read_feed(spark, folder, "reg"))


def cancellation_summary(spark, folder):
    """Cancellations per package, month and automatic flag."""
    return packages.cancellation_summary(read_feed(spark, folder, "cancel"))


def net_package_change(spark, folder):
    """Registrations minus cancellations per package code and month."""
    return packages.net_package_change(read_feed(spark, folder, "reg"), read_feed(spark, folder, "cancel"))


def channel_mix(spark, folder):
    """Share of registrations per sales channel and month, excluded channels flagged."""
    return packages.channel_mix(read_feed(spark, folder, "reg"))


# ----------------------------------------------------------------------------- activity


def subscriber_daily_activity(spark, folder):
    """Events per feed for each subscriber and active day."""
    return act.subscriber_daily_activity(drops(spark, folder))


def cohort_retention(spark, folder):
    """First-registration cohorts and their monthly voice or data activity."""
    return act.cohort_retention(drops(spark, folder))


def dormant_subscribers(spark, folder):
    """Paying subscribers with no usage in the 30 days before the as-of date."""
    return act.dormant_subscribers(drops(spark, folder))


def reactivated_subscribers(spark, folder):
    """Subscribers active in November, silent in December, back in January."""
    return act.reactivated_subscribers(drops(spark, folder))


def topup_gaps(spark, folder):
    """Days between consecutive top-up days per subscriber."""
    return act.topup_gaps(drops(spark, folder))


# ----------------------------------------------------------------------------- approximate


def approx_distinct_subscribers(spark, folder):
    """Sketch estimates of distinct subscribers per feed and month."""
    return approx.approx_distinct_subscribers(drops(spark, folder))


def approx_spend_quantiles(spark, folder):
    """Approximate median, 90th and 99th percentile of monthly spend."""
    return approx.approx_spend_quantiles(drops(spark, folder))


def approx_hot_keys(spark, folder):
    """Subscribers with at least 1% of a feed's rows, from one-pass sketches."""
    return approx.approx_hot_keys(drops(spark, folder))


# ----------------------------------------------------------------------------- features


def _store_features(spark, folder, name: str, table: features.FeatureTable) -> features.FeatureTable:
    """Write a zero-filled feature table and reopen it."""
    path = layout(spark, folder).new_run(PROJECT, "features", name)
    write_table(table.described, path)
    return features.FeatureTable.of_stored(read_back(spark, path))


def _registration(spark, folder):
    return features.registration_features(_validity(spark, folder))


def _topup(spark, folder, keep_all=True):
    return features.topup_features(read_feed(spark, folder, "topup"), AS_OF, keep_all)


def _call(spark, folder, as_of=AS_OF):
    return features.call_features(read_feed(spark, folder, "call"), as_of)


def _data(spark, folder):
    return features.data_usage_features(read_feed(spark, folder, "data"), AS_OF)


# The feature tables side by side in the subscriber profile.
PROFILE_TABLES = {
    "registration": _registration,
    "topup_keep_all": _topup,
    "call": _call,
    "data_usage": _data,
}


def registration_features(spark, folder):
    """Registration feature table (written), returned unpivoted."""
    return _store_features(spark, folder, "registration", _registration(spark, folder)).long()


def topup_features(spark, folder):
    """Top-up feature table for subscribers with both kinds of count, returned unpivoted."""
    return _store_features(spark, folder, "topup", _topup(spark, folder, keep_all=False)).long()


def topup_features_keep_all(spark, folder):
    """Top-up feature table for every subscriber, returned unpivoted."""
    return _store_features(spark, folder, "topup_keep_all", _topup(spark, folder)).long()


def call_features(spark, folder):
    """Call feature table (written), returned unpivoted."""
    return _store_features(spark, folder, "call", _call(spark, folder)).long()


def data_usage_features(spark, folder):
    """Data-usage feature table (written), returned unpivoted."""
    return _store_features(spark, folder, "data_usage", _data(spark, folder)).long()


def last_active(spark, folder):
    """Cross-channel activity age: call recency when above the data first-use age, else 60."""
    return features.last_active(drops(spark, folder))


def days_since_activity(spark, folder):
    """Days since the latest call or data use, 60 when neither exists."""
    return features.days_since_activity(drops(spark, folder))


def _profile(spark, folder, store: bool = False) -> DataFrame:
    """The subscriber profile from its four feature tables, which are written only with ``store``.

    The four tables are independent, so their jobs are submitted from four threads and the
    scheduler runs them side by side.
    """

    def table(name: str) -> DataFrame:
        built = PROFILE_TABLES[name](spark, folder)
        return (_store_features(spark, folder, name, built) if store else built).wide

    with ThreadPoolExecutor(max_workers=len(PROFILE_TABLES)) as pool:
        tables = dict(zip(PROFILE_TABLES, pool.map(table, PROFILE_TABLES)))
    return features.subscriber_profile(tables)


def _long(profile: DataFrame) -> DataFrame:
    return features.unpivot_features(profile, features.profile_columns(profile))


def subscriber_enrichment(spark, folder):
    """Write the feature tables, publish the profile, and return it unpivoted with null cells kept."""
    lay = layout(spark, folder)
    record = publish(
        _profile(spark, folder, store=True),
        lay,
        PROJECT,
        "features",
        "subscriber_profile",
        producer=f"subscriber_enrichment-{uuid.uuid4().hex[:8]}",
        path=lay.new_run(PROJECT, "features", "subscriber_profile"),
    )
    return _long(reopen(spark, record.first()))


def profile_document_export(spark, folder):
    """Export the profile as one document per subscriber."""
    profile = _profile(spark, folder)
    path = layout(spark, folder).new_run(PROJECT, "documents", "subscriber_profile")
    write_documents(profile, path, mode="overwrite", options={"compression": "gzip"})
    return _long(read_documents(spark, path, profile.schema))


def profile_summary_stats(spark, folder):
    """Summary statistics of every numeric profile column."""
    return features.profile_summary_stats(_profile(spark, folder))


def feature_sparsity_report(spark, folder):
    """Share of subscribers with a non-zero value in each profile column; rare ones flagged."""
    return features.feature_sparsity(_profile(spark, folder))


def feature_store_export(spark, folder, denylist: list[str] | None = None):
    """Write the profile for a feature store, and return it unpivoted.

    Columns in ``denylist`` are left out; without a list, those that
    :func:`feature_sparsity_report` flags as rare. The others get the prefix ``subscriber_``, as
    a feature store holds the features of several entities. The table is sorted by subscriber,
    so a lookup of few subscribers reads few files.
    """
    profile = materialize(_profile(spark, folder))
    if denylist is None:
        denylist = [r.feature for r in features.feature_sparsity(profile).where("rare").collect()]
    path = layout(spark, folder).new_run(PROJECT, "features", "feature_store")
    write_table(prefix_columns(prune_columns(profile, denylist), "subscriber_"), path, order_by=["sub_id"])
    return _long(read_back(spark, path))


#: Call features that models gain nothing from, as category and raw value.
WEAK_CALL_VALUES = (
    ("province", None), ("province", "1"), ("sub_item", None), ("bus_type", None), ("bus_type", "GOV"), ("sub_type", None),
    ("item", "3"), ("item", "4"), ("item", "8"), ("item", "12"), ("item", "13"), ("vas", None), ("vas", "0.0"),
)


def pruned_profile(spark, folder, denylist=WEAK_CALL_VALUES):
    """Write the profile without the call features of ``denylist``, sorted by subscriber, and return it unpivoted.

    Each entry is a category and a raw value; values that share a label share the feature. Unknown ones are ignored.
    """
    path = layout(spark, folder).new_run(PROJECT, "features", "pruned_profile")
    profile = prune_columns(_profile(spark, folder), features.call_feature_names(denylist))
    write_table(profile, path, order_by=["sub_id"])
    return _long(read_back(spark, path))


def churn_feature_strength(spark, folder):
    """How well each profile feature alone tells January's cancelling subscribers from the others."""
    dated = events(read_feed(spark, folder, "cancel"), FEEDS["cancel"])
    cancelled = dated.where(F.col("sub_id").isNotNull() & F.col("event_date").between(dt.date(2023, 1, 1), dt.date(2023, 1, 31)))
    return strength.feature_strength(_profile(spark, folder), cancelled)


def subscriber_sample(spark, folder):
    """A reproducible 1% sample of subscribers with their profile rows."""
    return _long(features.sample_subscribers(_profile(spark, folder)))


def rolling_feature_snapshots(spark, folder):
    """Data-usage features as of each month start, stacked."""
    return features.rolling_feature_snapshots(read_feed(spark, folder, "data"))


def incremental_profile_upsert(spark, folder):
    """Merge call features as of 2023-01-01 into the stored table built as of 2022-12-01.

    The merged table is written beside the one it was made from; merging the same features again
    changes nothing.
    """
    earlier = _call(spark, folder, dt.date(2022, 12, 1))
    stored = _store_features(spark, folder, "call_profile_store", earlier)
    fresh = _call(spark, folder)
    merged = features.upsert(stored.wide, fresh.wide)
    path = layout(spark, folder).new_run(PROJECT, "features", "call_profile_store")
    write_table(merged, path)
    return _long(read_back(spark, path))


# ----------------------------------------------------------------------------- models


def subscriber_segmentation(spark, folder):
    """k-means usage segments of the subscriber profile."""
    from mobilytics.operators import models

    return models.segment_subscribers(materialize(_profile(spark, folder)))


def churn_model(spark, folder):
    """Scores for a package cancellation in January, from features as of 2023-01-01.

    ``held_out_auc`` is the model's area under the ROC curve on the subscribers held out.
    """
    from mobilytics.operators import models

    profile = materialize(_profile(spark, folder))
    scored, auc = models.churn_model(profile, read_feed(spark, folder, "cancel"))
    return scored.withColumn("held_out_auc", F.lit(auc))


def spend_forecast(spark, folder):
    """Predicted January call and data spend per subscriber.

    ``call_rmse`` and ``data_rmse`` are the errors on the subscribers held out.
    """
    from mobilytics.operators import models

    predictions, rmse = models.spend_forecast(drops(spark, folder))
    return predictions.withColumns({f"{feed}_rmse": F.lit(error) for feed, error in rmse.items()})


# ----------------------------------------------------------------------------- streaming


def _stream_source(folder: str, table: str) -> str:
    # A one-pattern glob, so a table stored as one file and one stored as a folder both stream.
    return f"{folder.rstrip('/')}/{{{table}.parquet}}"


def _checkpoint(spark, folder, name: str) -> str:
    # Beside the stream's output: a new output root starts the stream afresh.
    return layout(spark, folder).checkpoint(name)


def _schema(spark, folder, table):
    return read_table(spark, folder, table).schema


def streaming_drop_ingest(spark, folder):
    """Consolidate call drops from a file stream; a rerun resumes from its checkpoint."""
    from mobilytics import streaming

    stream = streaming.file_stream(spark, _stream_source(folder, "call_drops"), _schema(spark, folder, "call_drops"))
    sink = layout(spark, folder).path(PROJECT, "bronze", "calls_streamed")
    streaming.ingest_stream(stream, "call", sink, _checkpoint(spark, folder, "calls_streamed")).awaitTermination()
    return spark.read.parquet(sink)


def stream_fan_out(spark, folder):
    """Fan the top-up stream out to documents and per-batch CSV folders; read the CSV back."""
    from mobilytics import streaming
    from mobilytics.sources.tables import read_csv

    schema = _schema(spark, folder, "topup_drops")
    stream = streaming.file_stream(spark, _stream_source(folder, "topup_drops"), schema)
    lay = layout(spark, folder)
    docs = lay.path(PROJECT, "documents", "topups")
    csv_root = lay.path(PROJECT, "upload", "topups_csv")
    streaming.fan_out_stream(stream, docs, csv_root, _checkpoint(spark, folder, "topups_fan_out")).awaitTermination()
    return read_csv(spark, csv_root, schema).select(*schema.fieldNames())


def streaming_monthly_spend(spark, folder):
    """Running monthly call and data spend per subscriber from two file streams."""
    from mobilytics import streaming

    calls = streaming.file_stream(spark, _stream_source(folder, "call_drops"), _schema(spark, folder, "call_drops"))
    data = streaming.file_stream(spark, _stream_source(folder, "data_drops"), _schema(spark, folder, "data_drops"))
    changelog = layout(spark, folder).path(PROJECT, "streams", "monthly_spend_changes")
    streaming.spend_stream(calls, data, changelog, _checkpoint(spark, folder, "monthly_spend")).awaitTermination()
    return streaming.latest(spark, changelog, ["sub_id", "month"])


def streaming_call_dedup(spark, folder):
    """Distinct call records from the call stream, each written once."""
    from mobilytics import streaming

    stream = streaming.file_stream(spark, _stream_source(folder, "call_drops"), _schema(spark, folder, "call_drops"))
    sink = layout(spark, folder).path(PROJECT, "bronze", "calls_distinct")
    streaming.dedup_stream(stream, sink, _checkpoint(spark, folder, "calls_distinct")).awaitTermination()
    return spark.read.parquet(sink)


def streaming_daily_topup_totals(spark, folder):
    """Daily top-up totals maintained from the top-up stream, late rows included."""
    from mobilytics import streaming

    stream = streaming.file_stream(spark, _stream_source(folder, "topup_drops"), _schema(spark, folder, "topup_drops"))
    changelog = layout(spark, folder).path(PROJECT, "streams", "daily_topup_changes")
    streaming.daily_topup_stream(stream, changelog, _checkpoint(spark, folder, "daily_topups")).awaitTermination()
    return streaming.daily_topup_totals(streaming.latest(spark, changelog, ["day", "sub_id"]))
