"""Per-subscriber feature tables and the wide subscriber profile.

Every feed becomes *cells*: rows ``(sub_id, family, raw, value)`` where ``family`` names a
feature group (monthly amount, a category, a fixed counter) and ``raw`` the value that picks
the column inside the group.  A feed is turned into cells by one projection and ``explode``;
:func:`build_table` then

1. finds the distinct ``(family, raw)`` pairs, labels them on the executors, and collects only
   that vocabulary, which fixes the wide table's columns;
2. replaces each pair by the number of its feature, and brings each subscriber's cells together in
   one shuffle. All cells of an event stay in one row, as an id beside every single cell would take
   the most room in memory and in the shuffle;
3. sums a subscriber's cells by feature within its row, into one array, zeros included; values that
   share a label merge there. So a task holds the rows of the shuffle once, and no further groups.

The cells of the busiest subscribers, who may hold a tenth of all rows, are reduced to one for each feature
before they join the others. So no subscriber's rows pile up in a task. A table holds
all features of a subscriber in one array, so the work follows the number of values: tens of
thousands of features need no more expressions than ten. The names travel in the metadata of
the array column. ``wide`` has a column for each feature instead, and ``long`` a row for each
subscriber and feature.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilytics.functions.columns import merge_features
from mobilytics.functions.labels import label_text, label_vocabulary
from mobilytics.functions.parse import log_scale, month_label, parse_amount, parse_number
from mobilytics.operators.packages import EXCLUDED_CHANNELS
from mobilytics.plans.feeds import FEEDS, USAGE_FEEDS, activity, events
from mobilytics.plans import sql_views as sqlv
from mobilytics.plans.lineage import materialize
from mobilytics.plans.sql_views import EVENTS_SQL

AS_OF = dt.date(2023, 1, 1)

# So many subscribers with the most rows are reduced on their own while a table is built.
BUSIEST = 1000

# Top-up centres whose top-ups the features leave out (exact match).
EXCLUDED_CENTERS = ("*KXD", "TT1", "TT4", "TT5", "TT6", "TT7")

# The two services calling other mobile networks, merged into one profile column.
OTHER_MOBILE_SERVICES = ("Gọi di động mạng Sao Mai", "Gọi di động mạng Bình Minh")

# Activity age used when a subscriber has no usable recency.
DEFAULT_ACTIVITY_AGE = 60
ACTIVITY_AGES = ("last_active", "days_since_activity")


@dataclass(frozen=True)
class Family:
    """A group of feature columns: ``prefix + label`` per value, or one fixed column."""

    name: str
    prefix: str
    agg: str = "sum"  # sum, min or max over the subscriber's cells
    fixed: bool = False  # one column named ``prefix`` whatever the value


def cell(family: Family, raw: Column | None, value: Column, when: Column | None = None) -> tuple:
    """One feature contribution of an event row; it exists only where ``when`` holds."""
    return family, raw if raw is not None else F.lit(None), value, when


def _explode_cells(df: DataFrame, cells: list[tuple], families: list[Family]) -> DataFrame:
    """``(sub_id, family, raw, value)``, one row per cell of each input row.

    ``family`` is its place in ``families``. Least values travel negated, so that one maximum
    serves both kinds of extreme.
    """
    structs = []
    for family, raw, value, when in cells:
        value = value.cast("double")
        struct = F.struct(
            F.lit(families.index(family)).alias("family"),
            raw.cast("string").alias("raw"),
            (-value if family.agg == "min" else value).alias("value"),
        )
        structs.append(struct if when is None else F.when(when, struct))
    exploded = df.select("sub_id", F.explode(F.array(*structs)).alias("_c")).select("sub_id", "_c.*")
    return exploded.where(F.col("family").isNotNull())


def _number_cells(df: DataFrame, cells: list[tuple], numbers: list[tuple[Family, str | None, int]]) -> DataFrame:
    """One row for each input row: ``sub_id``, the value of each fixed family, and all other cells in ``cells``.

    ``cells`` has two arrays, as they take half the room of one with pairs: ``features``, null for a cell that
    does not exist, and ``amounts``. ``numbers`` has the feature of every raw value of a family; each family
    finds its own by a broadcast join, so no row is repeated for its cells.
    """
    rows, fixed, features, amounts = df, [], [], []
    for k, (family, raw, value, when) in enumerate(cells):
        value = value.cast("double")
        if family.fixed:
            fixed.append((value if when is None else F.when(when, value)).alias(family.prefix))
            continue
        known = df.sparkSession.createDataFrame([(r, n) for f, r, n in numbers if f == family], f"_raw_{k} string, _feature_{k} int")
        rows = rows.join(F.broadcast(known.coalesce(1)), raw.cast("string").eqNullSafe(F.col(f"_raw_{k}")), "left")
        features.append(F.col(f"_feature_{k}") if when is None else F.when(when, F.col(f"_feature_{k}")))
        amounts.append(value)
    return rows.select("sub_id", *fixed, F.struct(F.array(*features).alias("features"), F.array(*amounts).alias("amounts")).alias("cells"))


def _pairs(cells: Column) -> Column:
    """The cells of one row that exist, as an array of ``(feature, value)``."""
    pairs = F.arrays_zip(cells["features"], cells["amounts"]).cast("array<struct<feature:int,value:double>>")
    return F.filter(pairs, lambda pair: pair["feature"].isNotNull())


@dataclass
class FeatureTable:
    """Feature values per subscriber: rows ``(sub_id, values)`` and the names of the values.

    Feature tables are zero-filled.
    """

    vectors: DataFrame
    features: list[str]

    @classmethod
    def of_stored(cls, vectors: DataFrame) -> FeatureTable:
        """A table that was written from :attr:`described`."""
        return cls(vectors, vectors.schema["values"].metadata["features"])

    @property
    def described(self) -> DataFrame:
        """The rows with the names in the column's metadata, for storing."""
        return self.vectors.select("sub_id", F.col("values").alias("values", metadata={"features": self.features}))

    @property
    def wide(self) -> DataFrame:
        """One column for each feature."""
        return self.vectors.select("sub_id", *[F.get("values", F.lit(i)).alias(f) for i, f in enumerate(self.features)])

    def long(self) -> DataFrame:
        """``(sub_id, feature, value)`` rows, one per subscriber and feature."""
        return _unpivot(self.vectors, self.features)

    def add(self, names: list[str], values: Column) -> FeatureTable:
        """The table with further features, given as an array."""
        return FeatureTable(self.vectors.withColumn("values", F.concat("values", values)), self.features + names)

    def value(self, feature: str) -> Column:
        return F.get("values", F.lit(self.features.index(feature)))

    def block(self, names: list[str]) -> Column:
        """The values of features that stand together, as an array."""
        return F.slice("values", self.features.index(names[0]) + 1, len(names)) if names else F.array().cast("array<double>")


def feature_at(features: list[str], place: str) -> Column:
    """The name of the feature at a place, as one constant however many there are; names hold no white space."""
    return F.get(F.split(F.lit("\n".join(features)), "\n", -1), F.col(place))


def _unpivot(vectors: DataFrame, features: list[str]) -> DataFrame:
    cells = vectors.select("sub_id", F.posexplode("values").alias("place", "value"))
    return cells.select("sub_id", feature_at(features, "place").alias("feature"), "value")


def unpivot_features(wide: DataFrame, features: list[str]) -> DataFrame:
    """``(sub_id, feature, value)`` rows, one per subscriber and feature column."""
    values = F.array(*[F.col(c).cast("double") for c in features]).cast("array<double>")
    return _unpivot(wide.select("sub_id", values.alias("values")), features)


def build_table(
    events: DataFrame, cells: list[tuple], families: list[Family], logs: dict[str, str] | None = None
) -> FeatureTable:
    """The cells of ``events`` as one array per subscriber with a value for each family label seen.

    ``logs`` maps a family name to the prefix of its ``log10(x + 1)`` features, added for every
    feature of that family.
    """
    exploded = _explode_cells(events, cells, families)
    # Feature of every (family, raw) pair: the fixed name, or prefix + label.
    pairs = []
    for place, raw, label in label_vocabulary(exploded, "family", "raw"):
        f = families[place]
        pairs.append((place, raw, f.prefix if f.fixed else f.prefix + label))
    fixed = [f.prefix for f in families if f.fixed]
    labelled = {name: place for place, _, name in sorted(pairs, key=lambda p: -p[0]) if name not in fixed}
    names = fixed + sorted(labelled, key=lambda name: (labelled[name], name))  # those of a family stand together
    _check_case_collisions(names)

    number = {name: k for k, name in enumerate(names)}
    numbered = _number_cells(events, cells, [(families[place], raw, number[name]) for place, raw, name in pairs])
    busiest = events.agg(F.expr(f"approx_top_k(sub_id, {BUSIEST}, {10 * BUSIEST})").alias("top")).first().top or []
    busy = F.coalesce(F.col("sub_id").isin([r["item"] for r in busiest]), F.lit(False))
    sums = (
        numbered.where(busy)
        .select("sub_id", F.inline(_pairs(F.col("cells"))))
        .groupBy("sub_id", "feature")
        .agg(F.sum("value").alias("value"))
    )
    reduced = materialize(sums).select(
        "sub_id", F.struct(F.array("feature").alias("features"), F.array("value").alias("amounts")).alias("cells")
    )
    rows = numbered.withColumn("cells", F.when(~busy, F.col("cells"))).unionByName(reduced, allowMissingColumns=True)

    totals = [F.coalesce(getattr(F, f.agg)(f.prefix), F.lit(0.0)) for f in families if f.fixed]
    vectors = (
        rows.groupBy("sub_id")
        .agg(
            F.array(*totals).cast("array<double>").alias("totals"),
            F.sort_array(F.flatten(F.transform(F.collect_list("cells"), _pairs))).alias("cells"),
        )
        .select("sub_id", F.concat("totals", _sums(F.col("cells"), len(fixed), len(names))).alias("values"))
    )
    table = FeatureTable(vectors, names)
    for place, f in enumerate(families):
        if f.name in (logs or {}):
            block = [name for name in names if labelled.get(name) == place]
            table = table.add([logs[f.name] + name[len(f.prefix):] for name in block], F.transform(table.block(block), log_scale))
    return table


def _sums(cells: Column, first: int, end: int) -> Column:
    """An array with the sums of the features from ``first`` to before ``end``, and zeros for those without cells.

    ``cells`` are ``(feature, value)`` structs in the order of the features.
    """

    def feature(i: Column) -> Column:
        return F.get(cells, i)["feature"]

    def places(neighbour: int) -> Column:
        """Where the cells of each feature begin (-1) or end (1)."""
        return F.array_compact(F.transform(cells, lambda cell, i: F.when(~cell["feature"].eqNullSafe(feature(i + neighbour)), i)))

    def with_zeros_before(begin: Column, last: Column) -> Column:
        zeros = F.array_repeat(F.lit(0.0), feature(begin) - F.coalesce(feature(begin - 1), F.lit(first - 1)) - 1)
        own = F.slice(cells, begin + 1, last - begin + 1)
        return F.concat(zeros, F.array(F.aggregate(own, F.lit(0.0), lambda total, cell: total + F.coalesce(cell["value"], F.lit(0.0)))))

    zeros_after = F.array_repeat(F.lit(0.0), F.lit(end - 1) - F.coalesce(feature(F.size(cells) - 1), F.lit(first - 1)))
    return F.concat(F.flatten(F.zip_with(places(-1), places(1), with_zeros_before)), zeros_after)


def _check_case_collisions(columns: list[str]) -> None:
    seen: dict[str, str] = {}
    for c in columns:
        key = c.lower()
        if key in seen and seen[key] != c:
            raise ValueError(f"feature columns differ only by case: {seen[key]!r} and {c!r}")
        seen[key] = c


def _days_before(as_of: dt.date) -> Column:
    return F.datediff(F.lit(as_of), F.col("event_date"))


# ---------------------------------------------------------------------------- registrations


def registration_features(pv: DataFrame) -> FeatureTable:
    """Registration spend per month, channel/cycle/type counts and active vs expired spend.

    ``pv`` holds package-validity rows (registrations before the as-of date joined to the
    catalog).
    """
    channel = F.col("channel")
    counted_channel = channel.isNotNull() & ~channel.isin(*EXCLUDED_CHANNELS)
    month = Family("month", "reg_amount_")
    channels = Family("channel", "reg_channel_")
    cycle = Family("cycle", "reg_cycle_")
    inactive = Family("amount_inactive", "reg_amount_inactive", fixed=True)
    active = Family("amount_active", "reg_amount_active", fixed=True)
    zero = Family("zero_amount", "reg_zero_amount", fixed=True)
    ptype = Family("type", "reg_type_")
    families = [month, channels, cycle, inactive, active, zero, ptype]
    cells = [
        cell(month, month_label("reg_month"), F.col("amount")),
        cell(channels, channel, F.lit(1), when=counted_channel),
        cell(cycle, F.col("billing_cycle"), F.col("active")),
        cell(inactive, None, F.col("amount"), when=F.col("active") == 0),
        cell(active, None, F.col("amount"), when=F.col("active") == 1),
        cell(zero, None, F.lit(1), when=F.col("amount") == 0),
        cell(ptype, F.col("package_type"), F.lit(1)),
    ]
    table = build_table(
        pv,
        cells,
        families,
        logs={"month": "reg_log_"},
    )
    split = [log_scale(table.value(f"reg_amount_{kind}")) for kind in ("inactive", "active")]
    return table.add(["reg_log_inactive", "reg_log_active"], F.array(*split))


# ---------------------------------------------------------------------------- top-ups


def topup_features(topup_raw: DataFrame, as_of: dt.date = AS_OF, keep_all: bool = False) -> FeatureTable:
    """Top-up amounts per month, recency, and counts per allowed centre and sale code.

    By default a subscriber needs a top-up at an allowed centre and one with a non-zero sale
    code; ``keep_all`` keeps every subscriber with a top-up before ``as_of``.
    """
    ev = events(topup_raw, FEEDS["topup"], "cen_code", "sale_info").where(
        F.col("sub_id").isNotNull() & (F.col("event_date") < F.lit(as_of))
    )
    center = F.col("cen_code")
    sale = parse_amount(F.col("sale_info"))
    month = Family("month", "topup_amount_")
    last = Family("last", "topup_days_since_last", agg="min", fixed=True)
    centers = Family("center", "topup_center_")
    sales = Family("sale", "topup_sale_")
    families = [month, last, centers, sales]
    cells = [
        cell(month, month_label("month"), F.col("amount")),
        cell(last, None, _days_before(as_of)),
        cell(centers, center, F.lit(1), when=center.isNotNull() & ~center.isin(*EXCLUDED_CENTERS)),
        cell(sales, sale, F.lit(1), when=sale.isNotNull() & (sale != 0)),
    ]
    table = build_table(ev, cells, families, logs={"month": "topup_log_"})
    if keep_all:
        return table
    for family in (centers, sales):
        counts = table.block([f for f in table.features if f.startswith(family.prefix)])
        table = FeatureTable(table.vectors.where(F.exists(counts, lambda count: count > 0)), table.features)
    return table


# ---------------------------------------------------------------------------- calls

# Call categories and the prefix of their feature columns.
CALL_FAMILIES = (
    ("province_id", "call_province_"),
    ("sub_item_id", "call_sub_item_"),
    ("bus_type", "call_bus_type_"),
    ("sub_type", "call_sub_type_"),
    ("profile", "call_profile_"),
    ("name", "call_service_"),
    ("item_id", "call_item_"),
    ("tlpc_ttvas", "call_vas_"),
)


def call_features(call_raw: DataFrame, as_of: dt.date = AS_OF) -> FeatureTable:
    """Call spend per month, recency, zero-charge calls and row counts per category label."""
    keep = [c for c, _ in CALL_FAMILIES] + ["total_credit"]
    ev = events(call_raw, FEEDS["call"], *keep).where(
        F.col("sub_id").isNotNull() & (F.col("event_date") < F.lit(as_of))
    )
    month = Family("month", "call_amount_")
    last = Family("last", "call_days_since_last", agg="min", fixed=True)
    zero = Family("zero_total", "call_zero_total_credit", fixed=True)
    categories = [Family(c, p) for c, p in CALL_FAMILIES]
    families = [month, last, zero, *categories]
    cells = [
        cell(month, month_label("month"), F.col("amount")),
        cell(last, None, _days_before(as_of)),
        cell(zero, None, F.lit(1), when=parse_amount(F.col("total_credit")) == 0),
    ]
    cells += [cell(f, F.col(f.name), F.lit(1)) for f in categories]
    return build_table(ev, cells, families, logs={"month": "call_log_"})


# ---------------------------------------------------------------------------- data usage


def data_usage_features(data_raw: DataFrame, as_of: dt.date = AS_OF) -> FeatureTable:
    """Data revenue per month, days since first and last use, zero-volume/revenue rows."""
    ev = events(data_raw, FEEDS["data"], "data").where(
        F.col("sub_id").isNotNull() & (F.col("event_date") < F.lit(as_of))
    )
    month = Family("month", "data_amount_")
    first = Family("first", "data_days_since_first", agg="max", fixed=True)
    last = Family("last", "data_days_since_last", agg="min", fixed=True)
    zero_volume = Family("zero_volume", "data_zero_volume", fixed=True)
    zero_amount = Family("zero_amount", "data_zero_amount", fixed=True)
    families = [month, first, last, zero_volume, zero_amount]
    cells = [
        cell(month, month_label("month"), F.col("amount")),
        cell(first, None, _days_before(as_of)),
        cell(last, None, _days_before(as_of)),
        cell(zero_volume, None, F.lit(1), when=parse_number(F.col("data")) == 0),
        cell(zero_amount, None, F.lit(1), when=F.col("amount") == 0),
    ]
    return build_table(ev, cells, families, logs={"month": "data_log_"})


# ---------------------------------------------------------------------------- activity ages


def last_active_expr(call_last: Column, data_first: Column) -> Column:
    """Call recency when it exceeds the data first-use age, else the default age."""
    return F.when(call_last > data_first, call_last).otherwise(F.lit(DEFAULT_ACTIVITY_AGE))


def days_since_activity_expr(call_last: Column, data_last: Column) -> Column:
    """The smaller of the two recencies present, else the default age."""
    return F.coalesce(F.least(call_last, data_last), F.lit(DEFAULT_ACTIVITY_AGE))


def activity_ages(drops: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """Per subscriber with calls or data use before ``as_of``: the three recencies.

    One aggregation over both feeds, instead of building the two feature tables.
    """
    ev = activity(drops, USAGE_FEEDS).where(F.col("event_date") < F.lit(as_of))
    days = _days_before(as_of)
    return ev.groupBy("sub_id").agg(
        F.min(F.when(F.col("feed") == "call", days)).alias("call_days_since_last"),
        F.max(F.when(F.col("feed") == "data", days)).alias("data_days_since_first"),
        F.min(F.when(F.col("feed") == "data", days)).alias("data_days_since_last"),
    )


def last_active(drops: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    ages = activity_ages(drops, as_of)
    return ages.select(
        "sub_id",
        last_active_expr(F.col("call_days_since_last"), F.col("data_days_since_first"))
        .cast("int")
        .alias("last_active"),
    )


def days_since_activity(drops: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    ages = activity_ages(drops, as_of)
    return ages.select(
        "sub_id",
        days_since_activity_expr(F.col("call_days_since_last"), F.col("data_days_since_last"))
        .cast("int")
        .alias("days_since_activity"),
    )


# ---------------------------------------------------------------------------- profile


def service_column(service: str) -> str:
    return "call_service_" + label_text(service)


def subscriber_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """The four feature families side by side, one row per subscriber in any of them.

    Every table is read once, by full joins, so none is built again for a list of the subscribers.
    Each full join moves and sorts what was joined before, so the narrow tables come first and the widest last.
    Families a subscriber lacks stay null.
    The two other-network call services are merged, and the activity ages added.
    """
    narrow_first = sorted(tables.values(), key=lambda table: len(table.columns))
    joined = reduce(lambda left, right: left.join(right, "sub_id", "full"), narrow_first)
    cols = ["sub_id", *(c for table in tables.values() for c in profile_columns(table))]
    profile = joined.select(*cols)
    a, b = (service_column(s) for s in OTHER_MOBILE_SERVICES)
    profile = merge_features(profile, a, b, "call_service_other_mobile")
    nul = F.lit(None).cast("double")
    call_last = F.col("call_days_since_last") if "call_days_since_last" in cols else nul
    data_first = F.col("data_days_since_first") if "data_days_since_first" in cols else nul
    data_last = F.col("data_days_since_last") if "data_days_since_last" in cols else nul
    return profile.withColumn(
        "last_active", last_active_expr(call_last, data_first).cast("double")
    ).withColumn("days_since_activity", days_since_activity_expr(call_last, data_last).cast("double"))


def call_feature_names(denylist: Iterable[tuple[str, str | None]]) -> list[str]:
    """The call features of raw values, each given as ``(category, value)``, such as ``("vas", "0.0")`` for ``call_vas_00``."""
    return [f"call_{category}_{label_text(value)}" for category, value in denylist]


def profile_columns(profile: DataFrame) -> list[str]:
    return [c for c in profile.columns if c != "sub_id"]


# ---------------------------------------------------------------------------- snapshots

SNAPSHOT_DATES = (dt.date(2022, 12, 1), dt.date(2023, 1, 1), dt.date(2023, 2, 1))


def rolling_feature_snapshots(data_raw: DataFrame, as_ofs=SNAPSHOT_DATES) -> DataFrame:
    """Data-usage features as of each date in ``as_ofs``, stacked.

    Each row is exploded into the snapshots it precedes (at most ``len(as_ofs)`` copies),
    and one aggregation keyed by ``(as_of, sub_id)`` computes every snapshot.
    """
    ev = events(data_raw, FEEDS["data"], "data").where(
        F.col("sub_id").isNotNull() & F.col("event_date").isNotNull()
    )
    dates = F.array(*[F.lit(d) for d in as_ofs])
    exploded = ev.select(
        "sub_id",
        "event_date",
        "month",
        "amount",
        "data",
        F.explode(F.filter(dates, lambda d: d > F.col("event_date"))).alias("as_of"),
    )
    days = F.datediff(F.col("as_of"), F.col("event_date"))
    last_month = F.add_months(F.col("as_of"), -1)
    out = exploded.groupBy("as_of", "sub_id").agg(
        F.coalesce(F.sum(F.when(F.col("month") == last_month, F.col("amount"))), F.lit(0))
        .cast("bigint")
        .alias("data_amount_last_month"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("data_amount_total"),
        F.max(days).cast("int").alias("data_days_since_first"),
        F.min(days).cast("int").alias("data_days_since_last"),
        F.count_if(parse_number(F.col("data")) == 0).cast("bigint").alias("data_zero_volume"),
        F.count_if(F.col("amount") == 0).cast("bigint").alias("data_zero_amount"),
    )
    return out


# ---------------------------------------------------------------------------- upsert


def upsert(stored: DataFrame, updates: DataFrame, key: str = "sub_id") -> DataFrame:
    """Rows of ``updates`` replace stored rows with the same key; other stored rows stay.

    Columns are the union of both; cells a row lacks are 0.  Applying the same updates again
    gives the same table.
    """
    kept = stored.join(updates.select(key), key, "left_anti")
    merged = updates.unionByName(kept, allowMissingColumns=True)
    features = [c for c in merged.columns if c != key]
    return merged.fillna(0.0, subset=features)


# ---------------------------------------------------------------------------- profile stats


def profile_summary_stats(profile: DataFrame) -> DataFrame:
    """Per numeric profile column: non-null cells, zeros, min, max, mean and sample stddev."""
    long = unpivot_features(profile, profile_columns(profile))
    return long.groupBy(F.col("feature").alias("column")).agg(
        F.count("value").alias("non_null"),
        F.count_if(F.col("value") == 0).cast("bigint").alias("zeros"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )


def feature_sparsity(profile: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Per profile column: subscribers with a non-zero value, their share, and a prune flag.

    A column set for fewer than ``min_share`` of the subscribers carries little signal and is a
    candidate for :func:`mobilytics.functions.columns.prune_columns`.  Null cells (a family the
    subscriber lacks) count as zero.
    """
    long = unpivot_features(profile, profile_columns(profile))
    per = long.groupBy("feature").agg(
        F.count_if(F.col("value") != 0).alias("non_zero"), F.count(F.lit(1)).alias("subscribers")
    )
    share = F.col("non_zero") / F.col("subscribers")
    return per.select(
        "feature",
        F.col("non_zero").cast("bigint"),
        F.col("subscribers").cast("bigint"),
        share.cast("double").alias("share"),
        (share < F.lit(min_share)).alias("rare"),
    )


def sample_subscribers(profile: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Subscribers chosen independently with probability ``fraction`` by a hash of id and seed."""
    bucket = F.pmod(F.xxhash64(F.col("sub_id"), F.lit(seed)), F.lit(1_000_000))
    return profile.where(bucket < F.lit(int(round(fraction * 1_000_000))))


# ----------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw drops stating what the activity ages return (used by tests).

_AGES_SQL = f"""WITH {EVENTS_SQL},
a AS (SELECT sub_id, MIN(DATE '2023-01-01' - event_date) FILTER (WHERE feed = 'call') AS cl,
  MAX(DATE '2023-01-01' - event_date) FILTER (WHERE feed = 'data') AS df,
  MIN(DATE '2023-01-01' - event_date) FILTER (WHERE feed = 'data') AS dl
  FROM all_ev WHERE feed IN ('call','data') AND sub_id IS NOT NULL AND event_date < DATE '2023-01-01' GROUP BY sub_id)"""

LAST_ACTIVE_SQL = _AGES_SQL + """
SELECT sub_id, (CASE WHEN cl > df THEN cl ELSE 60 END)::INTEGER AS last_active FROM a"""

DAYS_SINCE_ACTIVITY_SQL = _AGES_SQL + """
SELECT sub_id, COALESCE(LEAST(cl, dl), 60)::INTEGER AS days_since_activity FROM a"""

ROLLING_FEATURE_SNAPSHOTS_SQL = f"""WITH {EVENTS_SQL},
d AS (SELECT * FROM (VALUES (DATE '2022-12-01'), (DATE '2023-01-01'), (DATE '2023-02-01')) t(as_of)),
e AS (SELECT d.as_of, x.sub_id, x.event_date, x.amount, x.data FROM data_ev x JOIN d ON x.event_date < d.as_of
      WHERE x.sub_id IS NOT NULL AND x.event_date IS NOT NULL)
SELECT as_of, sub_id,
  COALESCE(SUM(amount) FILTER (WHERE date_trunc('month', event_date) = as_of - INTERVAL 1 MONTH), 0)::BIGINT AS data_amount_last_month,
  COALESCE(SUM(amount), 0)::BIGINT AS data_amount_total,
  MAX(as_of - event_date)::INTEGER AS data_days_since_first, MIN(as_of - event_date)::INTEGER AS data_days_since_last,
  COUNT(*) FILTER (WHERE ({sqlv.number('data')}) = 0)::BIGINT AS data_zero_volume,
  COUNT(*) FILTER (WHERE amount = 0)::BIGINT AS data_zero_amount
FROM e GROUP BY as_of, sub_id"""

_CALL_ROWS_SQL = f"""SELECT sub_id, {sqlv.drop_date('issue_date')} AS d, {sqlv.amount('credit')} AS amount,
  {sqlv.amount('total_credit')} AS tc, province_id, sub_item_id, bus_type, sub_type, profile, name, item_id, tlpc_ttvas
  FROM call_drops"""

_CALL_CELLS_SQL = f"""WITH c AS (SELECT * FROM ({_CALL_ROWS_SQL}) WHERE sub_id IS NOT NULL AND d < DATE 'AS_OF')
SELECT sub_id, 'call_amount_' || strftime(d, '%Y_%m') AS feature, amount AS v, 'sum' AS k FROM c
UNION ALL SELECT sub_id, 'call_days_since_last', DATE 'AS_OF' - d, 'min' FROM c
UNION ALL SELECT sub_id, 'call_zero_total_credit', CASE WHEN tc = 0 THEN 1 ELSE 0 END, 'sum' FROM c
""" + "".join(
    f"UNION ALL SELECT sub_id, '{p}' || {sqlv.label(col)}, 1, 'sum' FROM c\n" for col, p in CALL_FAMILIES
)

_CALL_FEATURES_TEMPLATE = f"""WITH {sqlv.dense_features(
    _CALL_CELLS_SQL,
    f"SELECT DISTINCT sub_id FROM ({_CALL_ROWS_SQL}) WHERE sub_id IS NOT NULL AND d < DATE 'AS_OF'",
    ["call_days_since_last", "call_zero_total_credit"],
    {"call_amount_": "call_log_"},
)}
SELECT sub_id, feature, value FROM long"""


def call_features_sql(as_of: dt.date) -> str:
    return _CALL_FEATURES_TEMPLATE.replace("AS_OF", as_of.isoformat())


CALL_FEATURES_SQL = call_features_sql(AS_OF)

_DATA_ROWS_SQL = f"""SELECT CASE WHEN period = 'T012023' THEN id_hashed ELSE sub_id_hashed END AS sub_id,
  {sqlv.drop_date('issue_date', "period = 'T112022'")} AS d, {sqlv.amount('doanhthu')} AS amount, ({sqlv.number('data')}) AS vol
  FROM data_drops"""

_DATA_CELLS_SQL = f"""WITH c AS (SELECT * FROM ({_DATA_ROWS_SQL}) WHERE sub_id IS NOT NULL AND d < DATE '2023-01-01')
SELECT sub_id, 'data_amount_' || strftime(d, '%Y_%m') AS feature, amount AS v, 'sum' AS k FROM c
UNION ALL SELECT sub_id, 'data_days_since_first', DATE '2023-01-01' - d, 'max' FROM c
UNION ALL SELECT sub_id, 'data_days_since_last', DATE '2023-01-01' - d, 'min' FROM c
UNION ALL SELECT sub_id, 'data_zero_volume', CASE WHEN vol = 0 THEN 1 ELSE 0 END, 'sum' FROM c
UNION ALL SELECT sub_id, 'data_zero_amount', CASE WHEN amount = 0 THEN 1 ELSE 0 END, 'sum' FROM c"""

DATA_USAGE_FEATURES_SQL = f"""WITH {sqlv.dense_features(
    _DATA_CELLS_SQL,
    f"SELECT DISTINCT sub_id FROM ({_DATA_ROWS_SQL}) WHERE sub_id IS NOT NULL AND d < DATE '2023-01-01'",
    ["data_days_since_first", "data_days_since_last", "data_zero_volume", "data_zero_amount"],
    {"data_amount_": "data_log_"},
)}
SELECT sub_id, feature, value FROM long"""

_TOPUP_ROWS_SQL = f"""SELECT sub_id_hashed AS sub_id, {sqlv.drop_date('refill_datetime')} AS d, {sqlv.amount('refill_amount')} AS amount,
  cen_code, {sqlv.amount('sale_info')} AS sale FROM topup_drops"""

_TOPUP_CELLS_SQL = f"""WITH c AS (SELECT * FROM ({_TOPUP_ROWS_SQL}) WHERE sub_id IS NOT NULL AND d < DATE '2023-01-01')
SELECT sub_id, 'topup_amount_' || strftime(d, '%Y_%m') AS feature, amount AS v, 'sum' AS k FROM c
UNION ALL SELECT sub_id, 'topup_days_since_last', DATE '2023-01-01' - d, 'min' FROM c
UNION ALL SELECT sub_id, 'topup_center_' || {sqlv.label('cen_code')}, 1, 'sum' FROM c
  WHERE cen_code IS NOT NULL AND cen_code NOT IN ('*KXD', 'TT1', 'TT4', 'TT5', 'TT6', 'TT7')
UNION ALL SELECT sub_id, 'topup_sale_' || sale::VARCHAR, 1, 'sum' FROM c WHERE sale IS NOT NULL AND sale <> 0"""

_TOPUP_SUBS_SQL = f"SELECT DISTINCT sub_id FROM ({_TOPUP_ROWS_SQL}) WHERE sub_id IS NOT NULL AND d < DATE '2023-01-01'"

TOPUP_FEATURES_KEEP_ALL_SQL = f"""WITH {sqlv.dense_features(
    _TOPUP_CELLS_SQL, _TOPUP_SUBS_SQL, ["topup_days_since_last"], {"topup_amount_": "topup_log_"}
)}
SELECT sub_id, feature, value FROM long"""

TOPUP_FEATURES_SQL = f"""WITH {sqlv.dense_features(
    _TOPUP_CELLS_SQL, _TOPUP_SUBS_SQL, ["topup_days_since_last"], {"topup_amount_": "topup_log_"}
)},
both_kinds AS (SELECT sub_id FROM cells GROUP BY sub_id
  HAVING COUNT(*) FILTER (WHERE starts_with(feature, 'topup_center_')) > 0
     AND COUNT(*) FILTER (WHERE starts_with(feature, 'topup_sale_')) > 0)
SELECT sub_id, feature, value FROM long WHERE sub_id IN (SELECT sub_id FROM both_kinds)"""

_REG_CELLS_SQL = f"""WITH c AS (PV)
SELECT sub_id, 'reg_amount_' || strftime(reg_month, '%Y_%m') AS feature, amount AS v, 'sum' AS k FROM c
UNION ALL SELECT sub_id, 'reg_channel_' || {sqlv.label('channel')}, 1, 'sum' FROM c
  WHERE channel IS NOT NULL AND channel NOT IN ('TEST', 'BILLING', 'BILLING_SMS')
UNION ALL SELECT sub_id, 'reg_cycle_' || {sqlv.label('billing_cycle')}, active, 'sum' FROM c
UNION ALL SELECT sub_id, 'reg_amount_inactive', amount, 'sum' FROM c WHERE active = 0
UNION ALL SELECT sub_id, 'reg_amount_active', amount, 'sum' FROM c WHERE active = 1
UNION ALL SELECT sub_id, 'reg_zero_amount', 1, 'sum' FROM c WHERE amount = 0
UNION ALL SELECT sub_id, 'reg_type_' || {sqlv.label('package_type')}, 1, 'sum' FROM c"""


def _registration_features_sql(validity_sql: str) -> str:
    cells = _REG_CELLS_SQL.replace("(PV)", f"({validity_sql})")
    body = sqlv.dense_features(
        cells,
        f"SELECT DISTINCT sub_id FROM ({validity_sql})",
        ["reg_amount_inactive", "reg_amount_active", "reg_zero_amount"],
        {"reg_amount_": "reg_log_"},
    )
    return f"""WITH {body},
reg_long AS (SELECT sub_id, feature, value FROM long WHERE feature NOT IN ('reg_log_inactive', 'reg_log_active')
  UNION ALL SELECT sub_id, 'reg_log_inactive', CASE WHEN value > -1 THEN log10(value + 1) ELSE 0 END FROM dense WHERE feature = 'reg_amount_inactive'
  UNION ALL SELECT sub_id, 'reg_log_active', CASE WHEN value > -1 THEN log10(value + 1) ELSE 0 END FROM dense WHERE feature = 'reg_amount_active')
SELECT sub_id, feature, value FROM reg_long"""


def _registration_validity_sql() -> str:
    from mobilytics.operators.packages import PACKAGE_VALIDITY_SQL

    return PACKAGE_VALIDITY_SQL


REGISTRATION_FEATURES_SQL = _registration_features_sql(_registration_validity_sql())

_SAO_MAI, _BINH_MINH = (service_column(s) for s in OTHER_MOBILE_SERVICES)

SUBSCRIBER_ENRICHMENT_SQL = f"""WITH
reg AS ({REGISTRATION_FEATURES_SQL}),
topup AS ({TOPUP_FEATURES_KEEP_ALL_SQL}),
calls AS ({CALL_FEATURES_SQL}),
data AS ({DATA_USAGE_FEATURES_SQL}),
fam AS (SELECT 'reg' AS f, * FROM reg UNION ALL SELECT 'topup', * FROM topup
        UNION ALL SELECT 'call', * FROM calls UNION ALL SELECT 'data', * FROM data),
subs AS (SELECT DISTINCT sub_id FROM fam),
fnames AS (SELECT DISTINCT f, feature FROM fam),
cells AS (SELECT s.sub_id, n.feature, x.value FROM subs s CROSS JOIN fnames n
          LEFT JOIN fam x ON x.sub_id = s.sub_id AND x.feature = n.feature),
per_sub AS (SELECT sub_id,
  MAX(value) FILTER (WHERE feature = '{_SAO_MAI}') + MAX(value) FILTER (WHERE feature = '{_BINH_MINH}') AS other_mobile,
  MAX(value) FILTER (WHERE feature = 'call_days_since_last') AS cl,
  MAX(value) FILTER (WHERE feature = 'data_days_since_first') AS df,
  MAX(value) FILTER (WHERE feature = 'data_days_since_last') AS dl FROM cells GROUP BY sub_id)
SELECT sub_id, feature, value FROM cells WHERE feature NOT IN ('{_SAO_MAI}', '{_BINH_MINH}')
UNION ALL SELECT sub_id, 'call_service_other_mobile', other_mobile FROM per_sub
UNION ALL SELECT sub_id, 'last_active', CASE WHEN cl > df THEN cl ELSE 60 END::DOUBLE FROM per_sub
UNION ALL SELECT sub_id, 'days_since_activity', COALESCE(LEAST(cl, dl), 60)::DOUBLE FROM per_sub"""

PROFILE_SUMMARY_STATS_SQL = f"""WITH p AS ({SUBSCRIBER_ENRICHMENT_SQL})
SELECT feature AS "column", COUNT(value)::BIGINT AS non_null, COUNT(*) FILTER (WHERE value = 0)::BIGINT AS zeros,
  MIN(value) AS min, MAX(value) AS max, AVG(value) AS mean, STDDEV_SAMP(value) AS stddev FROM p GROUP BY feature"""

FEATURE_SPARSITY_REPORT_SQL = f"""WITH p AS ({SUBSCRIBER_ENRICHMENT_SQL})
SELECT feature, COUNT(*) FILTER (WHERE value <> 0)::BIGINT AS non_zero, COUNT(*)::BIGINT AS subscribers,
  (COUNT(*) FILTER (WHERE value <> 0))::DOUBLE / COUNT(*) AS share,
  (COUNT(*) FILTER (WHERE value <> 0))::DOUBLE / COUNT(*) < 0.001 AS rare FROM p GROUP BY feature"""

FEATURE_STORE_EXPORT_SQL = f"""WITH p AS ({SUBSCRIBER_ENRICHMENT_SQL}),
kept AS (SELECT feature FROM p GROUP BY feature HAVING (COUNT(*) FILTER (WHERE value <> 0))::DOUBLE / COUNT(*) >= 0.001)
SELECT sub_id, 'subscriber_' || feature AS feature, value FROM p JOIN kept USING (feature)"""

INCREMENTAL_PROFILE_UPSERT_SQL = f"""WITH
old AS ({call_features_sql(dt.date(2022, 12, 1))}),
new AS ({call_features_sql(AS_OF)}),
names AS (SELECT DISTINCT feature FROM old UNION SELECT DISTINCT feature FROM new),
new_subs AS (SELECT DISTINCT sub_id FROM new),
old_only AS (SELECT DISTINCT sub_id FROM old WHERE sub_id NOT IN (SELECT sub_id FROM new_subs))
SELECT s.sub_id, n.feature, COALESCE(x.value, 0)::DOUBLE AS value FROM new_subs s CROSS JOIN names n
  LEFT JOIN new x ON x.sub_id = s.sub_id AND x.feature = n.feature
UNION ALL SELECT s.sub_id, n.feature, COALESCE(x.value, 0)::DOUBLE FROM old_only s CROSS JOIN names n
  LEFT JOIN old x ON x.sub_id = s.sub_id AND x.feature = n.feature"""

PRUNED_PROFILE_SQL = f"""SELECT * FROM ({SUBSCRIBER_ENRICHMENT_SQL}) WHERE feature NOT IN (
  'call_province_null', 'call_province_1', 'call_sub_item_null', 'call_bus_type_null', 'call_bus_type_gov', 'call_sub_type_null',
  'call_item_3', 'call_item_4', 'call_item_8', 'call_item_12', 'call_item_13', 'call_vas_null', 'call_vas_00')"""
