"""The five activity feeds and how their raw drops become typed events.

A raw drop is the text extract of one feed for one month, named by ``period`` (``T112022`` is
November 2022).  Two kinds of drift are handled here, once, so every job agrees:

* the data feed renamed its subscriber column to ``id_hashed`` in the January drop;
* the November data drop wrote ISO dates, the others ``dd-MMM-yy``.

:func:`consolidate` keeps every raw column as text and only parses the event date;
:func:`events` adds the typed columns reports and features use: ``sub_id``,
``event_date``, ``month`` and ``amount``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilytics.functions.parse import month_start, parse_amount, parse_drop_date


@dataclass(frozen=True)
class Feed:
    """Static description of one activity feed."""

    name: str  # short name used in reports: reg, topup, call, data, cancel
    table: str  # raw drop table name
    date_col: str  # event date text column
    key_col: str  # subscriber column
    amount_col: str | None  # main money column, if any
    columns: tuple[str, ...]  # consolidated column order
    renamed_key: str | None = None  # key column name used by drops listed below
    renamed_key_periods: tuple[str, ...] = ()
    iso_date_periods: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    def month_of_period(self, period: Column) -> Column:
        """First day of the month a drop is named for (``T112022`` is 2022-11-01)."""
        return F.try_to_date(F.substring(period, 2, 6), "MMyyyy")


REG = Feed(
    name="reg",
    table="reg_drops",
    date_col="reg_datetime",
    key_col="sub_id_hashed",
    amount_col="charge_price",
    columns=("period", "sub_id_hashed", "code", "reg_datetime", "charge_price", "reg_code"),
)
TOPUP = Feed(
    name="topup",
    table="topup_drops",
    date_col="refill_datetime",
    key_col="sub_id_hashed",
    amount_col="refill_amount",
    columns=(
        "period",
        "sub_id_hashed",
        "refill_datetime",
        "refill_amount",
        "cen_code",
        "sale_info",
    ),
)
CALL = Feed(
    name="call",
    table="call_drops",
    date_col="issue_date",
    key_col="sub_id",
    amount_col="credit",
    columns=(
        "period",
        "sub_id",
        "issue_date",
        "credit",
        "total_credit",
        "province_id",
        "sub_item_id",
        "bus_type",
        "sub_type",
        "profile",
        "name",
        "item_id",
        "tlpc_ttvas",
    ),
)
DATA = Feed(
    name="data",
    table="data_drops",
    date_col="issue_date",
    key_col="sub_id_hashed",
    amount_col="doanhthu",
    columns=("period", "sub_id_hashed", "issue_date", "doanhthu", "data"),
    renamed_key="id_hashed",
    renamed_key_periods=("T012023",),
    iso_date_periods=("T112022",),
)
CANCEL = Feed(
    name="cancel",
    table="cancel_drops",
    date_col="cancel_datetime",
    key_col="sub_id_hashed",
    amount_col=None,
    columns=("period", "sub_id_hashed", "code", "cancel_datetime", "cancel_code", "is_auto"),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (REG, TOPUP, CALL, DATA, CANCEL)}
ACTIVITY_FEEDS = ("reg", "topup", "call", "data")
USAGE_FEEDS = ("call", "data")


def feed(name: str) -> Feed:
    """Look a feed up by its short name (``reg``) or its drop table (``reg_drops``)."""
    if name in FEEDS:
        return FEEDS[name]
    for f in FEEDS.values():
        if f.table == name:
            return f
    raise KeyError(name)


def subscriber(raw: DataFrame, f: Feed) -> Column:
    """The subscriber of a raw row, following the feed's key rename by period."""
    key = F.col(f.key_col)
    if f.renamed_key and f.renamed_key in raw.columns:
        renamed = F.col("period").isin(*f.renamed_key_periods)
        return F.when(renamed, F.col(f.renamed_key)).otherwise(key)
    return key


def event_date(f: Feed) -> Column:
    """The parsed event date of a raw row."""
    iso = F.col("period").isin(*f.iso_date_periods) if f.iso_date_periods else False
    return parse_drop_date(F.col(f.date_col), iso)


def consolidate(raw: DataFrame, f: Feed) -> DataFrame:
    """One feed's drops as one table: key harmonized, event date parsed, other text as is.

    Columns are selected by name, so a drop whose columns arrive in another order lines up.
    """
    exprs = []
    for c in f.columns:
        if c == f.key_col:
            exprs.append(subscriber(raw, f).alias(c))
        elif c == f.date_col:
            exprs.append(event_date(f).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs)


def events(raw: DataFrame, f: Feed, *keep: str) -> DataFrame:
    """Typed events of a feed: ``sub_id``, ``event_date``, ``month``, ``amount`` plus ``keep``.

    ``amount`` is the feed's main money column under the amount rule (null for feeds without
    one).  Null subscribers are kept here; callers that count subscribers drop them.
    """
    date = event_date(f)
    amount = parse_amount(F.col(f.amount_col)) if f.amount_col else F.lit(None).cast("int")
    cols = [
        subscriber(raw, f).alias("sub_id"),
        date.alias("event_date"),
        month_start(date).alias("month"),
        amount.alias("amount"),
        F.col("period"),
    ]
    cols += [F.col(k) for k in keep if k not in ("period",)]
    return raw.select(*cols)


def activity(
    drops: dict[str, DataFrame],
    names: tuple[str, ...] | list[str],
    *,
    dated: bool = True,
    subscribed: bool = True,
) -> DataFrame:
    """Union of typed events of several feeds: ``feed, sub_id, event_date, month, amount``.

    ``dated`` drops rows without a parsed date; ``subscribed`` drops rows without a
    subscriber.  The filters sit directly above the scans, so Catalyst prunes every column
    the caller does not use.
    """
    frames = []
    for n in names:
        ev = events(drops[n], FEEDS[n]).select(
            F.lit(n).alias("feed"), "sub_id", "event_date", "month", "amount"
        )
        if dated:
            ev = ev.where(F.col("event_date").isNotNull())
        if subscribed:
            ev = ev.where(F.col("sub_id").isNotNull())
        frames.append(ev)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
