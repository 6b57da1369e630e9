"""From raw monthly drops to consolidated and typed feed tables.

* :func:`consolidate_feed` unions a feed's drops by column name, harmonizes the renamed key
  and parses the event date; every other column stays text.  Nothing is dropped.
* :func:`drop_intake`, :func:`date_quarantine` and :func:`reconcile` report what each
  drop contributed, which rows lack a usable date, and whether a written table still holds
  exactly the drops' rows and money.
* :func:`layout_fields` and :func:`apply_layout` turn a requested field layout (a
  ``field_specs`` row) into a typed table whose field descriptions travel as metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilytics.functions.parse import parse_amount, parse_boolean, parse_number
from mobilytics.plans.feeds import Feed, consolidate, event_date
from mobilytics.plans.sql_views import EVENTS_SQL, amount, drop_date, number

consolidate_feed = consolidate


def drop_intake(raw: DataFrame, written: DataFrame, f: Feed) -> DataFrame:
    """Per drop: rows read, rows written, rows without a date and rows without a subscriber.

    ``written`` is the consolidated table as stored, so ``rows_out`` counts what landed.
    """
    rows_in = raw.groupBy("period").agg(F.count(F.lit(1)).alias("rows_in"))
    out = written.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col(f.date_col).isNull()).alias("null_dates"),
        F.count_if(F.col(f.key_col).isNull()).alias("no_subscriber"),
    )
    joined = rows_in.join(out, "period", "full")
    return joined.select(
        F.lit(f.table).alias("feed"),
        "period",
        F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out"),
        F.coalesce("null_dates", F.lit(0)).cast("bigint").alias("null_dates"),
        F.coalesce("no_subscriber", F.lit(0)).cast("bigint").alias("no_subscriber"),
    )


def date_quarantine(raw: DataFrame, f: Feed) -> DataFrame:
    """Rows whose event date is missing or unparseable, with the reason and the row's text.

    ``row_text`` joins the row's other columns in table order with ``|`` (nulls empty).
    """
    date = event_date(f)
    text = F.col(f.date_col)
    others = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in raw.columns if c != f.date_col]
    reason = F.when(text.isNull() | (F.trim(text) == ""), "missing").otherwise("unparseable")
    return raw.where(date.isNull()).select(
        F.lit(f.table).alias("feed"),
        "period",
        text.alias("raw_date"),
        reason.alias("reason"),
        F.concat_ws("|", *others).alias("row_text"),
    )


def clean_rows(raw: DataFrame, f: Feed) -> DataFrame:
    """The rows with a usable event date, consolidated."""
    return consolidate(raw.where(event_date(f).isNotNull()), f)


def reconcile(raw: DataFrame, written: DataFrame, f: Feed) -> DataFrame:
    """Rows and main amount per drop, raw versus consolidated, and whether both agree."""

    def totals(df: DataFrame, suffix: str) -> DataFrame:
        amount = (
            F.sum(parse_amount(F.col(f.amount_col))) if f.amount_col else F.lit(None).cast("long")
        )
        return df.groupBy("period").agg(
            F.count(F.lit(1)).alias(f"rows_{suffix}"), amount.cast("bigint").alias(f"amount_{suffix}")
        )

    joined = totals(raw, "raw").join(totals(written, "consolidated"), "period", "full")
    ok = F.coalesce(F.col("rows_raw"), F.lit(0)).eqNullSafe(
        F.coalesce(F.col("rows_consolidated"), F.lit(0))
    ) & F.col("amount_raw").eqNullSafe(F.col("amount_consolidated"))
    return joined.select(
        F.lit(f.table).alias("feed"),
        "period",
        F.coalesce("rows_raw", F.lit(0)).cast("bigint").alias("rows_raw"),
        F.coalesce("rows_consolidated", F.lit(0)).cast("bigint").alias("rows_consolidated"),
        "amount_raw",
        "amount_consolidated",
        ok.alias("ok"),
    )


# Type names a field layout may request, matched ignoring case; anything else is text.
LAYOUT_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "FLOAT": T.FloatType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
}


def resolve_type(type_name: str | None) -> T.DataType:
    return LAYOUT_TYPES.get((type_name or "").strip().upper(), T.StringType())


def layout_fields(fields: list) -> list[tuple[str, T.DataType, str]]:
    """``(name, type, description)`` for each descriptor, in layout order.

    A descriptor names its field with ``name`` (else ``fieldname``) and its type with
    ``typ`` (else ``datatype``).
    """
    out = []
    for d in fields:
        d = d.asDict() if hasattr(d, "asDict") else dict(d)
        name = d.get("name") if d.get("name") is not None else d.get("fieldname")
        type_name = d.get("typ") if d.get("typ") is not None else d.get("datatype")
        out.append((name, resolve_type(type_name), d.get("description") or ""))
    return out


def cast_to(col, dtype: T.DataType, f: Feed | None = None, name: str | None = None):
    """Cast a text column to a layout type with the feeds' parsing rules."""
    if isinstance(dtype, T.IntegerType):
        return parse_amount(col)
    if isinstance(dtype, T.FloatType):
        return parse_number(col).cast("float")
    if isinstance(dtype, T.BooleanType):
        return parse_boolean(col)
    if isinstance(dtype, T.DateType):
        if f is not None and name == f.date_col:
            return event_date(f)
        from mobilytics.functions.parse import parse_drop_date

        return parse_drop_date(col)
    return col.cast("string")


def layout_columns(raw: DataFrame, fields: list, f: Feed | None = None) -> dict:
    """``name -> (typed expression, description)`` for the layout fields the table has."""
    out = {}
    for name, dtype, desc in layout_fields(fields):
        if name in raw.columns and name not in out:
            out[name] = (cast_to(F.col(name), dtype, f, name), desc)
    return out


def apply_layout(raw: DataFrame, fields: list, f: Feed | None = None) -> DataFrame:
    """Type the columns a layout names (others stay text), keeping descriptions as metadata.

    Columns keep the table's order; layout fields the table lacks are ignored.
    """
    typed = layout_columns(raw, fields, f)
    cols = []
    for c in raw.columns:
        if c in typed:
            expr, desc = typed[c]
            cols.append(expr.alias(c, metadata={"description": desc}))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def layout_report(spec_id: str, table: str, raw: DataFrame, fields: list, f: Feed | None):
    """Per field: resolved type, presence, and non-null values before and after loading.

    The table is loaded with :func:`apply_layout` next to its given values, and one aggregation
    counts both. A layout that names a field again is loaded again for it, with its later type.
    """
    resolved = layout_fields(fields)
    present = [name in raw.columns for name, _, _ in resolved]
    loads: list[dict[str, int]] = []  # per load: the place in the layout of each field
    for place, (name, _, _) in enumerate(resolved):
        if present[place]:
            free = next((load for load in loads if name not in load), None)
            if free is None:
                loads.append(free := {})
            free[name] = place
    counts = {}
    given = raw.select("*", F.struct("*").alias("_given"))
    for load in loads:
        loaded = apply_layout(given, [fields[place] for place in load.values()], f)
        sums = [F.count(loaded["_given"][name]).alias(f"in_{place}") for name, place in load.items()]
        sums += [F.count(loaded[name]).alias(f"out_{place}") for name, place in load.items()]
        counts |= loaded.agg(*sums).first().asDict()
    return [
        (
            spec_id,
            table,
            place + 1,
            name,
            dtype.simpleString(),
            present[place],
            counts.get(f"in_{place}", 0),
            counts.get(f"out_{place}", 0),
        )
        for place, (name, dtype, _) in enumerate(resolved)
    ]


LAYOUT_REPORT_SCHEMA = (
    "spec_id string, table_name string, position int, field string, spark_type string, "
    "present boolean, non_null_in bigint, non_null_out bigint"
)


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (ascending, nulls last)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


__all__ = [
    "consolidate_feed",
    "drop_intake",
    "date_quarantine",
    "clean_rows",
    "reconcile",
    "layout_fields",
    "apply_layout",
    "layout_report",
    "preview",
]



def common_rows(consolidated: DataFrame, f: Feed) -> DataFrame:
    """The rows of a consolidated feed in the shape that all feeds share; other columns as a list of texts."""
    rest = [F.col(c) for c in f.columns if c not in ("period", f.key_col, f.date_col)]
    return consolidated.select(
        F.lit(f.table).alias("feed"), "period", F.col(f.key_col).alias("sub_id"), F.col(f.date_col).alias("event_date"), F.array(*rest).alias("other_values")
    )


# ----------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw drops stating what consolidation returns (used by tests).

CONSOLIDATE_REGISTRATIONS_SQL = f"""SELECT period, sub_id_hashed, code, {drop_date('reg_datetime')} AS reg_datetime,
  charge_price, reg_code FROM reg_drops"""

CONSOLIDATE_TOPUPS_SQL = f"""SELECT period, sub_id_hashed, {drop_date('refill_datetime')} AS refill_datetime,
  refill_amount, cen_code, sale_info FROM topup_drops"""

CONSOLIDATE_CALLS_SQL = f"""SELECT period, sub_id, {drop_date('issue_date')} AS issue_date, credit, total_credit,
  province_id, sub_item_id, bus_type, sub_type, profile, name, item_id, tlpc_ttvas FROM call_drops"""

CONSOLIDATE_DATA_USAGE_SQL = f"""SELECT period, CASE WHEN period = 'T012023' THEN id_hashed ELSE sub_id_hashed END AS sub_id_hashed,
  {drop_date('issue_date', "period = 'T112022'")} AS issue_date, doanhthu, data FROM data_drops"""

CONSOLIDATE_CANCELLATIONS_SQL = f"""SELECT period, sub_id_hashed, code, {drop_date('cancel_datetime')} AS cancel_datetime,
  cancel_code, is_auto FROM cancel_drops"""

MONTHLY_DROP_CONSOLIDATION_SQL = f"""WITH {EVENTS_SQL},
tagged AS (SELECT 'reg_drops' AS feed, period, {drop_date('reg_datetime')} AS d, sub_id_hashed AS s FROM reg_drops
  UNION ALL SELECT 'topup_drops', period, {drop_date('refill_datetime')}, sub_id_hashed FROM topup_drops
  UNION ALL SELECT 'call_drops', period, {drop_date('issue_date')}, sub_id FROM call_drops
  UNION ALL SELECT 'data_drops', period, {drop_date('issue_date', "period = 'T112022'")},
    CASE WHEN period = 'T012023' THEN id_hashed ELSE sub_id_hashed END FROM data_drops
  UNION ALL SELECT 'cancel_drops', period, {drop_date('cancel_datetime')}, sub_id_hashed FROM cancel_drops)
SELECT feed, period, COUNT(*)::BIGINT AS rows_in, COUNT(*)::BIGINT AS rows_out,
  COUNT(*) FILTER (WHERE d IS NULL)::BIGINT AS null_dates, COUNT(*) FILTER (WHERE s IS NULL)::BIGINT AS no_subscriber
FROM tagged GROUP BY feed, period"""

# Date column and its parse per drop table, for the statements below.
_DATES = {
    "reg_drops": ("reg_datetime", "FALSE"),
    "topup_drops": ("refill_datetime", "FALSE"),
    "call_drops": ("issue_date", "FALSE"),
    "data_drops": ("issue_date", "period = 'T112022'"),
    "cancel_drops": ("cancel_datetime", "FALSE"),
}

# Raw column order per drop table (the order ``row_text`` joins them in).
_RAW_COLUMNS = {
    "reg_drops": ("period", "sub_id_hashed", "code", "reg_datetime", "charge_price", "reg_code"),
    "topup_drops": ("period", "sub_id_hashed", "refill_datetime", "refill_amount", "cen_code", "sale_info"),
    "call_drops": ("period", "sub_id", "issue_date", "credit", "total_credit", "province_id", "sub_item_id",
                   "bus_type", "sub_type", "profile", "name", "item_id", "tlpc_ttvas"),
    "data_drops": ("period", "sub_id_hashed", "id_hashed", "issue_date", "doanhthu", "data"),
    "cancel_drops": ("period", "sub_id_hashed", "code", "cancel_datetime", "cancel_code", "is_auto"),
}

DATE_PARSE_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, period, {d} AS raw_date,
  CASE WHEN {d} IS NULL OR trim({d}) = '' THEN 'missing' ELSE 'unparseable' END AS reason,
  concat_ws('|', {", ".join(f"COALESCE({c}, '')" for c in _RAW_COLUMNS[t] if c != d)}) AS row_text
  FROM {t} WHERE ({drop_date(d, iso)}) IS NULL"""
    for t, (d, iso) in _DATES.items()
)

_MAIN_AMOUNT = {"reg_drops": "charge_price", "topup_drops": "refill_amount", "call_drops": "credit",
                "data_drops": "doanhthu", "cancel_drops": None}

FEED_RECONCILIATION_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, period, COUNT(*)::BIGINT AS rows_raw, COUNT(*)::BIGINT AS rows_consolidated,
  {f"SUM({amount(a)})::BIGINT" if a else "NULL::BIGINT"} AS amount_raw,
  {f"SUM({amount(a)})::BIGINT" if a else "NULL::BIGINT"} AS amount_consolidated, TRUE AS ok FROM {t} GROUP BY period"""
    for t, a in _MAIN_AMOUNT.items()
)

TYPED_CALLS_SQL = f"""SELECT period, sub_id, {drop_date('issue_date')} AS issue_date, {amount('credit')} AS credit,
  {amount('total_credit')} AS total_credit, {amount('province_id')} AS province_id, sub_item_id, bus_type, sub_type,
  profile, name, {amount('item_id')} AS item_id, ({number('tlpc_ttvas')})::FLOAT AS tlpc_ttvas FROM call_drops"""

FEED_PREVIEW_SQL = f"""SELECT * FROM ({CONSOLIDATE_CALLS_SQL}) ORDER BY sub_id NULLS LAST, issue_date NULLS LAST,
  period NULLS LAST, credit NULLS LAST, total_credit NULLS LAST, province_id NULLS LAST, sub_item_id NULLS LAST,
  bus_type NULLS LAST, sub_type NULLS LAST, profile NULLS LAST, name NULLS LAST, item_id NULLS LAST,
  tlpc_ttvas NULLS LAST LIMIT 5"""


def _typed_values_sql(table: str) -> str:
    """Every raw value of a drop table as (table_name, col, val, _p), ``_p`` its period."""
    cols = ", ".join(_RAW_COLUMNS[table])
    return f"""SELECT '{table}' AS table_name, col, val, _p FROM
  (SELECT {cols}, period AS _p FROM {table}) UNPIVOT INCLUDE NULLS (val FOR col IN ({cols}))"""


TYPED_LOAD_REPORT_SQL = f"""WITH
f AS (SELECT spec_id, table_name, UNNEST(fields) AS d, generate_subscripts(fields, 1) AS position FROM field_specs
      WHERE table_name IN ('reg_drops', 'topup_drops', 'call_drops', 'data_drops', 'cancel_drops')),
r AS (SELECT spec_id, table_name, position, COALESCE(d.name, d.fieldname) AS field,
  CASE upper(COALESCE(d.typ, d.datatype)) WHEN 'STRING' THEN 'string' WHEN 'INT' THEN 'int' WHEN 'FLOAT' THEN 'float'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' ELSE 'string' END AS spark_type FROM f),
v AS ({" UNION ALL ".join(_typed_values_sql(t) for t in _DATES)}),
c AS (SELECT r.spec_id, r.position, COUNT(v.val) AS non_null_in,
  COUNT(CASE r.spark_type WHEN 'int' THEN ({amount('v.val')})::VARCHAR WHEN 'float' THEN ({number('v.val')})::VARCHAR
    WHEN 'boolean' THEN (CASE WHEN upper(trim(v.val)) IN ('Y','1','TRUE','N','0','FALSE') THEN 'b' END)
    WHEN 'date' THEN (CASE WHEN v.table_name = 'data_drops' AND v.col = 'issue_date' THEN ({drop_date('v.val', "v._p = 'T112022'")})
                           ELSE ({drop_date('v.val')}) END)::VARCHAR
    ELSE v.val END) AS non_null_out
  FROM r JOIN v ON v.table_name = r.table_name AND v.col = r.field GROUP BY r.spec_id, r.position),
present AS (SELECT table_name, column_name FROM information_schema.columns)
SELECT r.spec_id, r.table_name, r.position::INTEGER AS position, r.field, r.spark_type,
  EXISTS (SELECT 1 FROM present p WHERE p.table_name = r.table_name AND p.column_name = r.field) AS present,
  COALESCE(c.non_null_in, 0)::BIGINT AS non_null_in, COALESCE(c.non_null_out, 0)::BIGINT AS non_null_out
FROM r LEFT JOIN c USING (spec_id, position)"""

CSV_DROP_CONSOLIDATION_SQL = f"""SELECT 'reg_drops' AS feed, period, sub_id_hashed AS sub_id, {drop_date('reg_datetime')} AS event_date,
  [code, charge_price, reg_code] AS other_values FROM reg_drops
UNION ALL SELECT 'topup_drops', period, sub_id_hashed, {drop_date('refill_datetime')}, [refill_amount, cen_code, sale_info] FROM topup_drops
UNION ALL SELECT 'call_drops', period, sub_id, {drop_date('issue_date')},
  [credit, total_credit, province_id, sub_item_id, bus_type, sub_type, profile, name, item_id, tlpc_ttvas] FROM call_drops
UNION ALL SELECT 'data_drops', period, CASE WHEN period = 'T012023' THEN id_hashed ELSE sub_id_hashed END,
  {drop_date('issue_date', "period = 'T112022'")}, [doanhthu, data] FROM data_drops
UNION ALL SELECT 'cancel_drops', period, sub_id_hashed, {drop_date('cancel_datetime')}, [code, cancel_code, is_auto] FROM cancel_drops"""
