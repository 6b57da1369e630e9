"""DuckDB statements that state the feed parsing rules in SQL.

They are the independent side of the tests: each report's SQL (kept beside the report's
code) starts ``WITH`` these typed-event views over the raw drop tables, so a report can be
checked row for row against an independent engine.
"""

DROP_DATE_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
      AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr({c}, 4, 3))) > 0
    THEN try_strptime('20' || substr({c}, 8, 2) || '-' ||
      lpad(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr({c}, 4, 3)))::VARCHAR, 2, '0')
      || '-' || substr({c}, 1, 2), '%Y-%m-%d')::DATE
    WHEN {iso} AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN try_strptime({c}, '%Y-%m-%d')::DATE END"""

NUMBER_SQL = """CASE WHEN regexp_extract({c}, '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*$', 1) <> ''
    THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*$', 1) AS DOUBLE) END"""

AMOUNT_SQL = """CASE WHEN ({n}) > -2147483649 AND ({n}) < 2147483648 THEN trunc({n})::INTEGER END"""


def drop_date(column: str, iso: str = "FALSE") -> str:
    return DROP_DATE_SQL.format(c=column, iso=iso)


def number(column: str) -> str:
    return NUMBER_SQL.format(c=column)


def amount(column: str) -> str:
    return AMOUNT_SQL.format(n=number(column))


# Typed events of the four revenue feeds and cancellations: feed, sub_id, event_date,
# month, amount (plus the columns some reports need).
EVENTS_SQL = f"""
reg_ev AS (SELECT 'reg' AS feed, sub_id_hashed AS sub_id, {drop_date('reg_datetime')} AS event_date,
           {amount('charge_price')} AS amount, code, reg_code FROM reg_drops),
topup_ev AS (SELECT 'topup' AS feed, sub_id_hashed AS sub_id, {drop_date('refill_datetime')} AS event_date,
           {amount('refill_amount')} AS amount, cen_code, sale_info FROM topup_drops),
call_ev AS (SELECT 'call' AS feed, sub_id, {drop_date('issue_date')} AS event_date,
           {amount('credit')} AS amount, province_id FROM call_drops),
data_ev AS (SELECT 'data' AS feed, CASE WHEN period = 'T012023' THEN id_hashed ELSE sub_id_hashed END AS sub_id,
           {drop_date('issue_date', "period = 'T112022'")} AS event_date,
           {amount('doanhthu')} AS amount, data FROM data_drops),
cancel_ev AS (SELECT 'cancel' AS feed, sub_id_hashed AS sub_id, {drop_date('cancel_datetime')} AS event_date,
           NULL::INTEGER AS amount, code, is_auto FROM cancel_drops),
all_ev AS (
  SELECT feed, sub_id, event_date, date_trunc('month', event_date)::DATE AS month, amount FROM reg_ev
  UNION ALL SELECT feed, sub_id, event_date, date_trunc('month', event_date)::DATE, amount FROM topup_ev
  UNION ALL SELECT feed, sub_id, event_date, date_trunc('month', event_date)::DATE, amount FROM call_ev
  UNION ALL SELECT feed, sub_id, event_date, date_trunc('month', event_date)::DATE, amount FROM data_ev
  UNION ALL SELECT feed, sub_id, event_date, date_trunc('month', event_date)::DATE, amount FROM cancel_ev)
"""

# Per subscriber and report month, call credit plus data revenue.
MONTHLY_SPEND_SQL = """
spend AS (SELECT month, sub_id, COALESCE(SUM(amount), 0)::BIGINT AS spend FROM all_ev
          WHERE feed IN ('call', 'data') AND sub_id IS NOT NULL AND event_date IS NOT NULL
            AND month IN (DATE '2022-11-01', DATE '2022-12-01', DATE '2023-01-01')
          GROUP BY month, sub_id)
"""


LABEL_SQL = """CASE WHEN {c} IS NULL THEN 'null' ELSE COALESCE(NULLIF(nfc_normalize(lower(
    regexp_replace({c}, '[\\s,;{{}}()=|#$%&''*+\\-.]', '', 'g'))), ''), 'empty') END"""


def label(column: str) -> str:
    """A feature label in SQL: punctuation and white space removed, lower-case, NFC."""
    return LABEL_SQL.format(c=column)


def dense_features(cells: str, subs: str, fixed: list[str], log_prefixes: dict[str, str]) -> str:
    """Statements turning sparse cells into a zero-filled long feature table.

    ``cells`` is a SELECT of ``(sub_id, feature, v, k)`` where ``k`` is the aggregate
    (``sum``, ``min`` or ``max``); ``subs`` selects the table's subscribers.  Every subscriber
    gets every feature name seen (plus ``fixed``); log columns are derived per prefix.
    """
    fixed_rows = " UNION ".join(f"SELECT '{f}' AS feature" for f in fixed) or "SELECT NULL AS feature WHERE FALSE"
    logs = " UNION ALL ".join(
        f"SELECT sub_id, replace(feature, '{src}', '{dst}') AS feature, "
        f"CASE WHEN value > -1 THEN log10(value + 1) ELSE 0 END AS value FROM dense WHERE starts_with(feature, '{src}')"
        for src, dst in log_prefixes.items()
    )
    return f"""cells AS ({cells}),
agg AS (SELECT sub_id, feature, CASE WHEN min(k) = 'min' THEN MIN(v) WHEN min(k) = 'max' THEN MAX(v) ELSE SUM(v) END AS value
        FROM cells GROUP BY sub_id, feature),
names AS (SELECT DISTINCT feature FROM cells UNION {fixed_rows}),
subs AS ({subs}),
dense AS (SELECT s.sub_id, n.feature, COALESCE(a.value, 0)::DOUBLE AS value
          FROM subs s CROSS JOIN names n LEFT JOIN agg a ON a.sub_id = s.sub_id AND a.feature = n.feature),
long AS (SELECT sub_id, feature, value FROM dense {"UNION ALL " + logs if logs else ""})"""
