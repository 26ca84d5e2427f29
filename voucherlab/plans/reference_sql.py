"""Reference SQL (DuckDB dialect) restating what each query returns.

Each constant is one SELECT over the tables registered as views under their
names.  They are written from the rules, independently of the DataFrame
code, and the test suite compares every query with its statement.  The
shared pieces (time parsing, order cleaning, banding, scoring) are composed
from the fragments below.
"""

from __future__ import annotations

# History time text after trimming: date, optional space-or-T time with
# optional seconds and fraction, optional Z or +-HH:MM offset (one group).
HISTORY_TIME = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-5]?[0-9])(?:\.([0-9]{1,6}))?)?"
    r"(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?$"
)
# Strict request time: Y-M-D H:M:S.
REQUEST_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])$"
# Decimal number text (exponent form allowed) or NaN.
DECIMAL_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"

# ------------------------------------------------------------ fragments


def _history_time(col: str) -> str:
    t = f"trim({col})"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{HISTORY_TIME}', {i})"

    canonical = (
        f"printf('%s-%s-%s %s:%s:%s.%s', {g(1)}, {g(2)}, {g(3)}, "
        f"coalesce(nullif({g(4)}, ''), '0'), coalesce(nullif({g(5)}, ''), '0'), "
        f"coalesce(nullif({g(6)}, ''), '0'), rpad({g(7)}, 6, '0'))"
    )
    offset = (
        f"coalesce(try_cast(substr({g(8)}, 1, 3) AS INTEGER), 0) * 60 "
        f"+ coalesce(try_cast(substr({g(8)}, 1, 1) || substr({g(8)}, 5, 2) AS INTEGER), 0)"
    )
    value = f"try_strptime({canonical}, '%Y-%m-%d %H:%M:%S.%f') - to_minutes({offset})"
    return (
        f"(CASE WHEN regexp_matches({t}, '{HISTORY_TIME}') AND {g(1)} <> '0000' "
        f"AND NOT ({g(1)} = '0001' AND {g(2)} IN ('1', '01') AND {g(3)} IN ('1', '01') AND {g(8)} LIKE '+%') "
        f"THEN {value} END)"
    )


def _request_time(col: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({col}, '{REQUEST_TIME}', {i})"

    canonical = f"printf('%s-%s-%s %s:%s:%s', {g(1)}, {g(2)}, {g(3)}, {g(4)}, {g(5)}, {g(6)})"
    return (
        f"(CASE WHEN regexp_matches({col}, '{REQUEST_TIME}') AND {g(1)} <> '0000' "
        f"THEN try_strptime({canonical}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _decimal(col: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({col}), '{DECIMAL_TEXT}') THEN try_cast(trim({col}) AS DOUBLE) END)"


def _orders(col: str) -> str:
    n = _decimal(col)
    return f"(CASE WHEN {n} >= 0 THEN {n} ELSE -1.0 END)"


def _frequency_band_closed(x: str) -> str:
    return (
        f"CAST(CASE WHEN {x} < 0 THEN -1 WHEN {x} BETWEEN 0 AND 4 THEN 0 WHEN {x} BETWEEN 5 AND 13 THEN 5 "
        f"WHEN {x} BETWEEN 14 AND 37 THEN 14 ELSE 38 END AS INTEGER)"
    )


def _threshold(x: str, bounds: tuple[int, ...]) -> str:
    whens = " ".join(f"WHEN {x} >= {b} THEN {b}" for b in sorted(bounds, reverse=True))
    return f"CAST(CASE WHEN {x} IS NULL THEN NULL {whens} ELSE -1 END AS INTEGER)"


FREQ_BOUNDS = (0, 5, 14, 38)
REC_BOUNDS = (0, 30, 61, 91, 121, 181)


def _recency_band_history(days: str) -> str:
    return f"coalesce({_threshold(days, REC_BOUNDS)}, -1)"


MEASURES_CTE = f"""measures AS (
  SELECT "timestamp", country_code, last_order_ts, first_order_ts, total_orders, voucher_amount,
         {_orders('total_orders')} AS orders,
         CAST(CAST({_history_time('"timestamp"')} AS DATE) - CAST({_history_time('last_order_ts')} AS DATE) AS INTEGER) AS days
  FROM voucher_history
)"""

SEGMENTED_CTE = f"""{MEASURES_CTE},
segmented AS (
  SELECT country_code, voucher_amount,
         {_frequency_band_closed('orders')} AS frequent_segment,
         {_recency_band_history('days')} AS recency_segment
  FROM measures
)"""

LONG_CTE = f"""{SEGMENTED_CTE},
long AS (
  SELECT 'frequent_segment' AS segment_kind, country_code, frequent_segment AS segment, voucher_amount FROM segmented
  UNION ALL
  SELECT 'recency_segment' AS segment_kind, country_code, recency_segment AS segment, voucher_amount FROM segmented
),
long_counts AS (
  SELECT segment_kind, country_code, segment, voucher_amount, count(*) AS count FROM long GROUP BY ALL
),
long_winners AS (
  SELECT segment_kind, country_code, segment, voucher_amount, count FROM (
    SELECT *, rank() OVER (PARTITION BY segment_kind, country_code, segment ORDER BY count DESC) AS rk
    FROM long_counts) WHERE rk = 1
)"""

STACKED_CTE = """stacked AS (
  SELECT 'frequent_segment' AS segment_kind, country_code, frequent_segment AS segment, voucher_amount FROM frequency_lookup
  UNION ALL
  SELECT 'recency_segment' AS segment_kind, country_code, recency_segment AS segment, voucher_amount FROM recency_lookup
),
resolved AS (
  SELECT segment_kind, country_code, segment, min(voucher_amount) AS voucher_amount FROM stacked GROUP BY ALL
)"""


def _scored_cte(rule: str, source: str = "voucher_requests", as_of: str = "requested_at", lookup: str = "resolved") -> str:
    freq_measure = "total_orders" if rule == "orders" else "days"
    return f"""req AS (
  SELECT *, {_request_time('last_order_ts')} AS lot,
         CASE WHEN contains(segment_name, 'frequent') THEN 'frequent_segment'
              WHEN contains(segment_name, 'recency') THEN 'recency_segment' END AS kind
  FROM {source}
),
req2 AS (
  SELECT *, CAST(floor(date_diff('microsecond', lot, {as_of}) / 86400000000.0) AS INTEGER) AS days,
         CASE WHEN customer_id IS NULL OR country_code IS NULL OR last_order_ts IS NULL OR first_order_ts IS NULL
                   OR total_orders IS NULL OR segment_name IS NULL THEN 'bad_request'
              WHEN lot IS NULL THEN 'bad_timestamp'
              WHEN kind IS NULL THEN 'bad_segment' END AS pre
  FROM req
),
req3 AS (
  SELECT *, CASE WHEN pre IS NULL THEN kind END AS segment_kind,
         CASE WHEN pre IS NOT NULL THEN NULL
              WHEN kind = 'frequent_segment' THEN {_threshold(freq_measure, FREQ_BOUNDS)}
              ELSE {_threshold('days', REC_BOUNDS)} END AS segment
  FROM req2
),
scored AS (
  SELECT r.*, CAST(CASE WHEN r.pre IS NULL AND l.segment_kind IS NOT NULL THEN l.voucher_amount END AS DOUBLE) AS voucher_amount,
         coalesce(r.pre, CASE WHEN l.segment_kind IS NULL THEN 'no_match'
                              WHEN l.voucher_amount IS NULL THEN 'null_amount' ELSE 'ok' END) AS status
  FROM req3 r
  LEFT JOIN {lookup} l
    ON r.segment_kind = l.segment_kind AND r.country_code = l.country_code AND r.segment = l.segment
)"""


# ------------------------------------------------------- per-row queries

SCAN_HISTORY_SQL = "SELECT * FROM voucher_history"

BLANK_ORDERS_TO_NULL_SQL = "SELECT total_orders, CASE WHEN total_orders <> '' THEN total_orders END AS total_orders_clean FROM voucher_history"

CLEAN_ORDER_COUNT_SQL = f"SELECT total_orders, {_orders('total_orders')} AS orders FROM voucher_history"

PARSE_HISTORY_TIMESTAMPS_SQL = f"""SELECT "timestamp", last_order_ts, first_order_ts,
  {_history_time('"timestamp"')} AS event_time,
  {_history_time('last_order_ts')} AS last_order_time,
  {_history_time('first_order_ts')} AS first_order_time
FROM voucher_history"""

CALENDAR_DAYS_SINCE_LAST_ORDER_SQL = f"""WITH {MEASURES_CTE}
SELECT "timestamp", last_order_ts, days FROM measures"""

FREQUENCY_BAND_HISTORY_SQL = f"""WITH {MEASURES_CTE}
SELECT total_orders, {_frequency_band_closed('orders')} AS frequent_segment FROM measures"""

RECENCY_BAND_HISTORY_SQL = f"""WITH {MEASURES_CTE}
SELECT "timestamp", last_order_ts, {_recency_band_history('days')} AS recency_segment FROM measures"""

SEGMENT_HISTORY_SQL = f"WITH {SEGMENTED_CTE}\nSELECT * FROM segmented"

PARSE_REQUEST_TIMESTAMPS_SQL = f"SELECT request_id, {_request_time('last_order_ts')} AS last_order_time FROM voucher_requests"

ELAPSED_DAYS_REQUESTS_SQL = f"""SELECT request_id,
  CAST(floor(date_diff('microsecond', {_request_time('last_order_ts')}, requested_at) / 86400000000.0) AS INTEGER) AS elapsed_days
FROM voucher_requests"""

ROUTE_SEGMENT_NAMES_SQL = """SELECT request_id,
  CASE WHEN contains(segment_name, 'frequent') THEN 'frequent_segment'
       WHEN contains(segment_name, 'recency') THEN 'recency_segment' END AS segment_kind
FROM voucher_requests"""

THRESHOLD_BAND_REQUESTS_SQL = f"""WITH d AS (
  SELECT request_id, total_orders,
         CAST(floor(date_diff('microsecond', {_request_time('last_order_ts')}, requested_at) / 86400000000.0) AS INTEGER) AS days
  FROM voucher_requests)
SELECT request_id, {_threshold('total_orders', FREQ_BOUNDS)} AS frequency_band, {_threshold('days', REC_BOUNDS)} AS recency_band
FROM d"""

# ----------------------------------------------- counts, ranks, winners

COUNT_BY_FREQUENCY_SQL = f"""WITH {SEGMENTED_CTE}
SELECT country_code, frequent_segment, voucher_amount, count(*) AS count FROM segmented GROUP BY ALL"""

COUNT_BY_RECENCY_SQL = f"""WITH {SEGMENTED_CTE}
SELECT country_code, recency_segment, voucher_amount, count(*) AS count FROM segmented GROUP BY ALL"""

RANK_BY_FREQUENCY_SQL = f"""WITH {SEGMENTED_CTE},
c AS (SELECT country_code, frequent_segment, voucher_amount, count(*) AS count FROM segmented GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY country_code, frequent_segment ORDER BY count DESC) AS INTEGER) AS rank FROM c"""

RANK_BY_RECENCY_SQL = f"""WITH {SEGMENTED_CTE},
c AS (SELECT country_code, recency_segment, voucher_amount, count(*) AS count FROM segmented GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY country_code, recency_segment ORDER BY count DESC) AS INTEGER) AS rank FROM c"""

TOP_VOUCHER_BY_FREQUENCY_SQL = f"""WITH {LONG_CTE}
SELECT country_code, segment AS frequent_segment, voucher_amount FROM long_winners WHERE segment_kind = 'frequent_segment'"""

TOP_VOUCHER_BY_RECENCY_SQL = f"""WITH {LONG_CTE}
SELECT country_code, segment AS recency_segment, voucher_amount FROM long_winners WHERE segment_kind = 'recency_segment'"""

BUILD_VOUCHER_TABLES_SQL = f"""WITH {LONG_CTE}
SELECT segment_kind, country_code, segment, voucher_amount FROM long_winners"""

JOINT_SEGMENT_TOP_VOUCHER_SQL = f"""WITH {SEGMENTED_CTE},
c AS (SELECT country_code, frequent_segment, recency_segment, voucher_amount, count(*) AS count FROM segmented GROUP BY ALL)
SELECT country_code, frequent_segment, recency_segment, voucher_amount, count FROM (
  SELECT *, rank() OVER (PARTITION BY country_code, frequent_segment, recency_segment ORDER BY count DESC) AS rk FROM c)
WHERE rk = 1"""

SEGMENT_MATRIX_SQL = f"""WITH {SEGMENTED_CTE}
SELECT country_code, frequent_segment, recency_segment, count(*) AS rows,
       count(*) FILTER (WHERE voucher_amount IS NULL) AS null_amounts
FROM segmented GROUP BY ALL"""

SEGMENT_ROLLUP_SQL = f"""WITH {SEGMENTED_CTE}
SELECT 3 AS level, country_code, frequent_segment, recency_segment, count(*) AS rows FROM segmented GROUP BY country_code, frequent_segment, recency_segment
UNION ALL
SELECT 2, country_code, frequent_segment, NULL, count(*) FROM segmented GROUP BY country_code, frequent_segment
UNION ALL
SELECT 1, country_code, NULL, NULL, count(*) FROM segmented GROUP BY country_code
UNION ALL
SELECT 0, NULL, NULL, NULL, count(*) FROM segmented"""

VOUCHER_STATS_BY_BAND_SQL = f"""WITH {LONG_CTE}
SELECT segment_kind, country_code, segment, count(*) AS rows,
       count(*) FILTER (WHERE voucher_amount IS NULL) AS null_amounts,
       count(DISTINCT voucher_amount) AS distinct_amounts,
       min(voucher_amount) AS min_amount, max(voucher_amount) AS max_amount, avg(voucher_amount) AS mean_amount
FROM long GROUP BY ALL"""

VOUCHER_SHARE_BY_COUNTRY_SQL = """WITH c AS (SELECT country_code, voucher_amount, count(*) AS rows FROM voucher_history GROUP BY ALL)
SELECT country_code, voucher_amount, rows, rows / sum(rows) OVER (PARTITION BY country_code) AS share FROM c"""

TOP_COUNTRIES_BY_HISTORY_SQL = """WITH c AS (SELECT country_code, count(*) AS rows FROM voucher_history WHERE country_code IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, country_code) AS INTEGER) AS rank, country_code, rows
FROM c ORDER BY rows DESC, country_code LIMIT 10"""

GLOBAL_TOP_AMOUNTS_SQL = """WITH c AS (SELECT voucher_amount, count(*) AS rows FROM voucher_history WHERE voucher_amount IS NOT NULL GROUP BY ALL),
t AS (SELECT count(*) AS n FROM voucher_history WHERE voucher_amount IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, voucher_amount) AS INTEGER) AS rank, voucher_amount, rows, rows / (SELECT n FROM t) AS share
FROM c ORDER BY rows DESC, voucher_amount LIMIT 10"""

WINNER_HIT_RATE_SQL = f"""WITH {LONG_CTE},
hits AS (SELECT segment_kind, country_code, sum(count) AS hits FROM long_winners GROUP BY ALL),
rows_ AS (SELECT segment_kind, country_code, count(*) AS rows FROM long GROUP BY ALL)
SELECT r.segment_kind, r.country_code, r.rows, coalesce(h.hits, 0) AS hits, coalesce(h.hits, 0) / r.rows AS hit_rate
FROM rows_ r LEFT JOIN hits h ON r.segment_kind = h.segment_kind AND r.country_code IS NOT DISTINCT FROM h.country_code"""

WINNER_MARGIN_SQL = f"""WITH {LONG_CTE},
ordered AS (SELECT *, row_number() OVER (PARTITION BY segment_kind, country_code, segment ORDER BY count DESC) AS rn FROM long_counts)
SELECT segment_kind, country_code, segment, sum(count) AS rows, count(*) AS distinct_amounts,
       max(count) AS top_count, coalesce(max(count) FILTER (WHERE rn = 2), 0) AS runner_up_count,
       max(count) / sum(count) AS top_share
FROM ordered GROUP BY ALL"""

DUPLICATE_HISTORY_ROWS_SQL = """SELECT "timestamp", country_code, last_order_ts, first_order_ts, total_orders, voucher_amount, count(*) AS copies
FROM voucher_history GROUP BY ALL HAVING count(*) >= 2"""

HISTORY_QUALITY_REPORT_SQL = f"""WITH cells AS (
  SELECT 'timestamp' AS column_name, "timestamp" AS text, NULL::DOUBLE AS amount FROM voucher_history
  UNION ALL SELECT 'country_code', country_code, NULL FROM voucher_history
  UNION ALL SELECT 'last_order_ts', last_order_ts, NULL FROM voucher_history
  UNION ALL SELECT 'first_order_ts', first_order_ts, NULL FROM voucher_history
  UNION ALL SELECT 'total_orders', total_orders, NULL FROM voucher_history
  UNION ALL SELECT 'voucher_amount', NULL, voucher_amount FROM voucher_history
), flags AS (
  SELECT column_name, text, amount,
         CASE WHEN column_name = 'voucher_amount' THEN amount IS NULL ELSE text IS NULL END AS is_null,
         column_name <> 'voucher_amount' AND text IS NOT NULL AND trim(text) = '' AS is_blank,
         CASE WHEN column_name IN ('timestamp', 'last_order_ts', 'first_order_ts') THEN {_history_time('text')} IS NULL
              WHEN column_name = 'total_orders' THEN {_decimal('text')} IS NULL ELSE false END AS bad
  FROM cells
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE is_null) AS nulls,
       count(*) FILTER (WHERE is_blank) AS blanks,
       count(*) FILTER (WHERE NOT is_null AND NOT coalesce(is_blank, false) AND bad) AS unparseable,
       count(DISTINCT CASE WHEN column_name = 'voucher_amount' THEN CAST(amount AS VARCHAR) ELSE text END) AS distinct_values
FROM flags GROUP BY column_name"""

QUARANTINE_HISTORY_ROWS_SQL = f"""WITH r AS (
  SELECT *, list_filter([
    CASE WHEN {_history_time('"timestamp"')} IS NULL THEN 'bad_timestamp' END,
    CASE WHEN {_history_time('last_order_ts')} IS NULL THEN 'bad_last_order_ts' END,
    CASE WHEN coalesce(NOT ({_decimal('total_orders')} >= 0 AND NOT isnan({_decimal('total_orders')})
                            AND {_decimal('total_orders')} = floor({_decimal('total_orders')})
                            AND NOT isinf({_decimal('total_orders')})), true) THEN 'bad_total_orders' END,
    CASE WHEN country_code IS NULL OR country_code = '' THEN 'null_country' END,
    CASE WHEN voucher_amount IS NULL THEN 'null_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM voucher_history)
SELECT * FROM r WHERE len(reasons) > 0"""

# ----------------------------------------------------- lookups and scoring

SCAN_PUBLISHED_LOOKUPS_SQL = f"WITH {STACKED_CTE}\nSELECT * FROM stacked"

RESOLVE_TIES_SQL = f"WITH {STACKED_CTE}\nSELECT * FROM resolved"

PUBLISH_LOOKUP_TABLE_SQL = "SELECT * FROM frequency_lookup"

FILTER_SEGMENT_KEY_SQL = "SELECT voucher_amount FROM frequency_lookup WHERE country_code = 'Mexico' AND frequent_segment = 14"

LOOKUP_TABLE_AUDIT_SQL = f"""WITH {STACKED_CTE}
SELECT segment_kind, country_code, segment, count(*) AS rows, count(DISTINCT voucher_amount) AS distinct_amounts,
       count(*) FILTER (WHERE voucher_amount IS NULL) AS null_rows,
       count(*) - count(DISTINCT coalesce(CAST(voucher_amount AS VARCHAR), '<null>')) AS repeated_rows,
       coalesce(country_code IS NULL OR segment IS NULL OR country_code = '' OR country_code <> trim(country_code)
         OR NOT (CASE WHEN segment_kind = 'frequent_segment' THEN segment IN (-1, 0, 5, 14, 38)
                      ELSE segment IN (-1, 0, 30, 61, 91, 121, 181) END), true) AS bad_key
FROM stacked GROUP BY ALL"""

SCORE_REQUESTS_SQL = f"""WITH {STACKED_CTE},
{_scored_cte('orders')}
SELECT request_id, segment_kind, segment, voucher_amount, status FROM scored"""

SCORE_REQUESTS_BY_DAYS_SQL = f"""WITH {STACKED_CTE},
{_scored_cte('days')}
SELECT request_id, segment_kind, segment, voucher_amount, status FROM scored"""

PUBLISH_SCORED_REQUESTS_SQL = f"""WITH {STACKED_CTE},
{_scored_cte('orders')}
SELECT request_id, segment_kind, segment, voucher_amount, status, CAST(requested_at AS DATE) AS request_date FROM scored"""

FORMAT_VOUCHER_RESPONSE_SQL = f"""WITH {STACKED_CTE},
{_scored_cte('orders')}
SELECT request_id, '{{"vocher_amount":"' || coalesce(CAST(voucher_amount AS VARCHAR), '') || '"}}' AS response FROM scored"""

REQUEST_STATUS_SUMMARY_SQL = f"""WITH {STACKED_CTE},
{_scored_cte('orders')}
SELECT segment_kind, status, count(*) AS requests, sum(voucher_amount) AS amount_sum FROM scored GROUP BY ALL"""

SCORE_COVERAGE_BY_COUNTRY_SQL = f"""WITH {STACKED_CTE},
{_scored_cte('orders')}
SELECT country_code, count(*) AS requests,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'null_amount') AS null_amount,
       count(*) FILTER (WHERE status = 'no_match') AS no_match,
       count(*) FILTER (WHERE status IN ('bad_request', 'bad_timestamp', 'bad_segment')) AS invalid,
       count(*) FILTER (WHERE status = 'ok') / count(*) AS ok_rate
FROM scored GROUP BY country_code"""

SCORING_RULE_DISAGREEMENT_SQL = f"""WITH {STACKED_CTE},
by_orders AS (WITH {_scored_cte('orders')} SELECT request_id, segment, voucher_amount, status FROM scored),
by_days AS (WITH {_scored_cte('days')} SELECT request_id, segment, voucher_amount, status FROM scored)
SELECT o.request_id, o.segment AS segment_by_orders, d.segment AS segment_by_days,
       o.voucher_amount AS amount_by_orders, d.voucher_amount AS amount_by_days,
       o.status AS status_by_orders, d.status AS status_by_days
FROM by_orders o JOIN by_days d USING (request_id)
WHERE o.segment IS DISTINCT FROM d.segment OR o.voucher_amount IS DISTINCT FROM d.voucher_amount
   OR o.status IS DISTINCT FROM d.status"""

LOOKUP_VOUCHER_SQL = f"""WITH {STACKED_CTE},
req AS (
  SELECT request_id, country_code, total_orders,
         CASE WHEN contains(segment_name, 'frequent') THEN 'frequent_segment'
              WHEN contains(segment_name, 'recency') THEN 'recency_segment' END AS segment_kind,
         CAST(floor(date_diff('microsecond', {_request_time('last_order_ts')}, requested_at) / 86400000000.0) AS INTEGER) AS days
  FROM voucher_requests
), banded AS (
  SELECT request_id, country_code, segment_kind,
         CASE WHEN segment_kind = 'frequent_segment' THEN {_threshold('total_orders', FREQ_BOUNDS)}
              WHEN segment_kind = 'recency_segment' THEN {_threshold('days', REC_BOUNDS)} END AS segment
  FROM req
)
SELECT b.request_id, b.segment_kind, b.segment, l.segment_kind IS NOT NULL AS matched, l.voucher_amount
FROM banded b LEFT JOIN resolved l
  ON b.segment_kind = l.segment_kind AND b.country_code = l.country_code AND b.segment = l.segment"""

REBUILD_AND_RESCORE_SQL = f"""WITH {LONG_CTE},
rebuilt AS (SELECT segment_kind, country_code, segment, min(voucher_amount) AS voucher_amount FROM long_winners GROUP BY ALL),
{_scored_cte('orders', lookup='rebuilt')}
SELECT request_id, segment_kind, segment, voucher_amount, status FROM scored"""

LOOKUP_DRIFT_SQL = f"""WITH {LONG_CTE}, {STACKED_CTE},
rebuilt AS (SELECT segment_kind, country_code, segment, min(voucher_amount) AS voucher_amount FROM long_winners GROUP BY ALL)
SELECT coalesce(p.segment_kind, r.segment_kind) AS segment_kind,
       CASE WHEN p.segment_kind IS NOT NULL THEN p.country_code ELSE r.country_code END AS country_code,
       CASE WHEN p.segment_kind IS NOT NULL THEN p.segment ELSE r.segment END AS segment,
       p.voucher_amount AS published_amount, r.voucher_amount AS rebuilt_amount,
       CASE WHEN p.segment_kind IS NULL THEN 'added' WHEN r.segment_kind IS NULL THEN 'removed'
            WHEN p.voucher_amount IS NOT DISTINCT FROM r.voucher_amount THEN 'unchanged' ELSE 'changed' END AS change
FROM resolved p FULL OUTER JOIN rebuilt r
  ON p.segment_kind = r.segment_kind AND p.country_code IS NOT DISTINCT FROM r.country_code
 AND p.segment IS NOT DISTINCT FROM r.segment"""

# ------------------------------------------------------ request reports

UNSERVED_REQUEST_COUNTRIES_SQL = """SELECT country_code, count(*) AS requests FROM voucher_requests
WHERE country_code IS NOT NULL
  AND country_code NOT IN (SELECT country_code FROM frequency_lookup WHERE country_code IS NOT NULL
                           UNION SELECT country_code FROM recency_lookup WHERE country_code IS NOT NULL)
GROUP BY country_code"""

REQUESTS_PER_CUSTOMER_SQL = """SELECT customer_id, count(*) AS requests, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at, count(DISTINCT country_code) AS countries
FROM voucher_requests WHERE customer_id IS NOT NULL GROUP BY customer_id"""

HOURLY_REQUESTS_BY_SEGMENT_SQL = """SELECT date_trunc('hour', requested_at) AS window_start,
       CASE WHEN contains(segment_name, 'frequent') THEN 'frequent_segment'
            WHEN contains(segment_name, 'recency') THEN 'recency_segment' END AS segment_kind,
       count(*) AS requests
FROM voucher_requests GROUP BY ALL"""

MONTHLY_VOUCHER_SHARE_SQL = f"""WITH m AS (
  SELECT CAST(date_trunc('month', {_history_time('"timestamp"')}) AS DATE) AS month, country_code, voucher_amount
  FROM voucher_history WHERE {_history_time('"timestamp"')} IS NOT NULL
), c AS (SELECT month, country_code, voucher_amount, count(*) AS rows FROM m GROUP BY ALL)
SELECT month, country_code, voucher_amount, rows, rows / sum(rows) OVER (PARTITION BY month, country_code) AS share FROM c"""

REQUEST_REDELIVERIES_SQL = """SELECT request_id, count(*) AS deliveries, min(received_at) AS received_at
FROM request_bodies GROUP BY request_id HAVING count(*) >= 2"""


# ---------------------------------------------------------- raw bodies

_TEXT_FIELDS = ("country_code", "last_order_ts", "first_order_ts", "segment_name")
_INT_FIELDS = ("customer_id", "total_orders")
_FIELD_ORDER = ("customer_id", "country_code", "last_order_ts", "first_order_ts", "total_orders", "segment_name")
_DEFAULTS = {
    "customer_id": "123",
    "country_code": "'Peru'",
    "last_order_ts": "'2018-05-03 00:00:00'",
    "first_order_ts": "'2017-05-03 00:00:00'",
    "total_orders": "15",
    "segment_name": "'frequent_segment'",
}


def _field_state_value(f: str) -> tuple[str, str]:
    t = f"json_type(j, '$.{f}')"
    s = f"json_extract_string(j, '$.{f}')"
    if f in _INT_FIELDS:
        from_text = (
            f"CASE WHEN regexp_matches({s}, '^ *[+-]?[0-9]+ *$') THEN try_cast(trim({s}) AS BIGINT) END"
        )
        value = (
            f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN try_cast({s} AS BIGINT) "
            f"WHEN {t} = 'VARCHAR' THEN {from_text} END)"
        )
    else:
        value = f"(CASE WHEN {t} = 'VARCHAR' THEN {s} END)"
    state = (
        f"(CASE WHEN {t} IS NULL THEN 'absent' WHEN {t} = 'NULL' THEN 'null' "
        f"WHEN {value} IS NULL THEN 'bad_type' ELSE 'ok' END)"
    )
    return state, value


# Malformed bodies are replaced by an empty object before any JSON function
# reads them (DuckDB evaluates every CASE branch).
SAFE_BODIES_CTE = """valid_json AS (
  SELECT request_id, received_at, body, CASE WHEN coalesce(json_valid(body), false) THEN body END AS parsed
  FROM request_bodies
),
safe AS (
  SELECT request_id, received_at, body, coalesce(json_type(parsed) = 'OBJECT', false) AS readable,
         CASE WHEN coalesce(json_type(parsed) = 'OBJECT', false) THEN parsed ELSE '{}' END AS j
  FROM valid_json
)"""

INSPECTED_BODIES_CTE = SAFE_BODIES_CTE + ",\ninspected AS (\n  SELECT request_id, received_at, body, readable" + "".join(
    f",\n         CASE WHEN readable THEN {_field_state_value(f)[0]} END AS {f}__state"
    f",\n         CASE WHEN readable THEN {_field_state_value(f)[1]} END AS {f}__value"
    for f in _FIELD_ORDER
) + "\n  FROM safe\n)"

_VALID = "readable AND " + " AND ".join(f"{f}__state IN ('absent', 'ok')" for f in _FIELD_ORDER)

DECODED_BODIES_CTE = f"""{INSPECTED_BODIES_CTE},
decoded AS (
  SELECT request_id, received_at, body, coalesce({_VALID}, false) AS valid,
         {", ".join(
             f"CAST(CASE WHEN coalesce({_VALID}, false) THEN (CASE WHEN {f}__state = 'absent' THEN {_DEFAULTS[f]} ELSE {f}__value END) END AS {'BIGINT' if f in _INT_FIELDS else 'VARCHAR'}) AS {f}"
             for f in _FIELD_ORDER)},
         CASE WHEN NOT readable THEN 'unreadable'
              WHEN {" OR ".join(f"{f}__state = 'null'" for f in _FIELD_ORDER)} THEN 'null_field'
              WHEN {" OR ".join(f"{f}__state = 'bad_type'" for f in _FIELD_ORDER)} THEN 'bad_type' END AS reason
  FROM inspected
),
first_delivery AS (
  SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
valid_requests AS (
  SELECT request_id, received_at, customer_id, country_code, last_order_ts, first_order_ts, total_orders, segment_name, valid,
         CASE WHEN valid THEN customer_id END AS customer_id_v
  FROM first_delivery
)"""


def _body_scored(rule: str) -> str:
    cte = _scored_cte(rule, source="body_requests", as_of="received_at")
    return f"""{STACKED_CTE},
{DECODED_BODIES_CTE},
body_requests AS (
  SELECT request_id, received_at, last_order_ts, first_order_ts, total_orders, segment_name, country_code,
         CASE WHEN valid THEN customer_id END AS customer_id
  FROM first_delivery
),
{cte}"""


DECODE_REQUEST_BODIES_SQL = f"""WITH {DECODED_BODIES_CTE}
SELECT request_id, received_at, valid, customer_id, country_code, last_order_ts, first_order_ts, total_orders, segment_name
FROM decoded"""

VALIDATE_REQUEST_BODIES_SQL = f"""WITH {INSPECTED_BODIES_CTE},
problems AS (
  SELECT DISTINCT request_id, 'unreadable' AS problem FROM inspected WHERE NOT readable
  {"".join(f"UNION SELECT DISTINCT request_id, '{f}_' || {f}__state FROM inspected WHERE readable AND {f}__state <> 'ok' " for f in _FIELD_ORDER)}
)
SELECT problem, count(*) AS requests FROM problems GROUP BY problem"""

SERVE_VOUCHER_RESPONSES_SQL = f"""WITH {_body_scored('days')}
SELECT request_id, status, '{{"vocher_amount":"' || coalesce(CAST(voucher_amount AS VARCHAR), '') || '"}}' AS response FROM scored"""

SCORE_REQUEST_STREAM_SQL = f"""WITH {_body_scored('orders')}
SELECT request_id, segment_kind, segment, voucher_amount, status FROM scored"""

STREAM_REQUEST_STATUS_COUNTS_SQL = f"""WITH {_body_scored('orders')}
SELECT segment_kind, status, count(*) AS requests FROM scored GROUP BY ALL"""

STREAM_QUARANTINE_BAD_BODIES_SQL = f"""WITH {DECODED_BODIES_CTE}
SELECT request_id, received_at, body, reason FROM first_delivery WHERE NOT valid"""

DEDUPE_REQUEST_STREAM_SQL = """SELECT DISTINCT request_id, received_at, body FROM request_bodies"""

STREAM_HOURLY_REQUEST_COUNTS_SQL = """SELECT date_trunc('hour', received_at) AS window_start, count(DISTINCT request_id) AS requests
FROM request_bodies GROUP BY ALL"""

STREAM_HISTORY_BAND_COUNTS_SQL = f"""WITH {LONG_CTE}
SELECT segment_kind, country_code, segment, voucher_amount, count FROM long_counts"""


# Every month is counted anew over all months before it.
MONTHLY_CTE = f"""{MEASURES_CTE},
used AS (
  SELECT CAST(date_trunc('month', {_history_time('"timestamp"')}) AS DATE) AS month, country_code, voucher_amount,
         {_frequency_band_closed('orders')} AS frequent_segment, {_recency_band_history('days')} AS recency_segment
  FROM measures
),
uses AS (
  SELECT month, 'frequent_segment' AS segment_kind, country_code, frequent_segment AS segment, voucher_amount, count(*) AS n FROM used GROUP BY ALL
  UNION ALL
  SELECT month, 'recency_segment' AS segment_kind, country_code, recency_segment AS segment, voucher_amount, count(*) AS n FROM used GROUP BY ALL
),
months AS (SELECT DISTINCT month FROM uses WHERE month IS NOT NULL)"""

LOOKUP_SNAPSHOT_HISTORY_SQL = f"""WITH {MONTHLY_CTE},
counts AS (
  SELECT m.month AS build_month, segment_kind, country_code, segment, voucher_amount, sum(n) AS n
  FROM months m JOIN uses u ON u.month <= m.month OR u.month IS NULL GROUP BY ALL
),
best AS (
  SELECT build_month, segment_kind, country_code, segment, min(voucher_amount) AS voucher_amount FROM (
    SELECT *, rank() OVER (PARTITION BY build_month, segment_kind, country_code, segment ORDER BY n DESC) AS rk FROM counts) WHERE rk = 1 GROUP BY ALL
),
builds AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM months)
SELECT b.build_month, b.segment_kind, b.country_code, b.segment, b.voucher_amount, p.voucher_amount AS previous_amount,
       CASE WHEN p.segment_kind IS NULL THEN 'added' WHEN p.voucher_amount IS DISTINCT FROM b.voucher_amount THEN 'changed' ELSE 'unchanged' END AS change
FROM best b JOIN builds ON builds.month = b.build_month
LEFT JOIN best p ON p.build_month = builds.before AND p.segment_kind = b.segment_kind
  AND p.country_code IS NOT DISTINCT FROM b.country_code AND p.segment = b.segment"""

BACKTEST_MONTHLY_LOOKUPS_SQL = f"""WITH {MONTHLY_CTE},
counts AS (
  SELECT m.month, segment_kind, country_code, segment, voucher_amount, sum(n) AS n FROM months m JOIN uses u ON u.month < m.month GROUP BY ALL
),
force AS (
  SELECT month, segment_kind, country_code, segment, min(voucher_amount) AS amount FROM (
    SELECT *, rank() OVER (PARTITION BY month, segment_kind, country_code, segment ORDER BY n DESC) AS rk FROM counts) WHERE rk = 1 GROUP BY ALL
)
SELECT u.month AS use_month, u.segment_kind, u.country_code, CAST(sum(n) AS BIGINT) AS uses,
       CAST(coalesce(sum(n) FILTER (WHERE amount IS NOT NULL), 0) AS BIGINT) AS served,
       CAST(coalesce(sum(n) FILTER (WHERE amount = voucher_amount), 0) AS BIGINT) AS hits,
       coalesce(sum(n) FILTER (WHERE amount = voucher_amount), 0) / sum(n) AS hit_rate
FROM uses u LEFT JOIN force f ON f.month = u.month AND f.segment_kind = u.segment_kind AND f.country_code = u.country_code AND f.segment = u.segment
WHERE u.month IS NOT NULL GROUP BY ALL"""

REQUEST_LATENCY_BY_HOUR_SQL = """WITH d AS (
  SELECT date_trunc('hour', requested_at) AS window_start, date_diff('microsecond', requested_at, received_at) / 1000000.0 AS delay,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY received_at, delivery_id) AS INTEGER) AS delivery
  FROM request_deliveries JOIN voucher_requests USING (request_id)
)
SELECT window_start, delivery, count(*) AS deliveries, CAST(quantile_disc(delay, 0.5) AS DOUBLE) AS median_delay,
       CAST(quantile_disc(delay, 0.99) AS DOUBLE) AS p99_delay, CAST(max(delay) AS DOUBLE) AS max_delay, count(*) FILTER (WHERE delay > 21600) AS over_six_hours
FROM d GROUP BY ALL"""

REQUEST_BACKLOG_BY_HOUR_SQL = """WITH first AS (
  SELECT request_id, min(received_at) AS arrived_at FROM request_deliveries GROUP BY ALL
),
r AS (SELECT requested_at, arrived_at, coalesce(arrived_at > requested_at, false) AS waits FROM voucher_requests LEFT JOIN first USING (request_id)),
made AS (SELECT date_trunc('hour', requested_at) AS hour, count(*) AS made, count(*) FILTER (WHERE arrived_at IS NULL) AS lost FROM r GROUP BY ALL),
came AS (SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS arrived FROM r WHERE arrived_at IS NOT NULL GROUP BY ALL),
hours AS (SELECT hour, coalesce(made, 0) AS made, coalesce(lost, 0) AS lost, coalesce(arrived, 0) AS arrived FROM made FULL JOIN came USING (hour)),
moments AS (
  SELECT requested_at AS moment, 1 AS change FROM r WHERE waits UNION ALL SELECT arrived_at, -1 FROM r WHERE waits UNION ALL SELECT hour, 0 FROM hours
),
waiting AS (SELECT DISTINCT moment, sum(change) OVER (ORDER BY moment) AS n FROM moments)
SELECT hour AS window_start, made, lost, arrived, CAST(max(n) AS BIGINT) AS peak_waiting, CAST(arg_max(n, moment) AS BIGINT) AS waiting_at_end
FROM hours JOIN waiting ON date_trunc('hour', moment) = hour GROUP BY ALL"""


def all_reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every query that has one."""
    names = {
        "scan_history": SCAN_HISTORY_SQL,
        "blank_orders_to_null": BLANK_ORDERS_TO_NULL_SQL,
        "clean_order_count": CLEAN_ORDER_COUNT_SQL,
        "parse_history_timestamps": PARSE_HISTORY_TIMESTAMPS_SQL,
        "calendar_days_since_last_order": CALENDAR_DAYS_SINCE_LAST_ORDER_SQL,
        "frequency_band_history": FREQUENCY_BAND_HISTORY_SQL,
        "recency_band_history": RECENCY_BAND_HISTORY_SQL,
        "segment_history": SEGMENT_HISTORY_SQL,
        "parse_request_timestamps": PARSE_REQUEST_TIMESTAMPS_SQL,
        "elapsed_days_requests": ELAPSED_DAYS_REQUESTS_SQL,
        "route_segment_names": ROUTE_SEGMENT_NAMES_SQL,
        "threshold_band_requests": THRESHOLD_BAND_REQUESTS_SQL,
        "count_by_frequency": COUNT_BY_FREQUENCY_SQL,
        "count_by_recency": COUNT_BY_RECENCY_SQL,
        "rank_by_frequency": RANK_BY_FREQUENCY_SQL,
        "rank_by_recency": RANK_BY_RECENCY_SQL,
        "top_voucher_by_frequency": TOP_VOUCHER_BY_FREQUENCY_SQL,
        "top_voucher_by_recency": TOP_VOUCHER_BY_RECENCY_SQL,
        "build_voucher_tables": BUILD_VOUCHER_TABLES_SQL,
        "joint_segment_top_voucher": JOINT_SEGMENT_TOP_VOUCHER_SQL,
        "segment_matrix": SEGMENT_MATRIX_SQL,
        "segment_rollup": SEGMENT_ROLLUP_SQL,
        "voucher_stats_by_band": VOUCHER_STATS_BY_BAND_SQL,
        "voucher_share_by_country": VOUCHER_SHARE_BY_COUNTRY_SQL,
        "top_countries_by_history": TOP_COUNTRIES_BY_HISTORY_SQL,
        "global_top_amounts": GLOBAL_TOP_AMOUNTS_SQL,
        "winner_hit_rate": WINNER_HIT_RATE_SQL,
        "winner_margin": WINNER_MARGIN_SQL,
        "duplicate_history_rows": DUPLICATE_HISTORY_ROWS_SQL,
        "history_quality_report": HISTORY_QUALITY_REPORT_SQL,
        "quarantine_history_rows": QUARANTINE_HISTORY_ROWS_SQL,
        "scan_published_lookups": SCAN_PUBLISHED_LOOKUPS_SQL,
        "resolve_ties": RESOLVE_TIES_SQL,
        "publish_lookup_table": PUBLISH_LOOKUP_TABLE_SQL,
        "filter_segment_key": FILTER_SEGMENT_KEY_SQL,
        "lookup_table_audit": LOOKUP_TABLE_AUDIT_SQL,
        "score_requests": SCORE_REQUESTS_SQL,
        "score_requests_by_days": SCORE_REQUESTS_BY_DAYS_SQL,
        "publish_scored_requests": PUBLISH_SCORED_REQUESTS_SQL,
        "format_voucher_response": FORMAT_VOUCHER_RESPONSE_SQL,
        "request_status_summary": REQUEST_STATUS_SUMMARY_SQL,
        "score_coverage_by_country": SCORE_COVERAGE_BY_COUNTRY_SQL,
        "scoring_rule_disagreement": SCORING_RULE_DISAGREEMENT_SQL,
        "lookup_voucher": LOOKUP_VOUCHER_SQL,
        "rebuild_and_rescore": REBUILD_AND_RESCORE_SQL,
        "lookup_drift": LOOKUP_DRIFT_SQL,
        "unserved_request_countries": UNSERVED_REQUEST_COUNTRIES_SQL,
        "requests_per_customer": REQUESTS_PER_CUSTOMER_SQL,
        "hourly_requests_by_segment": HOURLY_REQUESTS_BY_SEGMENT_SQL,
        "request_redeliveries": REQUEST_REDELIVERIES_SQL,
        "monthly_voucher_share": MONTHLY_VOUCHER_SHARE_SQL,
        "lookup_snapshot_history": LOOKUP_SNAPSHOT_HISTORY_SQL,
        "backtest_monthly_lookups": BACKTEST_MONTHLY_LOOKUPS_SQL,
        "request_latency_by_hour": REQUEST_LATENCY_BY_HOUR_SQL,
        "request_backlog_by_hour": REQUEST_BACKLOG_BY_HOUR_SQL,
        "decode_request_bodies": DECODE_REQUEST_BODIES_SQL,
        "validate_request_bodies": VALIDATE_REQUEST_BODIES_SQL,
        "serve_voucher_responses": SERVE_VOUCHER_RESPONSES_SQL,
        "score_request_stream": SCORE_REQUEST_STREAM_SQL,
        "stream_request_status_counts": STREAM_REQUEST_STATUS_COUNTS_SQL,
        "stream_quarantine_bad_bodies": STREAM_QUARANTINE_BAD_BODIES_SQL,
        "dedupe_request_stream": DEDUPE_REQUEST_STREAM_SQL,
        "stream_hourly_request_counts": STREAM_HOURLY_REQUEST_COUNTS_SQL,
        "stream_history_band_counts": STREAM_HISTORY_BAND_COUNTS_SQL,
        "stream_voucher_winners": BUILD_VOUCHER_TABLES_SQL,
    }
    return dict(names)
