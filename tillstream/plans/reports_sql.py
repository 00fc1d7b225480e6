"""Reference SQL (DuckDB dialect) stating what several reports return.

The queries read the raw tables registered as views under their own names
(pos_raw, ecom_raw, ...) and are written independently of the Spark plans:
JSON fields are read with DuckDB's JSON functions, exact amounts are taken
from the number text in the payload, and growth is computed in integers.
Timestamps are returned as UTC wall-clock values.  They serve as oracles for
the Spark reports in the test suite.
"""

from __future__ import annotations

# Typed rows of one sales feed: {id} is the id field, {amount} the amount field,
# {store} the store expression, {ret} the return test, {src} the source name.
_FEED = r"""
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload, '$.{id}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
         THEN CASE WHEN json_type(payload, '$.{id}') = 'VARCHAR' THEN json_extract_string(payload, '$.{id}')
                   ELSE CAST(json_extract(payload, '$.{id}') AS VARCHAR) END END AS transaction_id,
    CASE WHEN json_type(payload, '$.timestamp') = 'VARCHAR'
         THEN timezone('UTC', CAST(CASE WHEN regexp_matches(json_extract_string(payload, '$.timestamp'), '(Z|[+-][0-9][0-9](:?[0-9][0-9])?)$')
                                        THEN json_extract_string(payload, '$.timestamp')
                                        ELSE json_extract_string(payload, '$.timestamp') || '+00:00' END AS TIMESTAMPTZ)) END AS sale_ts,
    CASE WHEN json_type(payload, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.product_id') AS BIGINT)
         WHEN json_type(payload, '$.product_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.product_id'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(payload, '$.product_id') AS BIGINT) END AS product_id,
    {store} AS store_id,
    TRY_CAST(NULLIF(regexp_extract(CASE WHEN json_type(payload, '$.customer_id') = 'VARCHAR' THEN json_extract_string(payload, '$.customer_id')
         WHEN json_type(payload, '$.customer_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.customer_id') AS VARCHAR) END,
         '[0-9]+'), '') AS BIGINT) AS customer_id,
    COALESCE(CASE WHEN json_type(payload, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.quantity') AS BIGINT)
         WHEN json_type(payload, '$.quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.quantity'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(payload, '$.quantity') AS BIGINT) END, 1) AS quantity,
    CASE WHEN json_type(payload, '$.{amount}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(regexp_extract(payload, '"{amount}"\s*:\s*(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?)', 1) AS DECIMAL(38,9))
         WHEN json_type(payload, '$.{amount}') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(payload, '$.{amount}'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
         THEN TRY_CAST(trim(json_extract_string(payload, '$.{amount}')) AS DECIMAL(38,9)) END AS sale_amount,
    {ret} AS is_return,
    '{src}' AS source_system,
    timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
  FROM (SELECT * FROM {table} WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
) WHERE transaction_id IS NOT NULL
"""

_POS = _FEED.format(
    id="transaction_id",
    amount="amount",
    table="pos_raw",
    src="POS",
    store="""TRY_CAST(NULLIF(regexp_extract(CASE WHEN json_type(payload, '$.store_id') = 'VARCHAR' THEN json_extract_string(payload, '$.store_id')
         WHEN json_type(payload, '$.store_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.store_id') AS VARCHAR) END,
         '[0-9]+'), '') AS BIGINT)""",
    ret="""COALESCE(lower(CASE WHEN json_type(payload, '$.event_type') = 'VARCHAR' THEN json_extract_string(payload, '$.event_type')
         WHEN json_type(payload, '$.event_type') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(payload, '$.event_type') AS VARCHAR) END) = 'return', false)""",
)
_ECOM = _FEED.format(
    id="order_id",
    amount="total_amount",
    table="ecom_raw",
    src="ECOM",
    store="CAST(0 AS BIGINT)",
    ret="""COALESCE(lower(CASE WHEN json_type(payload, '$.is_return') = 'VARCHAR' THEN json_extract_string(payload, '$.is_return')
         WHEN json_type(payload, '$.is_return') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(payload, '$.is_return') AS VARCHAR) END) = 'true', false)""",
)

# Every Silver transaction version, both channels.
SILVER_TRANSACTIONS_SQL = f"""
SELECT transaction_id, sale_ts, CAST(sale_ts AS DATE) AS sale_date, product_id, store_id, customer_id, quantity,
       sale_amount, is_return, source_system, ingestion_timestamp
FROM ({_POS} UNION ALL {_ECOM})
"""

# Gold as of midnight UTC on 2025-01-01: the latest version of each id ingested by then.
GOLD_SQL = f"""
SELECT transaction_id, sale_date, product_id, store_id, customer_id, quantity, sale_amount, is_return, ingestion_timestamp
FROM ({SILVER_TRANSACTIONS_SQL})
WHERE ingestion_timestamp <= TIMESTAMP '2025-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
"""

LATEST_SILVER_SQL = f"""
SELECT * FROM ({SILVER_TRANSACTIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
"""

LATEST_SILVER_AS_OF_SQL = f"""
SELECT * FROM ({SILVER_TRANSACTIONS_SQL})
WHERE ingestion_timestamp <= TIMESTAMP '2025-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, sum(sale_amount) AS total_sale_amount
FROM ({GOLD_SQL})
WHERE sale_date >= DATE '2024-01-01' AND sale_date < DATE '2025-01-01' AND NOT is_return
GROUP BY product_id
ORDER BY total_sale_amount DESC NULLS LAST, product_id NULLS FIRST
LIMIT 5
"""

# Growth in hundredths of a percent, computed on integer nano-units.
MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(sale_amount) AS total_sale_amount
  FROM ({GOLD_SQL})
  WHERE sale_date >= DATE '2024-01-01' AND sale_date < DATE '2025-01-01' AND NOT is_return
  GROUP BY 1
), p AS (
  SELECT month, total_sale_amount,
         CAST(total_sale_amount * 1000000000 AS HUGEINT) AS cur,
         CAST(lag(total_sale_amount) OVER (ORDER BY month) * 1000000000 AS HUGEINT) AS prev
  FROM m
)
SELECT month, total_sale_amount,
       CASE WHEN prev IS NULL OR prev = 0 THEN CAST(0 AS DECIMAL(38,2))
            ELSE CAST(sign(cur - prev) * sign(prev) * ((abs(cur - prev) * 20000 + abs(prev)) // (2 * abs(prev))) AS DECIMAL(36,0))
                 * CAST(0.01 AS DECIMAL(2,2))
       END AS mom_growth_percent
FROM p ORDER BY month
"""

DAILY_SALES_BY_STORE_SQL = f"""
SELECT sale_date, store_id,
       CAST(count(*) FILTER (WHERE NOT is_return) AS BIGINT) AS sales,
       CAST(count(*) FILTER (WHERE is_return) AS BIGINT) AS returns,
       sum(sale_amount) FILTER (WHERE NOT is_return) AS gross_amount,
       sum(sale_amount) FILTER (WHERE is_return) AS return_amount,
       CASE WHEN sum(sale_amount) FILTER (WHERE NOT is_return) IS NULL AND sum(sale_amount) FILTER (WHERE is_return) IS NULL THEN NULL
            ELSE coalesce(sum(sale_amount) FILTER (WHERE NOT is_return), 0) - coalesce(sum(sale_amount) FILTER (WHERE is_return), 0)
       END AS net_amount
FROM ({GOLD_SQL}) GROUP BY sale_date, store_id
"""

RETURN_RATE_BY_PRODUCT_SQL = f"""
SELECT product_id,
       CAST(coalesce(sum(quantity) FILTER (WHERE NOT is_return), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(quantity) FILTER (WHERE is_return), 0) AS BIGINT) AS units_returned,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE NOT is_return), 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum(quantity) FILTER (WHERE is_return), 0) AS DOUBLE)
                 / CAST(sum(quantity) FILTER (WHERE NOT is_return) AS DOUBLE) END AS return_rate
FROM ({GOLD_SQL}) GROUP BY product_id
"""

CHANNEL_DAILY_SUMMARY_SQL = f"""
SELECT sale_date, source_system, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       sum(CASE WHEN is_return THEN -sale_amount ELSE sale_amount END) AS net_amount
FROM ({LATEST_SILVER_AS_OF_SQL})
GROUP BY sale_date, source_system
"""

LAST_PURCHASE_SQL = f"""
SELECT customer_id, max(sale_date) AS last_purchase_date FROM ({GOLD_SQL}) WHERE NOT is_return GROUP BY customer_id
"""

VERSION_COUNTS_SQL = f"""
SELECT source_system, versions, CAST(count(*) AS BIGINT) AS transactions FROM (
  SELECT source_system, transaction_id, CAST(count(*) AS BIGINT) AS versions FROM ({SILVER_TRANSACTIONS_SQL}) GROUP BY 1, 2
) GROUP BY 1, 2
"""

LATEST_TRANSACTIONS_SQL = GOLD_SQL

# The four row checks and the duplicate-id check on Gold.
GOLD_CHECKS_SQL = f"""
WITH g AS ({GOLD_SQL})
SELECT 'transactions_transaction_id_not_null' AS check_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS issue_count FROM g
UNION ALL SELECT 'transactions_customer_id_not_null', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM g
UNION ALL SELECT 'transactions_sale_amount_non_negative', CAST(count(*) FILTER (WHERE sale_amount < 0) AS BIGINT) FROM g
UNION ALL SELECT 'transactions_quantity_positive', CAST(count(*) FILTER (WHERE NOT is_return AND (quantity IS NULL OR quantity <= 0)) AS BIGINT) FROM g
UNION ALL SELECT 'transactions_no_duplicate_transaction_id', CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM g GROUP BY 1 HAVING count(*) > 1)
"""


def _text(field: str) -> str:
    return (f"CASE WHEN json_type(payload, '$.{field}') = 'VARCHAR' THEN json_extract_string(payload, '$.{field}') "
            f"WHEN json_type(payload, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN CAST(json_extract(payload, '$.{field}') AS VARCHAR) END")


def _instant(text: str) -> str:
    return (f"timezone('UTC', CAST(CASE WHEN regexp_matches({text}, '(Z|[+-][0-9][0-9](:?[0-9][0-9])?)$') THEN {text} "
            f"ELSE {text} || '+00:00' END AS TIMESTAMPTZ))")


def crm_staging_sql(ingested_by: str | None = None) -> str:
    """Typed CRM rows, optionally only those ingested at or before a UTC wall-clock instant."""
    cutoff = f" AND timezone('UTC', ingestion_timestamp) <= TIMESTAMP '{ingested_by}'" if ingested_by else ""
    return f"""
SELECT TRY_CAST(NULLIF(regexp_extract({_text('customer_id')}, '[0-9]+'), '') AS BIGINT) AS customer_id,
       {_text('country')} AS country,
       CASE WHEN regexp_full_match({_text('registration_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST({_text('registration_date')} AS DATE) END AS registration_date,
       COALESCE({_text('membership_tier')}, {_text('loyalty_tier')}, {_text('loyalty_status')}) AS loyalty_tier,
       COALESCE({_instant(_text('updated_at'))}, timezone('UTC', ingestion_timestamp)) AS profile_updated_ts,
       timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
FROM crm_raw
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND ({_text('customer_id')}) IS NOT NULL{cutoff}
"""


def crm_hashed_sql(ingested_by: str | None = None) -> str:
    return f"""
SELECT *, sha256(coalesce(CAST(customer_id AS VARCHAR), '') || '|' || coalesce(country, '') || '|'
                 || coalesce(strftime(registration_date, '%Y-%m-%d'), '') || '|' || coalesce(loyalty_tier, '')) AS record_hash
FROM ({crm_staging_sql(ingested_by)})
"""


def history_sql(ingested_by: str | None = None) -> str:
    """Type 2 history: last ingestion per update time, consecutive repeats dropped, ranges end at the next start."""
    return f"""
WITH d AS (
  SELECT * FROM ({crm_hashed_sql(ingested_by)}) WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, profile_updated_ts ORDER BY ingestion_timestamp DESC) = 1
), v AS (
  SELECT * FROM d
  QUALIFY coalesce(lag(record_hash) OVER (PARTITION BY customer_id ORDER BY profile_updated_ts) <> record_hash, true)
)
SELECT customer_id, country, registration_date, loyalty_tier, profile_updated_ts AS effective_start,
       lead(profile_updated_ts) OVER (PARTITION BY customer_id ORDER BY profile_updated_ts) AS effective_end,
       lead(profile_updated_ts) OVER (PARTITION BY customer_id ORDER BY profile_updated_ts) IS NULL AS is_current,
       record_hash, ingestion_timestamp
FROM v
"""


# Profiles at midnight UTC on 2025-01-01 with activity since 2024-07-01.
PROFILES_SQL = f"""
SELECT h.customer_id, h.country, h.registration_date, h.loyalty_tier,
       coalesce(lp.last_purchase_date >= DATE '2024-07-01', false) AS is_active
FROM ({history_sql('2025-01-01 00:00:00')}) h
LEFT JOIN (SELECT customer_id, max(sale_date) AS last_purchase_date FROM ({GOLD_SQL}) WHERE NOT is_return GROUP BY 1) lp
  ON h.customer_id = lp.customer_id
WHERE h.is_current
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT g.customer_id, p.country, sum(CASE WHEN is_return THEN -sale_amount ELSE sale_amount END) AS clv_amount
FROM ({GOLD_SQL}) g JOIN ({PROFILES_SQL}) p ON g.customer_id = p.customer_id
GROUP BY g.customer_id, p.country
"""

CUSTOMER_LIFETIME_VALUE_SINCE_REGISTRATION_SQL = f"""
SELECT g.customer_id, p.country, sum(CASE WHEN is_return THEN -sale_amount ELSE sale_amount END) AS clv_amount
FROM ({GOLD_SQL}) g JOIN ({PROFILES_SQL}) p ON g.customer_id = p.customer_id
WHERE g.sale_date IS NOT NULL AND (p.registration_date IS NULL OR g.sale_date >= p.registration_date)
GROUP BY g.customer_id, p.country
"""

ACTIVE_TIER_CUSTOMERS_SQL = f"""
SELECT CAST(count(DISTINCT g.customer_id) AS BIGINT) AS distinct_active_gold_customers
FROM ({GOLD_SQL}) g JOIN ({PROFILES_SQL}) p ON g.customer_id = p.customer_id
WHERE p.is_active AND p.loyalty_tier = 'Gold' AND NOT g.is_return AND g.sale_amount > 100
"""

ACTIVE_CUSTOMERS_BY_COUNTRY_TIER_SQL = f"""
SELECT country, loyalty_tier, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_customers
FROM ({PROFILES_SQL}) GROUP BY country, loyalty_tier
"""

CUSTOMERS_WITHOUT_PROFILE_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS transactions,
       sum(CASE WHEN is_return THEN -sale_amount ELSE sale_amount END) AS net_amount
FROM ({GOLD_SQL}) g
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM ({history_sql()}) WHERE is_current)
GROUP BY customer_id
"""

CUSTOMER_PROFILES_AS_OF_SQL = f"""
SELECT customer_id, country, registration_date, loyalty_tier, effective_start
FROM ({history_sql()})
WHERE effective_start <= TIMESTAMP '2024-07-01 00:00:00'
  AND (effective_end IS NULL OR effective_end > TIMESTAMP '2024-07-01 00:00:00')
"""

TIER_TRANSITIONS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', effective_start) AS DATE) AS month, from_tier, to_tier, CAST(count(*) AS BIGINT) AS transitions
FROM (
  SELECT effective_start, loyalty_tier AS to_tier,
         lag(loyalty_tier) OVER (PARTITION BY customer_id ORDER BY effective_start) AS from_tier,
         row_number() OVER (PARTITION BY customer_id ORDER BY effective_start) AS n
  FROM ({history_sql()})
) WHERE n > 1 AND from_tier IS DISTINCT FROM to_tier
GROUP BY 1, 2, 3
"""

INVALID_TIERS_SQL = f"""
SELECT 'customer_profiles_loyalty_tier_valid' AS check_name,
       CAST(count(*) FILTER (WHERE loyalty_tier IS NOT NULL AND loyalty_tier NOT IN ('Gold', 'Silver', 'Bronze')) AS BIGINT) AS issue_count
FROM ({PROFILES_SQL})
"""


_AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"
_LOOKBACK_FROM = "TIMESTAMP '2024-12-29 00:00:00'"

LOOKBACK_WINDOW_SQL = f"""
SELECT * FROM ({SILVER_TRANSACTIONS_SQL})
WHERE ingestion_timestamp <= {_AS_OF} AND ingestion_timestamp >= {_LOOKBACK_FROM}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
"""

_GOLD_COLS = "transaction_id, sale_date, product_id, store_id, customer_id, quantity, sale_amount, is_return, ingestion_timestamp"

UPSERT_NEWER_SQL = f"""
WITH t AS (
  SELECT {_GOLD_COLS} FROM ({SILVER_TRANSACTIONS_SQL}) WHERE ingestion_timestamp < {_LOOKBACK_FROM}
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
), s AS (SELECT {_GOLD_COLS} FROM ({LOOKBACK_WINDOW_SQL}))
SELECT * FROM t WHERE transaction_id NOT IN (SELECT transaction_id FROM s)
UNION ALL SELECT * FROM s WHERE transaction_id NOT IN (SELECT transaction_id FROM t)
UNION ALL SELECT transaction_id, {", ".join(
    f"CASE WHEN s.ingestion_timestamp > t.ingestion_timestamp THEN s.{c} ELSE t.{c} END AS {c}"
    for c in _GOLD_COLS.split(", ")[1:])}
FROM t JOIN s USING (transaction_id)
"""

RECONCILE_DAILY_SQL = f"""
WITH sv AS (
  SELECT sale_date, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN is_return THEN -sale_amount ELSE sale_amount END) AS net
  FROM ({LATEST_SILVER_AS_OF_SQL}) GROUP BY sale_date
), gd AS (
  SELECT sale_date, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN is_return THEN -sale_amount ELSE sale_amount END) AS net
  FROM ({LOOKBACK_WINDOW_SQL}) GROUP BY sale_date
)
SELECT coalesce(sv.sale_date, gd.sale_date) AS sale_date, coalesce(sv.n, 0) AS silver_rows, coalesce(gd.n, 0) AS gold_rows,
       coalesce(sv.n, 0) - coalesce(gd.n, 0) AS row_diff, sv.net AS silver_net, gd.net AS gold_net,
       coalesce(sv.net, 0) - coalesce(gd.net, 0) AS amount_diff
FROM sv FULL OUTER JOIN gd ON sv.sale_date IS NOT DISTINCT FROM gd.sale_date
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT source_system, bucket, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN bucket = 'unknown' THEN NULL ELSE CAST(floor(max(delay) / 1000000.0) AS BIGINT) END AS max_delay_seconds
FROM (
  SELECT source_system, epoch_us(ingestion_timestamp) - epoch_us(sale_ts) AS delay,
         CASE WHEN sale_ts IS NULL THEN 'unknown'
              WHEN epoch_us(ingestion_timestamp) - epoch_us(sale_ts) < 3600000000 THEN 'under_1h'
              WHEN epoch_us(ingestion_timestamp) - epoch_us(sale_ts) < 86400000000 THEN '1h_to_1d'
              WHEN epoch_us(ingestion_timestamp) - epoch_us(sale_ts) < 3 * 86400000000 THEN '1d_to_3d'
              WHEN epoch_us(ingestion_timestamp) - epoch_us(sale_ts) < 10 * 86400000000 THEN '3d_to_10d'
              ELSE '10d_or_more' END AS bucket
  FROM ({SILVER_TRANSACTIONS_SQL})
) GROUP BY source_system, bucket
"""


def _erp_int(field: str) -> str:
    return (f"CASE WHEN regexp_full_match({_text(field)}, '[+-]?[0-9]+') THEN TRY_CAST({_text(field)} AS BIGINT) END")


CLEAN_INVENTORY_SQL = f"""
SELECT file_date AS snapshot_date, {_erp_int('product_id')} AS product_id,
       TRY_CAST(NULLIF(regexp_extract({_text('store_id')}, '[0-9]+'), '') AS BIGINT) AS store_id,
       {_text('product_name')} AS product_name, {_erp_int('quantity_on_hand')} AS quantity_on_hand,
       CASE WHEN regexp_full_match({_text('price')}, ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+) *')
            THEN TRY_CAST(trim({_text('price')}) AS DECIMAL(38,9)) END AS price,
       timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
FROM inventory_raw
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY snapshot_date, store_id, product_id ORDER BY ingestion_timestamp DESC) = 1
"""

INVENTORY_LATEST_SNAPSHOT_SQL = f"""
SELECT store_id, product_id, snapshot_date, product_name, quantity_on_hand, price FROM ({CLEAN_INVENTORY_SQL})
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date DESC) = 1
"""

STOCK_OUTS_BY_DAY_SQL = f"""
SELECT snapshot_date, store_id, CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE quantity_on_hand <= 0) AS BIGINT) AS out_of_stock,
       CAST(count(*) FILTER (WHERE quantity_on_hand IS NULL) AS BIGINT) AS unknown_stock
FROM ({CLEAN_INVENTORY_SQL}) GROUP BY snapshot_date, store_id
"""

# Raw rows of all four feeds with the id field each requires (none for ERP).
_RAW_WITH_IDS = """
SELECT source_system, payload, ingestion_timestamp, 'transaction_id' AS id FROM pos_raw
UNION ALL SELECT source_system, payload, ingestion_timestamp, 'order_id' FROM ecom_raw
UNION ALL SELECT source_system, payload, ingestion_timestamp, 'customer_id' FROM crm_raw
UNION ALL SELECT source_system, payload, ingestion_timestamp, NULL FROM inventory_raw
"""

# A valid JSON text whose first non-blank character is '{' is an object.
_IS_OBJECT = "json_valid(payload) AND regexp_matches(payload, '^[ \\t\\r\\n]*[{]')"

_SCALAR_ID = "coalesce(json_type(payload, '$.' || id) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'), false)"

REJECTED_PAYLOADS_SQL = f"""
WITH r AS (SELECT * FROM ({_RAW_WITH_IDS}) WHERE source_system IN ('POS', 'ECOM'))
SELECT source_system, payload, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, 'not_object' AS reason
FROM r WHERE NOT ({_IS_OBJECT})
UNION ALL
SELECT source_system, payload, timezone('UTC', ingestion_timestamp), 'missing_id'
FROM (SELECT * FROM r WHERE {_IS_OBJECT}) WHERE NOT {_SCALAR_ID}
"""

BRONZE_PARSE_REPORT_SQL = f"""
WITH r AS (SELECT *, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date, {_IS_OBJECT} AS ok
           FROM ({_RAW_WITH_IDS})),
m AS (SELECT source_system, ingestion_date, CAST(count(*) AS BIGINT) AS missing
      FROM (SELECT * FROM r WHERE ok AND id IS NOT NULL) WHERE NOT {_SCALAR_ID} GROUP BY 1, 2)
SELECT r.source_system, r.ingestion_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT r.ok) AS BIGINT) AS not_object,
       CASE WHEN r.source_system = 'ERP' THEN NULL ELSE coalesce(max(m.missing), 0) END AS missing_id
FROM r LEFT JOIN m ON r.source_system = m.source_system AND r.ingestion_date = m.ingestion_date
GROUP BY r.source_system, r.ingestion_date
"""

CRM_FIELD_DRIFT_REPORT_SQL = """
SELECT file_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE list_contains(k, 'membership_tier')) AS BIGINT) AS with_membership_tier,
       CAST(count(*) FILTER (WHERE list_contains(k, 'loyalty_tier')) AS BIGINT) AS with_loyalty_tier,
       CAST(count(*) FILTER (WHERE list_contains(k, 'loyalty_status')) AS BIGINT) AS with_loyalty_status,
       CAST(count(*) FILTER (WHERE NOT (list_contains(k, 'membership_tier') OR list_contains(k, 'loyalty_tier')
                                       OR list_contains(k, 'loyalty_status'))) AS BIGINT) AS without_tier,
       CAST(count(*) FILTER (WHERE len(list_filter(k, lambda x: x NOT IN ('customer_id', 'country', 'registration_date',
            'membership_tier', 'loyalty_tier', 'loyalty_status', 'updated_at'))) > 0) AS BIGINT) AS with_other_fields
FROM (SELECT file_date, json_keys(payload) AS k FROM crm_raw WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
GROUP BY file_date
"""

DQ_REPORT_SQL = f"""
SELECT check_name, CASE WHEN issue_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status, issue_count
FROM (SELECT * FROM ({GOLD_CHECKS_SQL}) UNION ALL SELECT * FROM ({INVALID_TIERS_SQL}))
ORDER BY status DESC, issue_count DESC, check_name
"""

DQ_GATE_SQL = f"""
SELECT count(*) FILTER (WHERE status <> 'PASS') = 0 AS passed, CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed_checks
FROM ({DQ_REPORT_SQL})
"""

SALES_BY_TIER_AT_SALE_TIME_SQL = f"""
SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS month, h.loyalty_tier, CAST(count(*) AS BIGINT) AS transactions,
       sum(CASE WHEN s.is_return THEN -s.sale_amount ELSE s.sale_amount END) AS net_amount
FROM ({LATEST_SILVER_AS_OF_SQL}) s
LEFT JOIN ({history_sql()}) h
  ON s.customer_id = h.customer_id AND h.effective_start <= s.sale_ts AND (h.effective_end IS NULL OR s.sale_ts < h.effective_end)
WHERE s.sale_date >= DATE '2024-01-01' AND s.sale_date < DATE '2025-01-01'
GROUP BY 1, 2
"""


def _single(check: str) -> str:
    return f"SELECT check_name, issue_count FROM ({GOLD_CHECKS_SQL}) WHERE check_name = '{check}'"


# Query name -> reference SQL.
REPORT_SQL = {
    "normalize_pos": f"SELECT * FROM ({SILVER_TRANSACTIONS_SQL}) WHERE source_system = 'POS'",
    "normalize_ecom": f"SELECT * FROM ({SILVER_TRANSACTIONS_SQL}) WHERE source_system = 'ECOM'",
    "unify_transactions": SILVER_TRANSACTIONS_SQL,
    "transactions_latest": LATEST_SILVER_SQL,
    "latest_transactions": LATEST_TRANSACTIONS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "monthly_growth": MONTHLY_GROWTH_SQL,
    "daily_sales_by_store": DAILY_SALES_BY_STORE_SQL,
    "return_rate_by_product": RETURN_RATE_BY_PRODUCT_SQL,
    "channel_daily_summary": CHANNEL_DAILY_SUMMARY_SQL,
    "last_purchase": LAST_PURCHASE_SQL,
    "version_counts": VERSION_COUNTS_SQL,
    "dq_transaction_id_not_null": _single("transactions_transaction_id_not_null"),
    "dq_customer_id_not_null": _single("transactions_customer_id_not_null"),
    "dq_amount_non_negative": _single("transactions_sale_amount_non_negative"),
    "dq_quantity_positive": _single("transactions_quantity_positive"),
    "dq_unique_transaction_id": _single("transactions_no_duplicate_transaction_id"),
    "stage_crm": crm_staging_sql(),
    "record_hash": crm_hashed_sql(),
    "scd2_history": history_sql(),
    "scd2_current": f"SELECT * FROM ({history_sql()}) WHERE is_current",
    "customer_profiles": PROFILES_SQL,
    "customer_profiles_as_of": CUSTOMER_PROFILES_AS_OF_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "customer_lifetime_value_since_registration": CUSTOMER_LIFETIME_VALUE_SINCE_REGISTRATION_SQL,
    "active_tier_customers": ACTIVE_TIER_CUSTOMERS_SQL,
    "active_customers_by_country_tier": ACTIVE_CUSTOMERS_BY_COUNTRY_TIER_SQL,
    "customers_without_profile": CUSTOMERS_WITHOUT_PROFILE_SQL,
    "tier_transitions_by_month": TIER_TRANSITIONS_BY_MONTH_SQL,
    "dq_loyalty_tier_valid": INVALID_TIERS_SQL,
    "lookback_window": LOOKBACK_WINDOW_SQL,
    "upsert_newer": UPSERT_NEWER_SQL,
    "reconcile_daily": RECONCILE_DAILY_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "clean_inventory": CLEAN_INVENTORY_SQL,
    "inventory_latest_snapshot": INVENTORY_LATEST_SNAPSHOT_SQL,
    "stock_outs_by_day": STOCK_OUTS_BY_DAY_SQL,
    "rejected_payloads": REJECTED_PAYLOADS_SQL,
    "bronze_parse_report": BRONZE_PARSE_REPORT_SQL,
    "crm_field_drift_report": CRM_FIELD_DRIFT_REPORT_SQL,
    "dq_report": DQ_REPORT_SQL,
    "dq_gate": DQ_GATE_SQL,
    "sales_by_tier_at_sale_time": SALES_BY_TIER_AT_SALE_TIME_SQL,
}
