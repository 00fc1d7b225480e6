"""The two replaceable views downstream steps read: latest transactions and CRM staging.

The views are defined in SQL over the tables' folders, so every query
re-lists the files and sees rows appended after the view was registered.
A view over an already-read DataFrame would keep its old file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.functions.payload import ARRAY_END, ARRAY_START, PARSER_OPTIONS, elements_schema
from tillstream.functions.temporal import DATE_TEXT, INSTANT_TEXT
from tillstream.operators.customers import CRM_FIELDS, TIER_FIELDS
from tillstream.schemas import SILVER_TRANSACTION_COLUMNS
from tillstream.sources.bronze import parquet_source

LATEST_VIEW = "silver.transactions_latest"
STAGING_VIEW = "silver.crm_customer_staging"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _field_text(field: str) -> str:
    value = f"_p.`{field}`"
    kind = f"schema_of_variant({value})"
    scalar = f"coalesce(NOT (startswith({kind}, 'OBJECT') OR startswith({kind}, 'ARRAY') OR {kind} = 'VOID'), false)"
    return f"CASE WHEN {scalar} THEN try_variant_get({value}, '$', 'string') END"


def latest_view_sql(silver_path: str) -> str:
    """SELECT of the latest-ingested version of every transaction id in a Silver folder."""
    cols = ", ".join(SILVER_TRANSACTION_COLUMNS)
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in SILVER_TRANSACTION_COLUMNS if c not in ("transaction_id", "ingestion_timestamp"))
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id "
        f"ORDER BY ingestion_timestamp DESC, {ties}) AS _version_rank FROM {parquet_source(silver_path)}) "
        f"WHERE _version_rank = 1"
    )


def staging_view_sql(crm_source: str) -> str:
    """SELECT of typed CRM staging rows over a table expression with the raw CRM rows."""
    options = "map(" + ", ".join(f"'{name}', '{value}'" for name, value in PARSER_OPTIONS.items()) + ")"
    raw_id = _field_text("customer_id")
    usable = f"_p IS NOT NULL AND ({raw_id}) IS NOT NULL"
    reg = _field_text("registration_date")
    upd = _field_text("updated_at")
    updated = (
        f"CASE WHEN ({upd}) IS NULL THEN CAST(NULL AS TIMESTAMP) ELSE coalesce("
        f"CASE WHEN ({upd}) RLIKE {_literal(INSTANT_TEXT)} THEN try_cast(({upd}) AS TIMESTAMP) END, "
        f"CAST(raise_error(concat('unreadable CRM updated_at: ', ({upd}))) AS TIMESTAMP)) END"
    )
    row = (
        f"named_struct("
        f"'customer_id', try_cast(regexp_substr(({raw_id}), '[0-9]+') AS BIGINT), "
        f"'country', {_field_text('country')}, "
        f"'registration_date', CASE WHEN ({reg}) RLIKE {_literal(DATE_TEXT)} THEN try_cast(({reg}) AS DATE) END, "
        f"'loyalty_tier', coalesce({', '.join(_field_text(t) for t in TIER_FIELDS)}), "
        f"'profile_updated_ts', coalesce({updated}, ingestion_timestamp), "
        f"'ingestion_timestamp', ingestion_timestamp)"
    )
    return (
        f"SELECT inline(CASE WHEN {usable} THEN array({row}) END) FROM "
        f"(SELECT *, CASE WHEN size(_e) = 2 THEN _e[0] END AS _p FROM "
        f"(SELECT *, from_json(concat('{ARRAY_START}', payload, '{ARRAY_END}'), {_literal(elements_schema(CRM_FIELDS))}, {options}) AS _e FROM {crm_source}))"
    )


def register_views(lake, bronze=None) -> list[str]:
    """Create or replace both views (the latest view once Silver exists); returns their names."""
    spark = lake.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS silver LOCATION {_literal(lake.root.rstrip('/') + '/_catalog/silver.db')}")
    if lake.exists("transactions"):
        spark.sql(f"CREATE OR REPLACE VIEW {LATEST_VIEW} AS {latest_view_sql(lake.path('transactions'))}")
    if bronze is not None:
        spark.sql(f"CREATE OR REPLACE VIEW {STAGING_VIEW} AS {staging_view_sql(bronze.crm_source())}")
    return [LATEST_VIEW, STAGING_VIEW]


def view_row_counts(lake) -> DataFrame:
    """One row per view with the number of rows it returns now."""
    spark = lake.spark
    parts = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
        for name in (LATEST_VIEW, STAGING_VIEW)
    ]
    return parts[0].unionByName(parts[1])
