"""Column lists of the Bronze, Silver and Gold tables, in table order."""

from __future__ import annotations

RAW_STREAM_SCHEMA = "source_system string, payload string, ingestion_timestamp timestamp"
RAW_FILE_SCHEMA = "source_system string, payload string, file_date date, ingestion_timestamp timestamp"

SILVER_TRANSACTION_COLUMNS = (
    "transaction_id",
    "sale_ts",
    "sale_date",
    "product_id",
    "store_id",
    "customer_id",
    "quantity",
    "sale_amount",
    "is_return",
    "source_system",
    "ingestion_timestamp",
)
SILVER_TRANSACTION_SCHEMA = (
    "transaction_id string, sale_ts timestamp, sale_date date, product_id bigint, "
    "store_id bigint, customer_id bigint, quantity bigint, sale_amount decimal(38,9), "
    "is_return boolean, source_system string, ingestion_timestamp timestamp"
)

# Gold keeps neither the sale instant nor the source system.
GOLD_TRANSACTION_COLUMNS = (
    "transaction_id",
    "sale_date",
    "product_id",
    "store_id",
    "customer_id",
    "quantity",
    "sale_amount",
    "is_return",
    "ingestion_timestamp",
)
GOLD_TRANSACTION_SCHEMA = (
    "transaction_id string, sale_date date, product_id bigint, store_id bigint, "
    "customer_id bigint, quantity bigint, sale_amount decimal(38,9), is_return boolean, "
    "ingestion_timestamp timestamp"
)

CRM_STAGING_COLUMNS = (
    "customer_id",
    "country",
    "registration_date",
    "loyalty_tier",
    "profile_updated_ts",
    "ingestion_timestamp",
)

HISTORY_COLUMNS = (
    "customer_id",
    "country",
    "registration_date",
    "loyalty_tier",
    "effective_start",
    "effective_end",
    "is_current",
    "record_hash",
    "ingestion_timestamp",
)
HISTORY_SCHEMA = (
    "customer_id bigint, country string, registration_date date, loyalty_tier string, "
    "effective_start timestamp, effective_end timestamp, is_current boolean, "
    "record_hash string, ingestion_timestamp timestamp"
)

PROFILE_COLUMNS = ("customer_id", "country", "registration_date", "loyalty_tier", "is_active")
PROFILE_SCHEMA = (
    "customer_id bigint, country string, registration_date date, loyalty_tier string, "
    "is_active boolean"
)

INVENTORY_COLUMNS = (
    "snapshot_date",
    "product_id",
    "store_id",
    "product_name",
    "quantity_on_hand",
    "price",
    "ingestion_timestamp",
)
INVENTORY_SCHEMA = (
    "snapshot_date date, product_id bigint, store_id bigint, product_name string, "
    "quantity_on_hand bigint, price decimal(38,9), ingestion_timestamp timestamp"
)

SILVER_LOAD_SCHEMA = (
    "ingestion_date date, source_system string, rows_read bigint, rows_rejected bigint, "
    "rows_appended bigint, rows_repeated bigint, new_ids bigint, known_ids bigint"
)

DQ_REPORT_SCHEMA = "check_name string, status string, issue_count bigint"
