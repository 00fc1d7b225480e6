"""Streams over tables that are folders of several Parquet files."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from tillstream.plans import runs
from tillstream.schemas import RAW_FILE_SCHEMA, RAW_STREAM_SCHEMA
from tillstream.sources.landing import LINE_SCHEMA
from tillstream.streaming.pos import MESSAGE_SCHEMA

# Messages, export lines and payloads are made up for the test.
ARRIVED = datetime(2025, 1, 3, 12)


def _sale(number):
    return json.dumps({"transaction_id": f"t{number}", "store_id": 1, "customer_id": 7, "amount": 2, "quantity": 1, "timestamp": "2025-01-02T10:00:00Z"})


@pytest.fixture()
def folder(spark, scratch):
    order = json.dumps({"order_id": "o1", "total_amount": 3, "timestamp": "2025-01-02T10:00:00Z"})
    customer = json.dumps({"customer_id": 7, "country": "PT", "loyalty_tier": "Gold", "registration_date": "2024-01-01", "last_updated": "2024-01-01T00:00:00Z"})
    stock = json.dumps({"store_id": 1, "product_id": 2, "quantity_on_hand": 3})
    messages = [(f"m{n}", ARRIVED, "1", _sale(n)) for n in (1, 2, 3, 3)]
    tables = {
        "pos_messages": (messages, MESSAGE_SCHEMA),
        "landing_files": ([("ecom/2025-01-03.json", 1, order)], LINE_SCHEMA),
        "pos_raw": ([("POS", _sale(0), datetime(2024, 12, 31))], RAW_STREAM_SCHEMA),
        "ecom_raw": ([], RAW_STREAM_SCHEMA),
        "crm_raw": ([("CRM", customer, date(2024, 1, 1), datetime(2024, 1, 1))], RAW_FILE_SCHEMA),
        "inventory_raw": ([("ERP", stock, date(2025, 1, 1), datetime(2025, 1, 1))], RAW_FILE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_messages_are_landed(spark, folder):
    assert sorted(row["payload"] for row in runs.stream_land_pos(spark, folder).collect()) == [_sale(n) for n in (1, 2, 3, 3)]


def test_messages_are_kept_once(spark, folder):
    assert sorted(row["message_id"] for row in runs.stream_message_dedup(spark, folder).collect()) == ["m1", "m2", "m3"]


def test_messages_count_per_customer_group(spark, folder):
    rows = runs.stream_sales_by_country_tier(spark, folder).select("country", "loyalty_tier", "sales", "customers").collect()
    assert [tuple(row) for row in rows] == [("PT", "Gold", 3, 1)]


def test_messages_count_per_store(spark, folder):
    rows = runs.stream_sales_by_store_day(spark, folder).select("store_id", "sale_date", "sales").collect()
    assert [tuple(row) for row in rows] == [(1, date(2025, 1, 2), 3)]


def test_messages_and_files_reach_gold(spark, folder):
    assert sorted(row["transaction_id"] for row in runs.landing_to_gold(spark, folder).collect()) == ["o1", "t0", "t1", "t2", "t3"]
