"""Typing raw payloads: field mapping, dropped rows, exact amounts, strict timestamps."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tillstream.operators import customers, normalize

# Every payload in this module is made up for the test; some are deliberately malformed
# (truncated, not JSON, wrong field types) to exercise the typing rules.

RAW = "source_system string, payload string, ingestion_timestamp timestamp"
RAW_FILE = "source_system string, payload string, file_date date, ingestion_timestamp timestamp"
T0 = datetime(2024, 3, 2, 0, 0, 0)


def _raw(spark, source, payloads):
    return spark.createDataFrame([(source, p, T0) for p in payloads], RAW)


def _by_id(rows):
    return {r["transaction_id"]: r for r in rows}


def test_pos_field_mapping(spark):
    rows = _by_id(
        normalize.normalize_pos(
            _raw(
                spark,
                "POS",
                [
                    '{"transaction_id":"T1","timestamp":"2024-03-01T10:00:00Z","store_id":"S001","customer_id":"C007","amount":19.90}',
                    '{"transaction_id":"T2","product_id":"SKU9","event_type":"RETURN"}',
                    '{"transaction_id":"T3","timestamp":"2024-03-01T01:00:00+05:30","store_id":"WEB","quantity":"1.5","amount":"n/a"}',
                    '{"transaction_id":"T4","amount":12345678901234567.89}',
                    '{"transaction_id":"T6","product_id":10000047,"quantity":"3","store_id":" S00012 ","customer_id":"guest"}',
                    '{"amount":5}',
                    '{"transaction_id":{"x":1}}',
                    "{bad",
                    "[1,2]",
                    "",
                ],
            )
        ).collect()
    )
    assert set(rows) == {"T1", "T2", "T3", "T4", "T6"}
    t1 = rows["T1"]
    assert (t1.store_id, t1.customer_id, t1.product_id, t1.quantity) == (1, 7, None, 1)
    assert t1.sale_amount == Decimal("19.900000000") and t1.is_return is False
    assert t1.sale_date == date(2024, 3, 1) and t1.source_system == "POS"
    t2 = rows["T2"]
    assert t2.product_id is None and t2.sale_date is None and t2.is_return is True
    t3 = rows["T3"]
    assert t3.sale_date == date(2024, 2, 29) and t3.store_id is None
    assert t3.quantity == 1 and t3.sale_amount is None
    assert rows["T4"].sale_amount == Decimal("12345678901234567.890000000")
    t6 = rows["T6"]
    assert (t6.product_id, t6.quantity, t6.store_id, t6.customer_id) == (10000047, 3, 12, None)


def test_unreadable_timestamp_fails_unless_lenient(spark):
    raw = _raw(spark, "POS", ['{"transaction_id":"T5","timestamp":"nope"}', '{"transaction_id":"T7","timestamp":"2024"}'])
    with pytest.raises(PySparkException):
        normalize.normalize_pos(raw).collect()
    lenient = _by_id(normalize.normalize_pos(raw, lenient=True).collect())
    assert lenient["T5"].sale_ts is None and lenient["T5"].sale_date is None
    assert lenient["T7"].sale_ts is None


def test_dropped_rows_are_not_checked_for_timestamps(spark):
    raw = _raw(spark, "POS", ['{"timestamp":"nope"}', '{"transaction_id":"T1"}'])
    assert [r.transaction_id for r in normalize.normalize_pos(raw).collect()] == ["T1"]


def test_ecom_mapping(spark):
    rows = _by_id(
        normalize.normalize_ecom(
            _raw(
                spark,
                "ECOM",
                [
                    '{"order_id":"E1","store_id":"S9","total_amount":"30","is_return":true}',
                    '{"order_id":"E2","is_return":1}',
                    '{"order_id":"E3","is_return":"TRUE","customer_id":123}',
                    '{"order_id":"E4","is_return":"yes"}',
                ],
            )
        ).collect()
    )
    assert rows["E1"].store_id == 0 and rows["E1"].sale_amount == Decimal("30") and rows["E1"].is_return
    assert rows["E2"].is_return is False and rows["E4"].is_return is False
    assert rows["E3"].is_return is True and rows["E3"].customer_id == 123
    assert all(r.source_system == "ECOM" for r in rows.values())


def test_rejected_reasons_complete_the_raw_count(spark):
    payloads = ['{"transaction_id":"T1"}', '{"amount":5}', '{"transaction_id":{"x":1}}', "{bad", "", '"s"', "[1]"]
    raw = _raw(spark, "POS", payloads + payloads[:2])
    kept = normalize.normalize_pos(raw).count()
    rejected = normalize.rejected_sales(raw, normalize.POS).collect()
    assert kept + len(rejected) == raw.count()
    reasons = sorted(r.reason for r in rejected)
    assert reasons == ["missing_id", "missing_id", "missing_id", "not_object", "not_object", "not_object", "not_object"]


def test_stage_crm(spark):
    raw = spark.createDataFrame(
        [
            ("CRM", '{"customer_id":"C7","membership_tier":"Gold","loyalty_status":"Bronze"}', date(2024, 1, 1), T0),
            ("CRM", '{"customer_id":"guest","registration_date":"2024"}', date(2024, 1, 1), T0),
            ("CRM", '{"customer_id":"C8","loyalty_tier":"","registration_date":"2023-04-01","updated_at":"2024-01-05 10:00:00"}', date(2024, 1, 1), T0),
            ("CRM", '{"country":"DE"}', date(2024, 1, 1), T0),
        ],
        RAW_FILE,
    )
    rows = customers.stage_crm(raw).collect()
    assert len(rows) == 3
    by_id = {r.customer_id: r for r in rows}
    assert by_id[7].loyalty_tier == "Gold" and by_id[7].profile_updated_ts == T0
    assert by_id[None].registration_date is None
    assert by_id[8].loyalty_tier == "" and by_id[8].registration_date == date(2023, 4, 1)
    assert by_id[8].profile_updated_ts == datetime(2024, 1, 5, 10, 0, 0)


def test_each_field_is_examined_once(spark):
    raw = _raw(spark, "POS", ["{}"])
    for feed in (normalize.POS, normalize.ECOM):
        plan = normalize.normalize_sales(raw, feed)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("schemaOfVariant(") == len(feed.fields)
        assert plan.count("from_json(") == 1
