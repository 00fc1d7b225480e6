"""Latest wins, lookback bounds, strict-newer upsert, profiles and the sales reports."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from tillstream.operators import analytics, quality, versions
from tillstream.schemas import GOLD_TRANSACTION_SCHEMA, SILVER_TRANSACTION_SCHEMA

# Transactions and profiles here are made up for the test.


def _gold(spark, rows):
    return spark.createDataFrame(rows, GOLD_TRANSACTION_SCHEMA)


def _row(tid, day, amount, ret=False, product=1, customer=1, qty=1, ing=datetime(2024, 1, 1), store=1):
    return (tid, day, product, store, customer, qty, None if amount is None else Decimal(str(amount)), ret, ing)


def test_latest_wins_by_arrival_not_sale_time(spark):
    rows = [
        ("T1", datetime(2024, 1, 5), date(2024, 1, 5), 1, 1, 1, 1, Decimal("1"), False, "POS", datetime(2024, 1, 5)),
        ("T1", datetime(2024, 1, 1), date(2024, 1, 1), 1, 1, 1, 1, Decimal("2"), False, "POS", datetime(2024, 1, 9)),
        ("t1", datetime(2024, 1, 1), date(2024, 1, 1), 1, 1, 1, 1, Decimal("3"), False, "POS", datetime(2024, 1, 2)),
    ]
    got = {r.transaction_id: r.sale_amount for r in versions.latest_wins(spark.createDataFrame(rows, SILVER_TRANSACTION_SCHEMA)).collect()}
    assert got == {"T1": Decimal("2.000000000"), "t1": Decimal("3.000000000")}


def test_lookback_bounds_are_inclusive(spark):
    as_of = "2024-06-10T00:00:00Z"
    rows = [
        ("A", None, date(2023, 1, 1), 1, 1, 1, 1, Decimal("1"), False, "POS", datetime(2024, 6, 7, 0, 0, 0)),
        ("B", None, None, 1, 1, 1, 1, Decimal("1"), False, "POS", datetime(2024, 6, 6, 23, 59, 59, 999999)),
        ("C", None, None, 1, 1, 1, 1, Decimal("1"), False, "POS", datetime(2024, 6, 10, 0, 0, 0)),
        ("D", None, None, 1, 1, 1, 1, Decimal("1"), False, "POS", datetime(2024, 6, 10, 0, 0, 1)),
    ]
    got = sorted(r.transaction_id for r in versions.lookback_window(spark.createDataFrame(rows, SILVER_TRANSACTION_SCHEMA), as_of, 3).collect())
    assert got == ["A", "C"]


def test_upsert_strictly_newer(spark):
    t = datetime(2024, 1, 2)
    target = _gold(spark, [_row("N", date(2024, 1, 1), 1, ing=t), _row("E", date(2024, 1, 1), 1, ing=t),
                           _row("O", date(2024, 1, 1), 1, ing=t), _row("K", date(2024, 1, 1), 1, ing=t)])
    source = _gold(spark, [_row("N", date(2024, 1, 3), None, ing=datetime(2024, 1, 3)), _row("E", date(2024, 1, 1), 2, ing=t),
                           _row("O", date(2024, 1, 1), 3, ing=datetime(2024, 1, 1)), _row("I", date(2024, 1, 1), 4, ing=t)])
    got = {r.transaction_id: r for r in versions.upsert_newer(target, source).collect()}
    assert got["N"].sale_amount is None and got["N"].sale_date == date(2024, 1, 3)
    assert got["E"].sale_amount == Decimal("1.000000000")
    assert got["O"].sale_amount == Decimal("1.000000000")
    assert got["I"].sale_amount == Decimal("4.000000000") and "K" in got
    again = versions.upsert_newer(versions.upsert_newer(target, source), source)
    assert sorted(again.collect()) == sorted(versions.upsert_newer(target, source).collect())


def test_append_new_versions_is_idempotent(spark):
    rows = [("A", None, None, None, None, None, 1, None, False, "POS", datetime(2024, 1, 1))] * 3
    stored = spark.createDataFrame(rows[:1], SILVER_TRANSACTION_SCHEMA)
    batch = spark.createDataFrame(rows + [("B", None, None, None, None, None, 1, None, False, "POS", datetime(2024, 1, 1))] * 2, SILVER_TRANSACTION_SCHEMA)
    new = versions.append_new_versions(stored, batch).collect()
    assert [r.transaction_id for r in new] == ["B"]
    assert versions.append_new_versions(stored.unionByName(spark.createDataFrame(new, SILVER_TRANSACTION_SCHEMA)), batch).count() == 0


def test_monthly_growth_examples(spark):
    gold = _gold(spark, [_row("a", date(2024, 1, 5), 100), _row("b", date(2024, 3, 5), 150),
                         _row("c", date(2024, 4, 5), 0), _row("d", date(2024, 5, 5), 20),
                         _row("r", date(2024, 2, 5), 70, ret=True), _row("x", date(2023, 12, 5), 5)])
    got = [(r.month, r.mom_growth_percent) for r in analytics.monthly_growth(gold, 2024).collect()]
    assert got == [(date(2024, 1, 1), Decimal("0.00")), (date(2024, 3, 1), Decimal("50.00")),
                   (date(2024, 4, 1), Decimal("-100.00")), (date(2024, 5, 1), Decimal("0.00"))]


def test_top_products_null_product_ranks(spark):
    gold = _gold(spark, [_row("a", date(2024, 2, 1), 900, product=None), _row("b", date(2024, 2, 1), 10, product=2),
                         _row("c", date(2024, 2, 1), 5000, product=3, ret=True)])
    got = [(r.product_id, r.total_sale_amount) for r in analytics.top_products(gold, 2024, 5).collect()]
    assert got == [(None, Decimal("900.000000000")), (2, Decimal("10.000000000"))]


def _profiles(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, country string, registration_date date, loyalty_tier string, is_active boolean")


def test_active_tier_threshold_is_strict(spark):
    gold = _gold(spark, [_row("a", date(2024, 1, 1), 100, customer=1), _row("b", date(2024, 1, 1), 100.01, customer=2),
                         _row("c", date(2024, 1, 1), 500, customer=3), _row("d", date(2024, 1, 1), 500, customer=4, ret=True)])
    profiles = _profiles(spark, [(1, "DE", None, "Gold", True), (2, "DE", None, "Gold", True), (3, "DE", None, "gold", True), (4, "DE", None, "Gold", True)])
    assert analytics.active_tier_customers(gold, profiles, "Gold", 100).collect()[0][0] == 1


def test_lifetime_value(spark):
    gold = _gold(spark, [_row("a", date(2024, 1, 1), 100, customer=1), _row("b", date(2024, 1, 2), 30, customer=1, ret=True),
                         _row("c", date(2024, 1, 1), 30, customer=2, ret=True), _row("d", date(2023, 1, 1), 50, customer=4)])
    profiles = _profiles(spark, [(1, "DE", None, "Gold", True), (2, "FR", None, "Gold", True), (3, "IT", None, "Gold", True),
                                 (4, "AT", date(2023, 6, 1), "Gold", True)])
    got = [(r.customer_id, r.clv_amount) for r in analytics.customer_lifetime_value(gold, profiles).collect()]
    assert got == [(1, Decimal("70.000000000")), (4, Decimal("50.000000000")), (2, Decimal("-30.000000000"))]
    since = {r.customer_id for r in analytics.customer_lifetime_value_since_registration(gold, profiles).collect()}
    assert since == {1, 2}


def test_activity_window_clamps_to_month_end(spark):
    current = spark.createDataFrame(
        [(c, "DE", None, "Gold") for c in (1, 2, 3, 4)], "customer_id bigint, country string, registration_date date, loyalty_tier string"
    )
    gold = _gold(spark, [_row("a", date(2024, 2, 29), 1, customer=1), _row("b", date(2024, 2, 28), 1, customer=2),
                         _row("c", date(2024, 8, 1), 1, customer=3, ret=True)])
    got = {r.customer_id: r.is_active for r in analytics.customer_profiles(current, gold, "2024-08-31T12:00:00Z", 6).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_quantiles_lie_within_rank_bounds(spark):
    amounts = list(range(1, 1001))
    gold = _gold(spark, [_row(str(a), date(2024, 1, 1), a) for a in amounts])
    r = analytics.approx_sale_amount_quantiles_by_store(gold).collect()[0]
    assert r.n == 1000
    for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert abs(value - q * 1000) <= 10


def test_quality_checks(spark):
    gold = _gold(spark, [("T1", None, None, None, None, 0, Decimal("-1"), False, None),
                         (None, None, None, None, 7, None, Decimal("0"), False, None),
                         ("T1", None, None, None, 7, 0, None, True, None),
                         ("T1", None, None, None, 7, 1, None, False, None)])
    profiles = _profiles(spark, [(1, None, None, t, True) for t in ("gold", "Platinum", "Gold", None)])
    report = quality.dq_report(gold, profiles).collect()
    counts = {r.check_name: r.issue_count for r in report}
    assert counts == {
        quality.TRANSACTION_ID_NOT_NULL: 1,
        quality.CUSTOMER_ID_NOT_NULL: 1,
        quality.AMOUNT_NON_NEGATIVE: 1,
        quality.QUANTITY_POSITIVE: 2,
        quality.UNIQUE_TRANSACTION_ID: 1,
        quality.LOYALTY_TIER_VALID: 2,
    }
    statuses = [r.status for r in report]
    assert statuses == sorted(statuses, reverse=True)
    gate = quality.dq_gate(quality.dq_report(gold, profiles)).collect()[0]
    assert gate.passed is False and gate.failed_checks == 6


def test_empty_tables_pass(spark):
    report = quality.dq_report(_gold(spark, []), _profiles(spark, [])).collect()
    assert len(report) == 6 and all(r.status == "PASS" and r.issue_count == 0 for r in report)


def test_daily_store_totals(spark):
    gold = _gold(spark, [_row("a", date(2024, 1, 1), 10, store=0), _row("b", date(2024, 1, 1), 4, store=0, ret=True),
                         _row("c", date(2024, 1, 1), None, store=5, ret=True)])
    got = {r.store_id: r for r in analytics.daily_sales_by_store(gold).collect()}
    assert got[0].net_amount == Decimal("6.000000000") and (got[0].sales, got[0].returns) == (1, 1)
    assert got[5].net_amount is None and got[5].gross_amount is None
