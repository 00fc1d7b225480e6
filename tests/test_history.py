"""Customer history: digests, Type 2 versions, batch close/open and structural checks."""

from __future__ import annotations

import hashlib
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from tillstream.operators import customers, quality

# Customer rows here are made up for the test.

STAGED = (
    "customer_id bigint, country string, registration_date date, loyalty_tier string, "
    "profile_updated_ts timestamp, ingestion_timestamp timestamp"
)


def _t(hour: int) -> datetime:
    return datetime(2024, 1, 1, hour)


def _history(spark, rows):
    staged = spark.createDataFrame(rows, STAGED)
    out = customers.history_from_changes(customers.with_record_hash(staged))
    return sorted((r.loyalty_tier, r.effective_start, r.effective_end, r.is_current) for r in out.collect())


def test_hash_vectors(spark):
    df = spark.createDataFrame(
        [(7, "DE", date(2023, 4, 1), "Gold", _t(1), _t(1)), (8, None, None, None, _t(1), _t(1))], STAGED
    )
    got = {r.customer_id: r.record_hash for r in customers.with_record_hash(df).collect()}
    assert got[7] == "fb426d30e8a64634bb74a6eeff48de38a5c085dcf0432e18dba247cce93d8861"
    assert got[8] == "812284492d395e237d7fdec9317b2baefac8286a9199dcb3ad4026c28f6cbfc8"
    assert got[7] == hashlib.sha256(b"7|DE|2023-04-01|Gold").hexdigest()


def test_repeat_is_dropped(spark):
    rows = [(1, "DE", None, "Silver", _t(1), _t(1)), (1, "DE", None, "Silver", _t(2), _t(2))]
    assert _history(spark, rows) == [("Silver", _t(1), None, True)]


def test_changes_in_time_order_whatever_the_arrival(spark):
    expected = [("Gold", _t(2), _t(3), False), ("Silver", _t(1), _t(2), False), ("Silver", _t(3), None, True)]
    in_order = [(1, "DE", None, "Silver", _t(1), _t(1)), (1, "DE", None, "Gold", _t(2), _t(2)), (1, "DE", None, "Silver", _t(3), _t(3))]
    late = [(1, "DE", None, "Silver", _t(1), _t(1)), (1, "DE", None, "Silver", _t(3), _t(3)), (1, "DE", None, "Gold", _t(2), _t(9))]
    assert _history(spark, in_order) == expected
    assert _history(spark, late) == expected


def test_later_ingestion_wins_at_equal_update_time(spark):
    rows = [(1, "DE", None, "Silver", _t(1), _t(1)), (1, "DE", None, "Gold", _t(1), _t(5))]
    assert _history(spark, rows) == [("Gold", _t(1), None, True)]


def test_history_laws_on_random_changes(spark):
    rng = random.Random(7)
    rows = []
    for cid in range(1, 30):
        for _ in range(rng.randint(1, 8)):
            ts = _t(rng.randint(0, 20))
            rows.append((cid, "DE", None, rng.choice(["Gold", "Silver", None, ""]), ts, ts.replace(minute=rng.randint(0, 59))))
    staged = spark.createDataFrame(rows, STAGED)
    history = customers.history_from_changes(customers.with_record_hash(staged))
    checks = {r.check_name: r.issue_count for r in quality.scd_integrity(history).collect()}
    assert checks == {"scd_one_current_per_customer": 0, "scd_end_after_start": 0, "scd_no_overlap": 0, "scd_current_flag": 0}
    # Independent of arrival order: a shuffled copy gives the same history.
    shuffled = rows[:]
    rng.shuffle(shuffled)
    again = customers.history_from_changes(customers.with_record_hash(spark.createDataFrame(shuffled, STAGED)))
    assert sorted(map(repr, history.collect())) == sorted(map(repr, again.collect()))


def test_close_and_open_one_batch(spark):
    base = [(1, "DE", None, "Silver", _t(1), _t(1)), (2, "DE", None, "Gold", _t(1), _t(1))]
    history = customers.history_from_changes(customers.with_record_hash(spark.createDataFrame(base, STAGED)))
    batch = spark.createDataFrame(
        [(1, "DE", None, "Gold", _t(5), _t(5)), (2, "DE", None, "Gold", _t(6), _t(6)), (3, "FR", None, "Bronze", _t(7), _t(7))],
        STAGED,
    )
    changes = customers.batch_changes(customers.with_record_hash(batch))
    closed = {r.customer_id: r for r in customers.close_changed(history, changes).collect()}
    assert closed[1].effective_end == _t(5) and closed[1].is_current is False
    assert closed[2].effective_end is None and closed[2].is_current is True
    opened = sorted(r.customer_id for r in customers.open_changed(history, changes).collect())
    assert opened == [1, 3]
    applied = customers.close_changed(history, changes).unionByName(customers.open_changed(history, changes))
    assert all(r.status == "PASS" for r in quality.scd_integrity(applied).collect())


def test_integrity_checks_fail_on_broken_history(spark):
    history = spark.createDataFrame(
        [
            (1, None, None, "Gold", _t(1), None, True, "h", _t(1)),
            (1, None, None, "Gold", _t(2), None, True, "h", _t(2)),
            (2, None, None, "Gold", _t(5), _t(3), False, "h", _t(1)),
            (3, None, None, "Gold", _t(1), _t(4), True, "h", _t(1)),
        ],
        "customer_id bigint, country string, registration_date date, loyalty_tier string, effective_start timestamp, "
        "effective_end timestamp, is_current boolean, record_hash string, ingestion_timestamp timestamp",
    )
    checks = {r.check_name: (r.status, r.issue_count) for r in quality.scd_integrity(history).collect()}
    assert checks["scd_one_current_per_customer"] == ("FAIL", 2)
    assert checks["scd_end_after_start"] == ("FAIL", 1)
    assert checks["scd_no_overlap"] == ("FAIL", 1)
    assert checks["scd_current_flag"] == ("FAIL", 1)


def test_tier_transitions(spark):
    rows = [(1, "DE", None, "Silver", _t(1), _t(1)), (1, "DE", None, "Gold", _t(2), _t(2)), (1, "FR", None, "Gold", _t(3), _t(3))]
    history = customers.history_from_changes(customers.with_record_hash(spark.createDataFrame(rows, STAGED)))
    got = customers.tier_transitions_by_month(history).collect()
    assert [(r.from_tier, r.to_tier, r.transitions, r.month) for r in got] == [("Silver", "Gold", 1, date(2024, 1, 1))]


def test_versions_at_instant(spark):
    rows = [(1, "DE", None, "Silver", _t(1), _t(1)), (1, "DE", None, "Gold", _t(2), _t(2)), (2, "DE", None, "Gold", _t(3), _t(3))]
    history = customers.history_from_changes(customers.with_record_hash(spark.createDataFrame(rows, STAGED)))
    at = customers.versions_at(history, _t(2)).select("customer_id", "loyalty_tier").collect()
    assert [(r.customer_id, r.loyalty_tier) for r in at] == [(1, "Gold")]
    assert customers.versions_at(history, _t(2)).where(F.col("customer_id") == 2).count() == 0
