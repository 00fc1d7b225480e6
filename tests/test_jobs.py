"""Pipeline jobs: landing, merges, the quality gate, reruns, batch history and streams."""

from __future__ import annotations

import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators import customers, normalize, quality, versions
from tillstream.operators.quality import QualityGateError
from tillstream.plans import backfill, history_batches, jobs, layers
from tillstream.sources import landing, tables
from tillstream.sources.tables import Lakehouse
from tillstream.streaming import pos

# Export lines, payloads and messages built here are made up for the test; some are
# deliberately malformed.

LINES = "file_name string, line_number int, line string"
BOM = "﻿"


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_csv_landing_keeps_each_files_header(spark):
    lines = spark.createDataFrame(
        [
            ("crm/2024-01-01/crm_2024-01-01.csv", 1, BOM + "customer_id,membership_tier\r"),
            ("crm/2024-01-01/crm_2024-01-01.csv", 2, "C1,Gold\r"),
            ("crm/2024-01-01/crm_2024-01-01.csv", 2, "C1,Gold\r"),
            ("crm/2024-01-01/crm_2024-01-01.csv", 3, ""),
            ("crm/2024-01-02/crm_2024-01-02.csv", 1, "customer_id,country,loyalty_status"),
            ("crm/2024-01-02/crm_2024-01-02.csv", 2, 'C2,"D""E, x",'),
            ("erp/2024-01-02/inventory_2024-01-02.csv", 1, "product_id"),
            ("erp/2024-01-02/inventory_2024-01-02.csv", 2, "1"),
        ],
        LINES,
    )
    rows = landing.land_crm_csv(lines, "2025-01-04T00:00:00Z").collect()
    got = sorted((r.file_date, json.loads(r.payload)) for r in rows)
    assert got == [
        (date(2024, 1, 1), {"customer_id": "C1", "membership_tier": "Gold"}),
        (date(2024, 1, 2), {"customer_id": "C2", "country": 'D"E, x'}),
    ]
    assert all(r.source_system == "CRM" for r in rows)


def test_json_landing_is_verbatim(spark):
    lines = spark.createDataFrame(
        [("ecom/2024-01-01/orders.json", 1, '{"order_id":"E1"}'), ("ecom/2024-01-01/orders.json", 2, "{bad"),
         ("ecom/2024-01-01/orders.json", 3, ""), ("crm/x.csv", 1, "customer_id")],
        LINES,
    )
    got = sorted(r.payload for r in landing.land_ecom_files(lines, "2025-01-04T00:00:00Z").collect())
    assert got == ['{"order_id":"E1"}', "{bad"]


def test_merge_moves_rows_between_partitions(spark, scratch):
    lake = Lakehouse(spark, scratch)
    schema = "transaction_id string, sale_date date, product_id bigint, store_id bigint, customer_id bigint, quantity bigint, sale_amount decimal(38,9), is_return boolean, ingestion_timestamp timestamp"
    first = spark.createDataFrame([("A", date(2024, 1, 1), 1, 1, 1, 1, None, False, None)], schema).withColumn(
        "ingestion_timestamp", F.lit("2024-01-01 00:00:00").cast("timestamp")
    )
    jobs.merge_into_gold(lake, first)
    moved = first.withColumn("sale_date", F.lit(date(2024, 1, 2))).withColumn(
        "ingestion_timestamp", F.lit("2024-01-03 00:00:00").cast("timestamp")
    )
    gold = jobs.merge_into_gold(lake, moved).collect()
    assert [(r.transaction_id, r.sale_date) for r in gold] == [("A", date(2024, 1, 2))]
    # The same source again changes nothing.
    assert _rows(jobs.merge_into_gold(lake, moved)) == _rows(lake.read("gold_transactions"))


def test_merge_searches_gold_once(spark, scratch):
    lake = Lakehouse(spark, scratch)
    row = ("A", date(2024, 1, 1), 1, 1, 1, 1, None, False, datetime(2024, 1, 1))
    lake.overwrite("gold_transactions", spark.createDataFrame([row], schemas.GOLD_TRANSACTION_SCHEMA))
    newer = spark.createDataFrame([(*row[:-1], datetime(2024, 1, 5))], schemas.GOLD_TRANSACTION_SCHEMA)
    content, touched = jobs.plan_gold_merge(lake.read("gold_transactions"), newer)
    assert touched == [date(2024, 1, 1)]
    assert [r.ingestion_timestamp for r in content.collect()] == [datetime(2024, 1, 5)]
    # What is left to read are the affected dates; finding them again would scan the whole table.
    assert content._jdf.queryExecution().optimizedPlan().toString().count(" parquet") == 1


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_daily_refresh_gate_and_rerun(spark, scratch, small):
    lake = Lakehouse(spark, scratch)
    b = layers.bronze(spark, small)
    jobs.replay_bronze(lake, b, "2024-12-31T00:00:00Z")
    before = _rows(lake.read("gold_transactions"))
    with pytest.raises(QualityGateError):
        jobs.daily_refresh(lake, b, "2025-01-01T00:00:00Z")
    assert _rows(lake.read("gold_transactions")) == before
    assert jobs.read_report(lake, "2025-01-01T00:00:00Z").count() == 6
    # Without the gate the run publishes, and equals a replay at the same instant.
    jobs.daily_refresh(lake, b, "2025-01-01T00:00:00Z", gate=False)
    published = _rows(lake.read("gold_transactions"))
    assert published == _rows(versions.gold_as_of(layers.silver(b), "2025-01-01T00:00:00Z"))
    silver_rows = lake.read("transactions").count()
    jobs.daily_refresh(lake, b, "2025-01-01T00:00:00Z", gate=False)
    assert _rows(lake.read("gold_transactions")) == published
    assert lake.read("transactions").count() == silver_rows


def test_batch_history_equals_full_history(spark, scratch, small):
    lake = Lakehouse(spark, scratch)
    crm = layers.bronze(spark, small).crm_raw
    out = history_batches.maintain_history(lake, crm, batches_per_job=50)
    assert _rows(out) == _rows(customers.scd2_history(crm))
    cut = date(2024, 3, 31)
    assert _rows(history_batches.history_after(lake, cut)) == _rows(
        customers.scd2_history(crm.where(F.col("file_date") <= F.lit(cut)))
    )
    # Rerunning the last batch changes nothing.
    staged = spark.read.parquet(f"{scratch}/silver/crm_staged")
    last = max(history_batches.completed_batches(lake))
    history_batches.apply_batches(lake, staged, [last])
    assert _rows(history_batches.history_after(lake)) == _rows(out)


def test_late_rows_of_a_stored_batch_join_the_history(spark, scratch):
    # Customer rows made up for this test.
    def export(day, customer, tier, hour, landed):
        payload = json.dumps({"customer_id": customer, "loyalty_tier": tier, "updated_at": f"2024-01-0{day}T{hour:02d}:00:00Z"})
        return payload, datetime(2024, 1, landed), date(2024, 1, day)

    lake = Lakehouse(spark, scratch)
    crm = lambda rows: spark.createDataFrame(rows, "payload string, ingestion_timestamp timestamp, file_date date")
    rows = [export(1, 1, "Silver", 1, 1), export(2, 2, "Gold", 1, 2), export(3, 1, "Gold", 1, 3), export(4, 2, "Silver", 1, 4)]
    history_batches.maintain_history(lake, crm(rows))
    # One customer is touched again by a later batch, one is not, and one is new.
    rows += [export(2, 1, "Bronze", 5, 9), export(4, 1, "Bronze", 5, 9), export(2, 3, "Gold", 5, 9)]
    staged = crm(rows)
    assert _rows(history_batches.maintain_history(lake, staged)) == _rows(customers.scd2_history(staged))
    for day in range(1, 5):
        cut = date(2024, 1, day)
        expected = customers.scd2_history(staged.where(F.col("file_date") <= F.lit(cut)))
        assert _rows(history_batches.history_after(lake, cut)) == _rows(expected)
    assert history_batches.due_batches(lake, spark.read.parquet(f"{scratch}/silver/crm_staged")) == []


def test_backfill_equals_replay(spark, scratch, small):
    lake = Lakehouse(spark, scratch)
    b = layers.bronze(spark, small)
    gold = backfill.backfill_daily_runs(lake, b, "2024-11-01T00:00:00Z", "2025-01-01T00:00:00Z", runs_per_chunk=40)
    lookback_start = "2024-10-29T00:00:00Z"
    silver = layers.silver(b).where(F.col("ingestion_timestamp") >= F.lit(lookback_start).cast("timestamp"))
    assert _rows(gold) == _rows(versions.gold_as_of(silver, "2025-01-01T00:00:00Z"))
    reports = spark.read.parquet(lake.path("dq_reports"))
    assert reports.select("run_as_of").distinct().count() == 62


def _split_messages(spark, small, folder, parts=3):
    messages = spark.read.parquet(f"{small}/pos_messages.parquet").orderBy("publish_time", "message_id")
    rows = messages.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, messages.schema).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_stream_restart_lands_each_message_once(spark, scratch, small):
    lake = Lakehouse(spark, scratch)
    source = f"{scratch}/bus"
    parts = _split_messages(spark, small, f"{scratch}/split")
    checkpoint = f"{scratch}/_checkpoints/land"
    Path(source).mkdir(parents=True)
    for i, part in enumerate(parts):
        # Deliver one more file, then run the job from its checkpoint again.
        for j, file in enumerate(sorted(Path(part).glob("part-*.parquet"))):
            shutil.copy(file, f"{source}/delivery{i}-{j}.parquet")
        stream = pos.read_messages(spark, source, name="*.parquet")
        pos.land_pos(stream, lake, checkpoint)
    landed = lake.read("pos_raw").groupBy("payload").count()
    expected = spark.read.parquet(f"{small}/pos_messages.parquet").groupBy(F.col("data").alias("payload")).count()
    assert _rows(landed) == _rows(expected)


def test_stream_refresh_is_latest_per_id_and_replay_safe(spark, scratch, small):
    lake = Lakehouse(spark, scratch)
    stream = pos.read_messages(spark, small)
    pos.refresh_transactions(stream, lake, f"{scratch}/_checkpoints/refresh", pos.STORE_DAY_TOTALS)
    table = lake.read("stream_transactions")
    raw = spark.read.parquet(f"{small}/pos_messages.parquet").select(
        F.lit("POS").alias("source_system"), F.col("data").alias("payload"), F.col("publish_time").alias("ingestion_timestamp")
    )
    expected = versions.latest_wins(normalize.normalize_pos(raw))
    assert table.count() == expected.count()
    assert table.select("transaction_id").distinct().count() == table.count()
    # Replaying the whole input as one batch changes nothing.
    pos.merge_batch(lake, spark.read.parquet(f"{small}/pos_messages.parquet"), pos.STORE_DAY_TOTALS)
    assert _rows(lake.read("stream_transactions")) == _rows(table)
    totals = lake.read("stream_sales_by_store_day")
    direct = pos.store_day_totals(lake.read("stream_transactions"))
    assert _rows(totals.select("store_id", "sale_date", "sales", "returns", "net_amount")) == _rows(
        direct.select("store_id", "sale_date", "sales", "returns", "net_amount")
    )


def _sale(spark, rows):
    """Gold rows of (id, sale date, hour of ingestion); the other columns are empty."""
    given = spark.createDataFrame(rows, "transaction_id string, day string, hour int")
    known = {
        "transaction_id": F.col("transaction_id"),
        "sale_date": F.col("day").cast("date"),
        "ingestion_timestamp": F.timestamp_seconds(F.col("hour") * 3600),
    }
    schema = spark.createDataFrame([], schemas.GOLD_TRANSACTION_SCHEMA).schema
    return given.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


@pytest.mark.parametrize("stop", ["before the switch", "between dates", "with a date removed"])
def test_stopped_merge_is_completed_by_the_next(spark, scratch, monkeypatch, stop):
    lake = Lakehouse(spark, scratch)
    jobs.merge_into_gold(lake, _sale(spark, [("moved", "2024-01-01", 1), ("kept", "2024-01-02", 1), (None, None, 1)]))
    switch = Lakehouse._switch

    def stopped(self, table, change):
        if stop == "between dates":
            switch(self, table, change | {"touched": []})
        elif stop == "with a date removed":
            shutil.rmtree(f"{self.path(table)}/sale_date=2024-01-02")
        raise RuntimeError("stopped")

    change = _sale(spark, [("moved", "2024-01-02", 2)])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Lakehouse, "_switch", stopped)
        jobs.merge_into_gold(lake, change)
    found = jobs.merge_into_gold(lake, change).select("transaction_id", F.col("sale_date").cast("string")).collect()
    assert sorted(map(tuple, found), key=str) == [("kept", "2024-01-02"), ("moved", "2024-01-02"), (None, None)]
    assert not lake.unfinished("switch-gold_transactions")


def test_replay_after_a_stop_writes_the_totals(spark, scratch, small):
    lake = Lakehouse(spark, scratch)
    messages = spark.read.parquet(f"{small}/pos_messages.parquet").limit(50)

    def stopped(transactions):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        pos.merge_batch(lake, messages, {"stream_sales_by_store_day": stopped})
    pos.merge_batch(lake, messages, pos.STORE_DAY_TOTALS)
    columns = ["store_id", "sale_date", "sales", "returns", "net_amount"]
    totals = lake.read("stream_sales_by_store_day").select(*columns)
    assert _rows(totals) == _rows(pos.store_day_totals(lake.read("stream_transactions")).select(*columns))
    assert not lake.unfinished(pos.STALE_TOTALS)


def test_dedup_keeps_one_row_per_message(spark, scratch, small):
    lake = Lakehouse(spark, scratch)
    pos.dedupe_messages(pos.read_messages(spark, small), lake, f"{scratch}/_checkpoints/dedup")
    out = lake.read("pos_messages_unique")
    distinct_ids = spark.read.parquet(f"{small}/pos_messages.parquet").select("message_id").distinct().count()
    assert out.count() == distinct_ids == out.select("message_id").distinct().count()


def test_report_checks_on_real_tables(spark, small):
    b = layers.bronze(spark, small)
    report = quality.dq_report(layers.gold(b), layers.profiles(b)).collect()
    assert len(report) == 6
    assert {r.check_name for r in report if r.issue_count == 0} >= {quality.UNIQUE_TRANSACTION_ID}


def test_catalog_tables_serve_the_lakehouse(spark, scratch, small):
    lake = Lakehouse(spark, scratch)
    names = tables.create_layer_tables(lake)
    assert "gold.transactions" in names and "silver.customer_profiles_scd" in names
    jobs.replay_bronze(lake, layers.bronze(spark, small), "2025-01-01T00:00:00Z")
    tables.refresh_catalog(lake)
    assert _rows(spark.table("gold.transactions").select(*lake.read("gold_transactions").columns)) == _rows(
        lake.read("gold_transactions")
    )
    assert spark.table("gold.customer_profiles").count() == lake.read("customer_profiles").count()


def test_merge_computes_incoming_versions_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(number):
        read.add(1)
        return f"t{number}"

    day = F.lit("2024-01-01").cast("date")
    values = {"transaction_id": counted("id"), "sale_date": day, "is_return": F.lit(False), "ingestion_timestamp": day.cast("timestamp")}
    sales = spark.range(20).select(*[values.get(c, F.lit(1)).alias(c) for c in schemas.GOLD_TRANSACTION_COLUMNS])
    assert jobs.merge_into_gold(Lakehouse(spark, scratch), sales).count() == 20
    assert read.value == 20


def test_daily_run_stages_gold_once_and_publishes_the_checked_profiles(spark, scratch, small):
    lake, bronze, as_of = Lakehouse(spark, scratch), layers.bronze(spark, small), "2025-01-01T00:00:00Z"
    jobs.replay_bronze(lake, bronze, "2024-12-31T00:00:00Z")
    jobs.daily_refresh(lake, bronze, as_of, gate=False)
    gold = lake.read("gold_transactions")
    assert _rows(gold) == _rows(layers.gold(bronze, as_of))
    assert _rows(lake.read("customer_profiles")) == _rows(jobs.candidate_profiles(lake, gold, as_of))
    assert not list(Path(scratch, "_staging").iterdir())


def test_backfill_stores_what_each_chunk_merges(spark, scratch):
    # Of five versions of one sale, made up for this test, the first is too old and the last too new.
    arrived = [datetime(2024, 1, 6, 23), datetime(2024, 1, 7), datetime(2024, 1, 11), datetime(2024, 1, 11, 1), datetime(2024, 1, 12, 1)]
    columns = {"transaction_id": F.lit("t"), "sale_date": F.lit("2024-01-01").cast("date"), "is_return": F.lit(False), "ingestion_timestamp": F.col("at")}
    names = dict.fromkeys([*schemas.SILVER_TRANSACTION_COLUMNS, *schemas.GOLD_TRANSACTION_COLUMNS])
    silver = spark.createDataFrame([(at,) for at in arrived], "at timestamp").select(*[columns.get(c, F.lit(1)).alias(c) for c in names])
    stored = backfill.store_versions(Lakehouse(spark, scratch), silver, datetime(2024, 1, 10), datetime(2024, 1, 12), 3, 2)
    assert sorted((row["chunk"], row["ingestion_timestamp"]) for row in stored.collect()) == [(0, arrived[2]), (1, arrived[3])]


def test_backfill_merges_a_year_in_few_steps(spark, scratch, small, monkeypatch):
    # One version of each of twelve sales a month apart, made up for this test.
    arrived = F.make_timestamp(F.lit(2023), F.col("id") + 1, F.lit(5), F.lit(1), F.lit(0), F.lit(0))
    columns = {"transaction_id": F.col("id").cast("string"), "ingestion_timestamp": arrived}
    schema = spark.createDataFrame([], schemas.SILVER_TRANSACTION_SCHEMA).schema
    silver = spark.range(12).select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    reports = spark.createDataFrame([], "run_as_of string, check_name string, status string, issue_count long")
    merged = []
    monkeypatch.setattr(jobs, "bronze_to_silver", lambda *_: silver)
    monkeypatch.setattr(backfill, "run_reports", lambda *_: reports)
    monkeypatch.setattr(jobs, "merge_into_gold", lambda _, rows: merged.append(rows.count()))
    backfill.backfill_daily_runs(Lakehouse(spark, scratch), layers.bronze(spark, small), "2023-01-01T00:00:00Z", "2023-12-31T00:00:00Z")
    assert merged == [6, 6]
