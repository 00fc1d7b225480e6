"""Landing into Bronze, incremental loads, published states, spliced history and live totals."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators import analytics, customers, normalize, versions
from tillstream.plans import jobs, layers, loads, runs
from tillstream.schemas import GOLD_TRANSACTION_SCHEMA, SILVER_TRANSACTION_COLUMNS
from tillstream.sources import landing, publishes, tables
from tillstream.sources.tables import Lakehouse
from tillstream.streaming import pos

# Payloads, export lines and sales built here are made up for the test.


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


@dataclass
class Feeds:
    """Raw sales held in memory."""

    pos_raw: DataFrame
    ecom_raw: DataFrame

    def crm_source(self):
        return "(SELECT '{}' AS payload, current_timestamp() AS ingestion_timestamp)"


def _feeds(spark, sales):
    """Feeds of (source, id or None, amount, day, hour); a row without an id is unusable."""
    raw = []
    for source, number, amount, day, hour in sales:
        names = ("transaction_id", "amount") if source == "POS" else ("order_id", "total_amount")
        payload = {names[0]: number, names[1]: amount, "timestamp": "2024-01-01T00:00:00Z"}
        raw.append((source, json.dumps(payload), datetime(2024, 1, day, hour)))
    rows = spark.createDataFrame(raw, "source_system string, payload string, ingestion_timestamp timestamp")
    return Feeds(rows.where("source_system = 'POS'"), rows.where("source_system = 'ECOM'"))


SALES = [
    ("POS", "a", 1, 1, 5), ("POS", "a", 1, 1, 5), ("POS", "a", 2, 1, 6), ("POS", None, 2, 1, 6), ("ECOM", "a", 1, 1, 7),
    ("POS", "b", 1, 2, 5), ("POS", "a", 3, 2, 5), ("ECOM", "c", 1, 3, 5), ("ECOM", "A", 1, 3, 5), ("POS", "c", 1, 3, 6), ("ECOM", None, 1, 4, 1),
]


def _expected_log(sales):
    known, log = set(), []
    for day in sorted({sale[3] for sale in sales}):
        for source in ("ECOM", "POS"):
            own = [sale for sale in sales if sale[3] == day and sale[0] == source]
            usable = [sale for sale in own if sale[1]]
            ids = {sale[1] for sale in usable}
            if own:
                log.append((date(2024, 1, day), source, len(own), len(own) - len(usable), len(set(usable)), len(usable) - len(set(usable)), len(ids - known), len(ids & known)))
        known |= {sale[1] for sale in sales if sale[3] == day and sale[1]}
    return log


@pytest.mark.parametrize("dates_per_load", [1, 2, 90])
def test_each_ingestion_date_is_loaded_once(spark, scratch, dates_per_load):
    lake, feeds = Lakehouse(spark, scratch), _feeds(spark, SALES)
    # A first run stops after Silver is written and before its dates are on record.
    first = normalize.silver_transactions(*(feed.where("ingestion_timestamp < '2024-01-02'") for feed in (feeds.pos_raw, feeds.ecom_raw)))
    lake.append("transactions", first.distinct())
    log = loads.load_silver(lake, feeds, dates_per_load=dates_per_load)
    assert sorted(map(tuple, log.collect())) == _expected_log(SALES)
    assert _rows(lake.read("transactions")) == _rows(normalize.silver_transactions(feeds.pos_raw, feeds.ecom_raw).distinct())
    assert loads.pending_dates(lake, feeds) == []


def test_ids_are_counted_per_date_in_one_pass(spark):
    held = [("a", "POS", 1), ("a", "POS", 1), ("a", "ECOM", 1), ("a", "POS", 2), ("b", "POS", 2), ("c", "ECOM", 2), ("c", "POS", 3)]
    ids = spark.createDataFrame([(*row[:2], date(2024, 1, row[2])) for row in held], "transaction_id string, source_system string, ingestion_date date")
    counts = loads.id_counts(ids, spark.createDataFrame([("b",), ("b",), ("x",)], "transaction_id string"))
    found = {(row[0].day, *row[1:]) for row in counts.collect()}
    assert found == {(1, "POS", 1, 0), (1, "ECOM", 1, 0), (2, "POS", 0, 2), (2, "ECOM", 1, 0), (3, "POS", 0, 1)}
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan


def test_daily_load_reads_only_new_raw_rows(spark, scratch, monkeypatch):
    lake, feeds = Lakehouse(spark, scratch), _feeds(spark, SALES)
    jobs.bronze_to_silver(lake, feeds, "2024-01-02T00:00:00Z")
    read = []
    typed = normalize.silver_transactions
    monkeypatch.setattr(normalize, "silver_transactions", lambda pos_raw, ecom_raw: read.append(pos_raw.unionByName(ecom_raw)) or typed(pos_raw, ecom_raw))
    for _ in range(2):
        jobs.bronze_to_silver(lake, feeds, "2024-01-05T00:00:00Z")
    assert [rows.agg(F.min("ingestion_timestamp")).first()[0] for rows in read] == [datetime(2024, 1, 2, 5), None]
    assert _rows(lake.read("transactions").distinct()) == _rows(typed(feeds.pos_raw, feeds.ecom_raw).distinct())


def test_a_repeated_delivery_replaces_itself(spark, scratch):
    lake, feeds = Lakehouse(spark, scratch), _feeds(spark, SALES)
    for delivery in ("one", "one", "two"):
        lake.land("pos_raw", feeds.pos_raw, delivery)
    assert lake.read("pos_raw").count() == 2 * feeds.pos_raw.count()


def test_csv_cells_keep_quotes_and_commas(spark):
    lines = {'a,"b,c",,"d ""e""",""': ["a", "b,c", None, 'd "e"', ""], ",x": [None, "x"], "y,": ["y", None]}
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select("line", landing.split_cells(F.col("line")).alias("cells"))
    assert {row.line: row.cells for row in rows.collect()} == lines


def test_landed_rows_reach_gold(spark, small):
    gold = runs.landing_to_gold(spark, small)
    b = layers.bronze(spark, small)
    messages = b.pos_messages.select(F.lit("POS").alias("source_system"), F.col("data").alias("payload"), F.col("publish_time").alias("ingestion_timestamp"))
    orders = landing.land_ecom_files(b.landing_files, runs.LANDED_AT)
    silver = normalize.silver_transactions(b.pos_raw.unionByName(messages), b.ecom_raw.unionByName(orders))
    assert _rows(gold) == _rows(versions.gold_as_of(silver, runs.LANDED_AT))


def test_landed_customers_join_the_stored_history(spark, small):
    b = layers.bronze(spark, small)
    landed = landing.land_crm_csv(b.landing_files, runs.LANDED_AT)
    expected = customers.scd2_history(b.crm_raw.unionByName(landed.select(*b.crm_raw.columns)))
    assert _rows(runs.scd2_history_from_landing(spark, small)) == _rows(expected)


def test_rerun_of_a_daily_run_changes_nothing(spark, small):
    rows = runs.daily_refresh_rerun(spark, small)
    first, second = (rows.where(F.col("run") == run).drop("run") for run in (1, 2))
    feeds = spark.read.parquet(f"{small}/checked_feeds.parquet").drop("file_date")
    silver = normalize.silver_transactions(feeds.where("source_system = 'POS'"), feeds.where("source_system = 'ECOM'"))
    assert _rows(first) == _rows(second) == _rows(versions.gold_as_of(silver, "2025-01-01T00:00:00Z"))


def _gold(spark, rows):
    """Gold rows of (id, day or None, amount)."""
    full = [(i, day and date(2024, 1, day), 1, 1, 1, 1, None, False, datetime(2024, 1, 1)) for i, day, _ in rows]
    amounts = spark.createDataFrame([(i, str(amount)) for i, _, amount in rows], "transaction_id string, amount string")
    gold = spark.createDataFrame(full, GOLD_TRANSACTION_SCHEMA).join(amounts, "transaction_id")
    return gold.withColumn("sale_amount", F.col("amount").cast("decimal(38,9)")).drop("amount")


def test_earlier_publishes_stay_readable(spark, scratch):
    lake = Lakehouse(spark, scratch)
    before = _gold(spark, [("moved", 1, 1), ("kept", 2, 2), ("changed", 3, 3), ("undated", None, 4)])
    after = _gold(spark, [("moved", 4, 1), ("kept", 2, 2), ("changed", 3, 5), ("undated", None, 4)])
    close = publishes.publish(lake, before, None)
    publishes.show_publish(lake, "gold.test_close")
    touched = [date(2024, 1, day) for day in (1, 3, 4)]
    publishes.publish(lake, after.where(F.col("sale_date").isin(touched)), touched)
    publishes.show_publish(lake, "gold.test_now")
    for found in (publishes.read_publish(lake, close), spark.table("gold.test_close").select(*before.columns)):
        assert _rows(found.select(*before.columns)) == _rows(before)
    for found in (publishes.read_publish(lake), spark.table("gold.test_now")):
        assert _rows(found.select(*after.columns)) == _rows(after)
    days = analytics.restated_days(spark.table("gold.test_close"), spark.table("gold.test_now"), "2024-01-04T00:00:00Z")
    assert {(r.sale_date.day, r.closed_rows, r.current_rows, r.closed_net, r.current_net, r.net_change) for r in days.collect()} == {(1, 1, 0, 1, None, -1), (3, 1, 1, 3, 5, 2)}


def test_layer_tables_are_filled_once(spark, scratch, small):
    lake, bronze = Lakehouse(spark, scratch), layers.bronze(spark, small)
    found = []
    for _ in range(2):
        runs.fill_layer_tables(lake, bronze, "2025-01-01T00:00:00Z")
        found.append(_rows(tables.table_completeness(spark)))
    assert found[0] == found[1]
    described = {(r.table_name, r.column_name): (r.row_count, r.filled_rows) for r in tables.table_completeness(spark).collect()}
    assert len({table for table, _ in described}) == 9
    silver = layers.silver(bronze, "2025-01-01T00:00:00Z")
    assert described["silver.transactions", "customer_id"] == silver.agg(F.count("*"), F.count("customer_id")).first()
    assert described["bronze.crm_raw", "payload"] == (bronze.crm_raw.count(),) * 2


def test_live_totals_by_country_and_tier(spark, small):
    found = runs.stream_sales_by_country_tier(spark, small)
    b = layers.bronze(spark, small)
    messages = b.pos_messages.select(F.lit("POS").alias("source_system"), F.col("data").alias("payload"), F.col("publish_time").alias("ingestion_timestamp"))
    profiles = {r.customer_id: (r.country, r.loyalty_tier) for r in customers.current_versions(layers.history(b)).collect()}
    expected = defaultdict(lambda: [0, 0, None, set()])
    for row in versions.latest_wins(normalize.normalize_pos(messages)).collect():
        group = expected[row.sale_date, *profiles.get(row.customer_id, (None, None))]
        group[row.is_return] += 1
        if row.sale_amount is not None:
            group[2] = (group[2] or 0) + (-row.sale_amount if row.is_return else row.sale_amount)
        group[3] |= {row.customer_id} - {None}
    assert {tuple(row) for row in found.collect()} == {(*key, sales, returns, net, len(buyers)) for key, (sales, returns, net, buyers) in expected.items()}


def test_stock_cover(spark):
    snapshot = spark.createDataFrame([(1, 1, 10), (1, 2, None), (1, 3, -4), (None, 1, 5)], "store_id long, product_id long, quantity_on_hand long").withColumn("snapshot_date", F.current_date())
    sold = [(1, 1, 4, 1, False), (1, 1, 9, 9, False), (1, 1, 9, 2, True), (1, 2, 1, 1, False), (1, 3, 8, 3, False), (None, 1, 2, 1, False)]
    gold = spark.createDataFrame([(s, p, q, date(2024, 1, day), back) for s, p, q, day, back in sold], "store_id long, product_id long, quantity long, sale_date date, is_return boolean")
    found = analytics.stock_cover(snapshot, gold, "2024-01-01", "2024-01-04").collect()
    assert {(r.store_id, r.product_id): (r.units_sold, r.days_of_cover) for r in found} == {(1, 1): (4, 10.0), (1, 2): (1, None), (1, 3): (8, -2.0), (None, 1): (0, None)}


def test_stored_sales_are_ordered_pruned_and_seen_by_the_view(spark, scratch):
    lake = Lakehouse(spark, scratch)
    rows = spark.range(400).select(
        F.col("id").cast("string").alias("transaction_id"), F.lit(datetime(2024, 1, 1)).alias("sale_ts"),
        F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 4).cast("int")).alias("sale_date"), F.col("id").alias("product_id"),
        (F.col("id") * 7 % 30).alias("store_id"), F.col("id").alias("customer_id"), F.lit(1).cast("long").alias("quantity"),
        F.lit(1).cast("decimal(38,9)").alias("sale_amount"), F.lit(False).alias("is_return"), F.lit("POS").alias("source_system"),
        F.lit(datetime(2024, 1, 1)).alias("ingestion_timestamp"),
    )
    lake.append("transactions", rows)
    per_file = defaultdict(list)
    for row in lake.read("transactions").select(F.input_file_name().alias("file"), "store_id", "product_id").collect():
        per_file[row.file].append((row.store_id, row.product_id))
    assert all(found == sorted(found) for found in per_file.values())
    pruned = runs.scan_silver_dates(lake, "2024-01-02", "2024-01-04")
    assert {row.sale_date for row in pruned.select("sale_date").distinct().collect()} == {date(2024, 1, 2), date(2024, 1, 3)}
    assert len(pruned.inputFiles()) and "PartitionFilters: [isnotnull(sale_date" in pruned._jdf.queryExecution().toString()

    runs.register(lake)
    lake.append("transactions", rows.limit(5).withColumn("ingestion_timestamp", F.lit(datetime(2024, 1, 1) + timedelta(1))).select(*SILVER_TRANSACTION_COLUMNS))
    latest = spark.table("silver.transactions_latest")
    assert latest.count() == 400 and latest.where("ingestion_timestamp > '2024-01-01'").count() == 5
