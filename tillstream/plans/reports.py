"""Standard reports, each computed end to end from a Bronze folder.

Every function takes ``(spark, bronze_folder)`` and returns a lazy DataFrame;
the reporting instant is midnight UTC on 2025-01-01 unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import analytics, customers, drift, inventory, normalize, quality, versions
from tillstream.plans import layers
from tillstream.plans.layers import REPORT_AS_OF
from tillstream.sources.bronze import ingested_by, ingested_since

PROFILE_AS_OF_INSTANT = "2024-07-01T00:00:00Z"


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top five products of 2024 by non-return revenue."""
    return analytics.top_products(layers.gold(layers.bronze(spark, folder)), year=2024, k=5)


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """2024 revenue per month with its change from the previous month present."""
    return analytics.monthly_growth(layers.gold(layers.bronze(spark, folder)), year=2024)


def active_tier_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Active Gold-tier customers with a non-return sale above 100."""
    b = layers.bronze(spark, folder)
    return analytics.active_tier_customers(layers.gold(b), layers.profiles(b), tier="Gold", above=100)


def latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each transaction among Gold-shaped versions ingested by the reporting instant."""
    b = layers.bronze(spark, folder)
    return versions.latest_wins(versions.to_gold_columns(layers.silver(b, REPORT_AS_OF)))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    b = layers.bronze(spark, folder)
    return analytics.customer_lifetime_value(layers.gold(b), layers.profiles(b))


def customer_lifetime_value_since_registration(spark: SparkSession, folder: str) -> DataFrame:
    b = layers.bronze(spark, folder)
    return analytics.customer_lifetime_value_since_registration(layers.gold(b), layers.profiles(b))


def sales_by_tier_at_sale_time(spark: SparkSession, folder: str) -> DataFrame:
    b = layers.bronze(spark, folder)
    return analytics.sales_by_tier_at_sale_time(layers.latest(b, REPORT_AS_OF), layers.history(b), year=2024)


def daily_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_sales_by_store(layers.gold(layers.bronze(spark, folder)))


def channel_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.channel_daily_summary(layers.latest(layers.bronze(spark, folder), REPORT_AS_OF))


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.return_rate_by_product(layers.gold(layers.bronze(spark, folder)))


def last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.last_purchase(layers.gold(layers.bronze(spark, folder)))


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return layers.profiles(layers.bronze(spark, folder))


def customer_profiles_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles as they stood at 2024-07-01T00:00:00Z."""
    history = layers.history(layers.bronze(spark, folder))
    return customers.versions_at(history, PROFILE_AS_OF_INSTANT).select(
        "customer_id", "country", "registration_date", "loyalty_tier", "effective_start"
    )


def active_customers_by_country_tier(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.active_customers_by_country_tier(layers.profiles(layers.bronze(spark, folder)))


def tier_transitions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers.tier_transitions_by_month(layers.history(layers.bronze(spark, folder)))


def customers_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    b = layers.bronze(spark, folder)
    return analytics.customers_without_profile(layers.gold(b), customers.current_versions(layers.history(b)))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(layers.gold(layers.bronze(spark, folder)))


def approx_sale_amount_quantiles_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_sale_amount_quantiles_by_store(layers.gold(layers.bronze(spark, folder)))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_arrival_profile(layers.silver(layers.bronze(spark, folder)))


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.version_counts(layers.silver(layers.bronze(spark, folder)))


def stock_outs_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stock_outs_by_day(layers.silver_inventory(layers.bronze(spark, folder)))


def inventory_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_latest_snapshot(layers.silver_inventory(layers.bronze(spark, folder)))


def stock_value_by_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stock value per store from the cleaned ERP snapshots."""
    return inventory.stock_value_by_store_day(layers.silver_inventory(layers.bronze(spark, folder)))


def stock_cover_by_store_product(spark: SparkSession, folder: str) -> DataFrame:
    """Days that the latest known stock lasts at the rate of sale of the last four weeks."""
    b = layers.bronze(spark, folder)
    snapshot = inventory.inventory_latest_snapshot(layers.silver_inventory(b))
    return analytics.stock_cover(snapshot, layers.gold(b), "2024-12-04", "2024-12-31")


def clean_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return layers.silver_inventory(layers.bronze(spark, folder))


# Transformations of the raw feeds.


def normalize_pos(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_pos(layers.bronze(spark, folder).pos_raw)


def normalize_pos_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_pos(layers.bronze(spark, folder).pos_raw, lenient=True)


def normalize_ecom(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_ecom(layers.bronze(spark, folder).ecom_raw)


def unify_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return layers.silver(layers.bronze(spark, folder))


def transactions_latest(spark: SparkSession, folder: str) -> DataFrame:
    return layers.latest(layers.bronze(spark, folder), None)


def rejected_payloads(spark: SparkSession, folder: str) -> DataFrame:
    b = layers.bronze(spark, folder)
    return normalize.rejected_payloads(b.pos_raw, b.ecom_raw)


def lookback_window(spark: SparkSession, folder: str) -> DataFrame:
    """Latest versions ingested in the three days up to the reporting instant."""
    return versions.lookback_window(layers.silver(layers.bronze(spark, folder)), REPORT_AS_OF, days=3)


def gold_and_lookback(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Gold as it stood before the lookback began, and the lookback rows in Gold columns."""
    b = layers.bronze(spark, folder)
    # Raw rows are chosen by their time before their payloads are parsed, so each is parsed once at most.
    old = lambda rows: rows.where("ingestion_timestamp < timestamp'2024-12-29 00:00:00'")
    new = lambda rows: ingested_since(ingested_by(rows, REPORT_AS_OF), "2024-12-29T00:00:00Z")
    before = versions.latest_wins(normalize.silver_transactions(old(b.pos_raw), old(b.ecom_raw)))
    recent = normalize.silver_transactions(new(b.pos_raw), new(b.ecom_raw))
    return versions.to_gold_columns(before), versions.to_gold_columns(versions.lookback_window(recent, REPORT_AS_OF, days=3))


def upsert_newer(spark: SparkSession, folder: str) -> DataFrame:
    """The lookback rows merged into Gold as it stood before the lookback began."""
    return versions.upsert_newer(*gold_and_lookback(spark, folder))


def stage_crm(spark: SparkSession, folder: str) -> DataFrame:
    return customers.stage_crm(layers.bronze(spark, folder).crm_raw)


def record_hash(spark: SparkSession, folder: str) -> DataFrame:
    return customers.with_record_hash(customers.stage_crm(layers.bronze(spark, folder).crm_raw))


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    return layers.history(layers.bronze(spark, folder))


def scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    return customers.current_versions(layers.history(layers.bronze(spark, folder)))


# A history built from exports before this date receives the later exports as one batch.
BATCH_SPLIT_DATE = "2024-12-01"


def history_and_batch(spark: SparkSession, folder: str):
    crm = layers.bronze(spark, folder).crm_raw
    before = customers.scd2_history(crm.where(f"file_date < date'{BATCH_SPLIT_DATE}'"))
    batch = customers.with_record_hash(customers.stage_crm(crm.where(f"file_date >= date'{BATCH_SPLIT_DATE}'")))
    return before, customers.batch_changes(batch)


def scd2_close(spark: SparkSession, folder: str) -> DataFrame:
    history, changes = history_and_batch(spark, folder)
    return customers.close_changed(history, changes)


def scd2_open(spark: SparkSession, folder: str) -> DataFrame:
    history, changes = history_and_batch(spark, folder)
    return customers.open_changed(history, changes)


def dq_scd_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Structural checks of the history after one batch applied by close-then-open."""
    history, changes = history_and_batch(spark, folder)
    applied = customers.close_changed(history, changes).unionByName(customers.open_changed(history, changes))
    return quality.scd_integrity(applied)


def crm_field_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return drift.crm_field_drift(layers.bronze(spark, folder).crm_raw)


def reconcile_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Latest Silver against a Gold loaded only through one lookback merge."""
    b = layers.bronze(spark, folder)
    silver = layers.silver(b, REPORT_AS_OF)
    first_load = versions.to_gold_columns(versions.lookback_window(silver, REPORT_AS_OF, days=3))
    return analytics.reconcile_daily(versions.latest_wins(silver), first_load)


def bronze_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    b = layers.bronze(spark, folder)
    parts = [
        quality.parse_health(b.pos_raw, quality.ID_FIELDS["POS"]),
        quality.parse_health(b.ecom_raw, quality.ID_FIELDS["ECOM"]),
        quality.parse_health(b.crm_raw, quality.ID_FIELDS["CRM"]),
        quality.parse_health(b.inventory_raw, quality.ID_FIELDS["ERP"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Data-quality checks on Gold as of the reporting instant.


def dq_transaction_id_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.count_check(layers.gold(layers.bronze(spark, folder)), quality.TRANSACTION_ID_NOT_NULL)


def dq_customer_id_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.count_check(layers.gold(layers.bronze(spark, folder)), quality.CUSTOMER_ID_NOT_NULL)


def dq_amount_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.count_check(layers.gold(layers.bronze(spark, folder)), quality.AMOUNT_NON_NEGATIVE)


def dq_quantity_positive(spark: SparkSession, folder: str) -> DataFrame:
    return quality.count_check(layers.gold(layers.bronze(spark, folder)), quality.QUANTITY_POSITIVE)


def dq_unique_transaction_id(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_transaction_ids(layers.gold(layers.bronze(spark, folder)))


def dq_loyalty_tier_valid(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_loyalty_tiers(layers.profiles(layers.bronze(spark, folder)))


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    b = layers.bronze(spark, folder)
    return quality.dq_report(layers.gold(b), layers.profiles(b))


def dq_gate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_gate(dq_report(spark, folder))
