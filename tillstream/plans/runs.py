"""Pipeline jobs run end to end over a Bronze folder into a fresh lakehouse.

Each function takes ``(spark, bronze_folder)``, creates a new lakehouse
folder under the session's shared checkpoint directory, runs the job there
and returns what the job wrote, read back from storage.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import analytics, customers, normalize, quality, versions
from tillstream.operators.quality import QualityGateError, enforce_gate
from tillstream.plans import backfill, history_batches, jobs, layers, loads, reports
from tillstream.plans.layers import REPORT_AS_OF
from tillstream.schemas import GOLD_TRANSACTION_COLUMNS, SILVER_TRANSACTION_COLUMNS
from tillstream.session import configure, new_state_dir
from tillstream.sources import landing, publishes, tables
from tillstream.sources.bronze import BRONZE_TABLES, Bronze, LandedBronze, MixedBronze, ingested_by, ingested_since
from tillstream.sources.tables import Lakehouse
from tillstream.streaming import pos
from tillstream.sources.views import LATEST_VIEW, STAGING_VIEW, register_views as register, view_row_counts

# Silver as it stood before the exports of this instant were appended.
APPEND_SPLIT = "2024-12-01T00:00:00Z"
SCAN_START, SCAN_END = "2024-01-01", "2025-01-01"


def _lake(spark: SparkSession, name: str) -> Lakehouse:
    return jobs.session_lake(spark, new_state_dir(spark, name))


def _day_before(as_of: str) -> str:
    return (jobs.as_instant(as_of) - timedelta(days=1)).strftime("%Y-%m-%dT%H:%M:%SZ")


def bronze_to_silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions after one Bronze-to-Silver run on an empty lakehouse."""
    lake = _lake(spark, "bronze-to-silver")
    return jobs.bronze_to_silver(lake, layers.bronze(spark, folder))


def crm_to_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The customer history table written by the CRM branch."""
    lake = _lake(spark, "crm-history")
    return jobs.crm_to_history(lake, layers.bronze(spark, folder))


def _previous_day_state(spark: SparkSession, folder: str, name: str, as_of: str) -> tuple[Lakehouse, object]:
    """A lakehouse holding what yesterday's run left: everything rebuilt as of the day before."""
    lake = _lake(spark, name)
    bronze = layers.bronze(spark, folder)
    jobs.replay_bronze(lake, bronze, _day_before(as_of))
    return lake, bronze


def silver_to_gold_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after merging the lookback window into yesterday's Gold."""
    lake, bronze = _previous_day_state(spark, folder, "silver-to-gold", REPORT_AS_OF)
    jobs.bronze_to_silver(lake, bronze, REPORT_AS_OF)
    jobs.crm_to_history(lake, bronze, REPORT_AS_OF)
    return jobs.silver_to_gold(lake, REPORT_AS_OF)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The report of the daily run at the reporting instant, on top of yesterday's state.

    When a check fails the run stops before publishing; the stored report is
    returned either way.
    """
    lake, bronze = _previous_day_state(spark, folder, "daily-refresh", REPORT_AS_OF)
    try:
        jobs.daily_refresh(lake, bronze, REPORT_AS_OF)
    except QualityGateError:
        pass
    return jobs.read_report(lake, REPORT_AS_OF)


def replay_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rebuilt from all Bronze rows ingested by the reporting instant."""
    lake = _lake(spark, "replay")
    return jobs.replay_bronze(lake, layers.bronze(spark, folder), REPORT_AS_OF)


def append_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a full Bronze load appends to a Silver table loaded up to the split instant."""
    lake = _lake(spark, "append-versions")
    b = layers.bronze(spark, folder)
    stored = normalize.silver_transactions(
        b.pos_raw.where(F.col("ingestion_timestamp") < F.lit(APPEND_SPLIT).cast("timestamp")),
        b.ecom_raw.where(F.col("ingestion_timestamp") < F.lit(APPEND_SPLIT).cast("timestamp")),
    )
    lake.append("transactions", stored)
    batch = layers.silver(b)
    new = versions.append_new_versions(lake.read("transactions"), batch)
    staged = lake.staging_path("appended")
    new.write.parquet(staged)
    appended = spark.read.parquet(staged).select(*SILVER_TRANSACTION_COLUMNS)
    lake.append("transactions", appended)
    return appended


def write_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows written partitioned by sale date and sorted by store, product, customer."""
    lake = _lake(spark, "clustered")
    lake.append("transactions", layers.silver(layers.bronze(spark, folder)))
    return lake.read("transactions")


def scan_date_range(spark: SparkSession, folder: str, start: str = SCAN_START, end: str = SCAN_END) -> DataFrame:
    """Silver rows of a half-open sale-date range, read by partition pruning."""
    lake = _lake(spark, "scan-range")
    lake.append("transactions", layers.silver(layers.bronze(spark, folder)))
    return scan_silver_dates(lake, start, end)


def scan_silver_dates(lake: Lakehouse, start: str, end: str) -> DataFrame:
    """Only the Silver partitions with ``start <= sale_date < end``."""
    return lake.read("transactions").where(
        (F.col("sale_date") >= F.lit(start).cast("date")) & (F.col("sale_date") < F.lit(end).cast("date"))
    )


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register both views over a freshly loaded Silver table and count their rows."""
    lake = _lake(spark, "views")
    b = layers.bronze(spark, folder)
    lake.append("transactions", layers.silver(b))
    register(lake, b)
    return view_row_counts(lake)


def replace_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer profiles as a new snapshot and read the table back."""
    lake = _lake(spark, "snapshot")
    b = layers.bronze(spark, folder)
    lake.publish_snapshot("customer_profiles", layers.profiles(b))
    return lake.read("customer_profiles")


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales rows that normalisation drops, written to a table of their own."""
    lake = _lake(spark, "quarantine")
    return jobs.quarantine_rejected(lake, layers.bronze(spark, folder))


def unify_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Both sales channels appended to Silver, every version and repeat kept."""
    return write_clustered(spark, folder)


def transactions_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every transaction, read through its view over Silver."""
    register_views(spark, folder)
    return spark.table(LATEST_VIEW)


def stage_crm(spark: SparkSession, folder: str) -> DataFrame:
    """Typed CRM rows, read through their view over Bronze."""
    register(_lake(spark, "stage-crm"), layers.bronze(spark, folder))
    return spark.table(STAGING_VIEW)


def clean_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The daily stock snapshots as stored in Silver."""
    return jobs.refresh_inventory(_lake(spark, "inventory"), layers.bronze(spark, folder))


def scd2_open(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that a batch of changes opens, appended to the stored customer history."""
    lake = _lake(spark, "open-versions")
    history, changes = reports.history_and_batch(spark, folder)
    lake.append("customer_profiles_scd", history)
    opened = lake.staging_path("opened")
    customers.open_changed(lake.read("customer_profiles_scd"), changes).write.parquet(opened)
    lake.append("customer_profiles_scd", spark.read.parquet(opened))
    return spark.read.parquet(opened)


def upsert_newer(spark: SparkSession, folder: str) -> DataFrame:
    """Stored Gold after merging the lookback rows, which rewrites only the sale dates that change."""
    lake = _lake(spark, "upsert")
    before, recent = reports.gold_and_lookback(spark, folder)
    lake.overwrite("gold_transactions", before)
    return jobs.merge_into_gold(lake, recent)


def dq_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality gate for candidate Gold tables; the report is stored before a failed check stops the run."""
    lake = _lake(spark, "gate")
    rows = jobs.write_report(lake, reports.dq_report(spark, folder), REPORT_AS_OF)
    try:
        enforce_gate(rows)
        jobs.replay_bronze(lake, layers.bronze(spark, folder), REPORT_AS_OF)
    except QualityGateError:
        pass  # Nothing is published; the stored report says why.
    return quality.dq_gate(jobs.read_report(lake, REPORT_AS_OF))


def create_layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The nine layer tables created in the catalog and filled from Bronze, described column by column."""
    lake, bronze = _lake(spark, "layer-tables"), layers.bronze(spark, folder)
    fill_layer_tables(lake, bronze, REPORT_AS_OF)
    return tables.table_completeness(spark)


def fill_layer_tables(lake: Lakehouse, bronze: Bronze, as_of: str) -> None:
    """Create the layer tables where absent and fill them; doing it again changes no row."""
    tables.create_layer_tables(lake)
    for table in BRONZE_TABLES:
        lake.land(table, getattr(bronze, table), "initial")
    jobs.replay_bronze(lake, bronze, as_of)
    tables.refresh_catalog(lake)


# A region that sends checked data in one mixed feed, and the instants before and of its daily run.
CHECKED_BEFORE = "2024-12-31T00:00:00Z"


def daily_refresh_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after a daily run and after the same run once more, which must not change it."""
    lake = _lake(spark, "refresh-rerun")
    configure(spark)
    bronze = MixedBronze(spark, f"{folder.rstrip('/')}/checked_feeds.parquet")
    jobs.replay_bronze(lake, bronze, CHECKED_BEFORE)
    results = []
    for run in (1, 2):
        try:
            jobs.daily_refresh(lake, bronze, REPORT_AS_OF)
        except QualityGateError:
            pass  # Gold stays as it was; the stored report names the failed checks.
        kept = lake.staging_path(f"gold-after-run-{run}")
        lake.read("gold_transactions").write.parquet(kept)
        results.append(spark.read.parquet(kept).select(F.lit(run).alias("run"), *GOLD_TRANSACTION_COLUMNS))
    return results[0].unionByName(results[1])


MONTH_END_CLOSE = "2024-12-01T00:00:00Z"


def restated_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of closed months whose totals in Gold have changed since the month-end close."""
    lake, bronze = _lake(spark, "restated-days"), layers.bronze(spark, folder)
    silver = layers.silver(bronze, REPORT_AS_OF)
    lake.append("transactions", silver)
    silver = lake.read("transactions")
    closed = versions.gold_as_of(silver, MONTH_END_CLOSE)
    publishes.publish(lake, closed, None)
    publishes.show_publish(lake, "gold.transactions_at_close")
    since = ingested_since(ingested_by(silver, REPORT_AS_OF), MONTH_END_CLOSE)
    incoming = versions.to_gold_columns(versions.latest_wins(since))
    content, touched = jobs.plan_gold_merge(publishes.read_publish(lake), incoming)
    publishes.publish(lake, content, touched)
    publishes.show_publish(lake, "gold.transactions_published")
    return analytics.restated_days(spark.table("gold.transactions_at_close"), spark.table("gold.transactions_published"), MONTH_END_CLOSE)


def incremental_silver_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The log of loading all ingestion dates into an empty Silver table."""
    return loads.load_silver(_lake(spark, "silver-loads"), layers.bronze(spark, folder))


# Landing export files and the POS message stream.

LANDED_AT = "2025-01-04T00:00:00Z"


def land_ecom_files(spark: SparkSession, folder: str) -> DataFrame:
    """Online-order export lines landed verbatim into Bronze."""
    lake = _lake(spark, "land-ecom")
    lake.append("ecom_raw", landing.land_ecom_files(layers.bronze(spark, folder).landing_files, LANDED_AT))
    return lake.read("ecom_raw")


def land_crm_csv(spark: SparkSession, folder: str) -> DataFrame:
    """CRM CSV export lines landed as JSON objects keyed by each file's own header."""
    lake = _lake(spark, "land-crm")
    lake.append("crm_raw", landing.land_crm_csv(layers.bronze(spark, folder).landing_files, LANDED_AT))
    return lake.read("crm_raw")


def land_inventory_csv(spark: SparkSession, folder: str) -> DataFrame:
    """ERP stock CSV export lines landed as JSON objects keyed by each file's own header."""
    lake = _lake(spark, "land-erp")
    lake.append("inventory_raw", landing.land_inventory_csv(layers.bronze(spark, folder).landing_files, LANDED_AT))
    return lake.read("inventory_raw")


def _land_all(lake: Lakehouse, bronze: Bronze) -> LandedBronze:
    """Land waiting files and bus messages next to the stored Bronze rows."""
    checkpoints = f"{lake.root}/_checkpoints"
    pos.land_pos(pos.read_messages(lake.spark, bronze.folder), lake, f"{checkpoints}/messages", arrival=F.col("publish_time"))
    landing.land_new_files(lake, bronze.folder, f"{checkpoints}/files", LANDED_AT)
    return LandedBronze(bronze, lake)


def landing_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after landing all waiting files and messages and refining them with what was stored."""
    lake, stored = _lake(spark, "landing-to-gold"), layers.bronze(spark, folder)
    jobs.replay_bronze(lake, stored, REPORT_AS_OF)
    jobs.daily_refresh(lake, _land_all(lake, stored), LANDED_AT, gate=False)
    return lake.read("gold_transactions")


def scd2_history_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customer history after the waiting CRM exports have landed."""
    lake, stored = _lake(spark, "history-from-landing"), layers.bronze(spark, folder)
    jobs.crm_to_history(lake, stored)
    landing.land_new_files(lake, stored.folder, f"{lake.root}/_checkpoints/files", LANDED_AT)
    return jobs.splice_history(lake, LandedBronze(stored, lake), lake.read("crm_raw"))


def _stream_lake(spark: SparkSession, folder: str, name: str):
    lake = _lake(spark, name)
    return lake, pos.read_messages(spark, folder), f"{lake.root}/_checkpoints/{name}"


def stream_land_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze POS rows landed from the message stream."""
    lake, messages, checkpoint = _stream_lake(spark, folder, "stream-land")
    pos.land_pos(messages, lake, checkpoint)
    return lake.read("pos_raw")


def stream_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct message id of the stream."""
    lake, messages, checkpoint = _stream_lake(spark, folder, "stream-dedup")
    pos.dedupe_messages(messages, lake, checkpoint)
    return lake.read("pos_messages_unique").select("message_id", "publish_time", "ordering_key", "data")


def stream_refresh_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed latest version of every transaction."""
    lake, messages, checkpoint = _stream_lake(spark, folder, "stream-refresh")
    pos.refresh_transactions(messages, lake, checkpoint)
    return lake.read("stream_transactions")


def stream_sales_by_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Live store/day totals over the streamed latest transactions."""
    lake, messages, checkpoint = _stream_lake(spark, folder, "stream-totals")
    pos.refresh_transactions(messages, lake, checkpoint, pos.STORE_DAY_TOTALS)
    return lake.read("stream_sales_by_store_day").select(
        "store_id", "sale_date", "sales", "returns", "net_amount"
    )


def stream_sales_by_country_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Live totals per sale day, customer country and tier over the streamed latest transactions."""
    lake, messages, checkpoint = _stream_lake(spark, folder, "stream-country-tier")
    jobs.crm_to_history(lake, layers.bronze(spark, folder))
    profiles = customers.current_versions(lake.read("customer_profiles_scd"))
    pos.refresh_transactions(messages, lake, checkpoint, {"stream_sales_by_country_tier": lambda rows: pos.country_tier_totals(rows, profiles)})
    return lake.read("stream_sales_by_country_tier").select(
        "sale_date", "country", "loyalty_tier", "sales", "returns", "net_amount", "customers"
    )


def scd2_incremental_by_file_date(spark: SparkSession, folder: str) -> DataFrame:
    """The customer history after applying every CRM export date as its own batch."""
    lake = _lake(spark, "history-batches")
    return history_batches.maintain_history(lake, layers.bronze(spark, folder).crm_raw)


BACKFILL_START, BACKFILL_END = "2023-07-02T00:00:00Z", REPORT_AS_OF


def backfill_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after catching up one daily run per midnight over the backfill range."""
    lake = _lake(spark, "backfill")
    return backfill.backfill_daily_runs(lake, layers.bronze(spark, folder), BACKFILL_START, BACKFILL_END)


def backfill_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The check report recorded for every run of the backfill range."""
    lake = _lake(spark, "backfill-reports")
    backfill.backfill_daily_runs(lake, layers.bronze(spark, folder), BACKFILL_START, BACKFILL_END)
    return spark.read.parquet(lake.path("dq_reports"))
