"""The pipeline jobs: each reads Bronze or the layer tables and writes the next layer.

Jobs are idempotent: a rerun with the same inputs changes nothing, so a run
stopped at any point is recovered by running it again.  Only one writer may
run against a lakehouse at a time.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import analytics, customers, inventory, normalize, quality, versions
from tillstream.operators.quality import QualityGateError, enforce_gate
from tillstream.schemas import GOLD_TRANSACTION_COLUMNS, SILVER_TRANSACTION_COLUMNS
from tillstream.session import configure, materialize
from tillstream.sources.bronze import Bronze, ingested_by, ingested_since
from tillstream.sources.tables import Lakehouse, point_snapshot
from tillstream.sources.views import register_views


def as_instant(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(value.replace("Z", "+00:00"))


def _naive_utc(value: str | datetime) -> datetime:
    # Spark reads naive datetimes in the session zone, which is UTC.
    return as_instant(value).astimezone(timezone.utc).replace(tzinfo=None)


def bronze_to_silver(lake: Lakehouse, bronze: Bronze, as_of: str | None = None) -> DataFrame:
    """Normalise both channels and append the versions Silver does not hold yet.

    The first load writes every row, repeats included.  Later loads read only
    raw rows ingested since the last one, compare them only with Silver rows
    of that time, and append those that equal none, so a rerun appends nothing.
    """
    since = lake.loaded_until("transactions") if lake.exists("transactions") else None
    new = lambda rows: ingested_since(ingested_by(rows, as_of), since)
    batch = normalize.silver_transactions(new(bronze.pos_raw), new(bronze.ecom_raw))
    if lake.exists("transactions"):
        batch = versions.append_new_versions(ingested_since(lake.read("transactions"), since), batch)
    lake.append("transactions", batch.select(*SILVER_TRANSACTION_COLUMNS))
    if as_of is not None and (since is None or _naive_utc(as_of) > since):
        lake.mark_loaded("transactions", _naive_utc(as_of))
    register_views(lake, bronze)
    return lake.read("transactions")


def quarantine_rejected(lake: Lakehouse, bronze: Bronze, as_of: str | None = None) -> DataFrame:
    """Write the raw sales rows normalisation drops to their own table."""
    rejected = normalize.rejected_payloads(ingested_by(bronze.pos_raw, as_of), ingested_by(bronze.ecom_raw, as_of))
    lake.overwrite("rejected_payloads", rejected)
    return lake.read("rejected_payloads")


def crm_to_history(lake: Lakehouse, bronze: Bronze, as_of: str | None = None) -> DataFrame:
    """Stage CRM rows and rewrite the customer history from all of them.

    The history is a function of the set of CRM rows, so rebuilding it from
    Bronze absorbs late and out-of-order changes and makes reruns no-ops.
    """
    history = customers.scd2_history(ingested_by(bronze.crm_raw, as_of))
    lake.overwrite("customer_profiles_scd", history)
    register_views(lake, bronze)
    return lake.read("customer_profiles_scd")


def splice_history(lake: Lakehouse, bronze: Bronze, landed: DataFrame) -> DataFrame:
    """Bring the stored customer history up to date with newly landed CRM rows.

    History drops repeated states, so a change that belongs into the past
    cannot be placed by looking at the history alone.  The customers that the
    landed rows name are built anew from all their CRM rows; everyone else's
    versions are taken over as they are, and only dates that gain or lose a
    version of those customers are written.
    """
    named = materialize(customers.stage_crm(landed).select("customer_id").where("customer_id is not null").distinct())
    stored = lake.read("customer_profiles_scd")
    staged = customers.with_record_hash(customers.stage_crm(bronze.crm_raw)).join(named, "customer_id", "left_semi")
    renewed = materialize(customers.history_from_changes(staged))
    old = stored.join(named, "customer_id", "left_semi")
    changed = old.exceptAll(renewed.select(*old.columns)).unionByName(renewed.select(*old.columns).exceptAll(old))
    day = F.to_date("effective_start")
    touched = [row[0] for row in changed.select(day).distinct().collect()]
    content = stored.join(named, "customer_id", "left_anti").unionByName(renewed).withColumn("effective_start_date", day)
    lake.replace_partitions("customer_profiles_scd", content.where(in_partitions("effective_start_date", touched)), touched)
    register_views(lake, bronze)
    return lake.read("customer_profiles_scd")


def refresh_inventory(lake: Lakehouse, bronze: Bronze, as_of: str | None = None) -> DataFrame:
    lake.overwrite("inventory", inventory.clean_inventory(ingested_by(bronze.inventory_raw, as_of)))
    return lake.read("inventory")


def in_partitions(column: str, values: list):
    """True for rows whose partition value is one of ``values`` (None matches NULL); never NULL."""
    dated = [v for v in values if v is not None]
    cond = F.col(column).isin(dated) if dated else F.lit(False)
    if None in values:
        cond = cond | F.col(column).isNull()
    return F.coalesce(cond, F.lit(False))


def plan_gold_merge(
    gold: DataFrame, source: DataFrame, columns: tuple[str, ...] = GOLD_TRANSACTION_COLUMNS
) -> tuple[DataFrame, list]:
    """The new content of every partition the merge touches, and those partitions.

    Only the ids of the incoming versions are looked up in the target (a
    narrow, column-pruned scan), so the full rows that are read and rewritten
    are those of the affected sale dates alone.  The incoming versions and
    what the target holds of their ids are stored first, as several jobs read
    them; so the whole target is searched once.
    """
    src = materialize(source.select(*columns))
    stored = gold.select("transaction_id", F.col("sale_date").alias("_old_date"), F.col("ingestion_timestamp").alias("_old_ing"))
    incoming = src.select("transaction_id", F.col("ingestion_timestamp").alias("_new_ing"))
    existing = materialize(stored.join(incoming, "transaction_id"))
    best_old = existing.groupBy("transaction_id").agg(F.max("_old_ing").alias("_old_ing"), F.first("_new_ing").alias("_new_ing"))
    losing = best_old.where(F.col("_new_ing") <= F.col("_old_ing")).select("transaction_id")
    winners = src.join(losing, "transaction_id", "left_anti")
    replaced = existing.join(winners.select("transaction_id"), "transaction_id", "left_semi")
    touched_rows = winners.select(F.col("sale_date").alias("d")).unionByName(replaced.select(F.col("_old_date").alias("d")))
    touched = [r["d"] for r in touched_rows.distinct().collect()]
    if not touched:
        return src.limit(0), []
    in_touched = in_partitions("sale_date", touched)
    affected = versions.latest_wins(gold.where(in_touched).select(*columns))
    merged = versions.upsert_newer(affected, winners, columns=columns)
    return merged.where(in_touched).select(*columns), touched


def merge_into_gold(lake: Lakehouse, source: DataFrame) -> DataFrame:
    """Merge versions into Gold by id (strictly newer wins) and rewrite touched partitions."""
    lake.finish_switch("gold_transactions")
    content, touched = plan_gold_merge(lake.read("gold_transactions"), source)
    lake.replace_partitions("gold_transactions", content, touched)
    return lake.read("gold_transactions")


def silver_to_gold(lake: Lakehouse, as_of: str, days: int = 3, months: int = 6) -> DataFrame:
    """Merge the lookback window into Gold, then replace the Gold customer snapshot."""
    silver = ingested_by(lake.read("transactions"), as_of)
    merge_into_gold(lake, versions.to_gold_columns(versions.lookback_window(silver, as_of, days)))
    publish_profiles(lake, as_of, months)
    return lake.read("gold_transactions")


def candidate_profiles(lake: Lakehouse, gold: DataFrame, as_of: str, months: int = 6) -> DataFrame:
    current = customers.current_versions(lake.read("customer_profiles_scd"))
    return analytics.customer_profiles(current, gold, as_of, months)


def publish_profiles(lake: Lakehouse, as_of: str, months: int = 6) -> DataFrame:
    profiles = candidate_profiles(lake, lake.read("gold_transactions"), as_of, months)
    _publish(lake, profiles)
    return lake.read("customer_profiles")


def _publish(lake: Lakehouse, profiles: DataFrame) -> None:
    """Write a new snapshot version and, when the catalog table exists, switch it over."""
    version = lake.publish_snapshot("customer_profiles", profiles)
    if lake.spark.catalog.tableExists("gold.customer_profiles"):
        point_snapshot(lake, version)


def write_report(lake: Lakehouse, report: DataFrame, as_of: str) -> list:
    """Store one run's report (replacing an earlier attempt of the same run) and return its rows."""
    run = _naive_utc(as_of)
    rows = report.collect()
    stored = lake.spark.createDataFrame(rows, "check_name string, status string, issue_count bigint").withColumn(
        "run_as_of", F.lit(run.strftime("%Y%m%dT%H%M%S"))
    )
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_as_of").parquet(
        lake.path("dq_reports")
    )
    return rows


def read_report(lake: Lakehouse, as_of: str) -> DataFrame:
    run = _naive_utc(as_of).strftime("%Y%m%dT%H%M%S")
    return (
        lake.spark.read.parquet(lake.path("dq_reports"))
        .where(F.col("run_as_of") == run)
        .select("check_name", "status", "issue_count")
    )


def daily_refresh(
    lake: Lakehouse,
    bronze: Bronze,
    as_of: str,
    days: int = 3,
    months: int = 6,
    gate: bool = True,
) -> list:
    """The daily run: Bronze to Silver to history to candidate Gold, checked, then published.

    Rows ingested after ``as_of`` are ignored, so a past day can be rerun.
    The candidate Gold partitions are staged; they replace Gold only when
    every check passes (or ``gate`` is off).  Returns the report rows.
    """
    lake.finish_switch("gold_transactions")
    bronze_to_silver(lake, bronze, as_of)
    crm_to_history(lake, bronze, as_of)
    refresh_inventory(lake, bronze, as_of)

    silver = ingested_by(lake.read("transactions"), as_of)
    lookback = versions.to_gold_columns(versions.lookback_window(silver, as_of, days))
    stored_gold = lake.read("gold_transactions")
    content, touched = plan_gold_merge(stored_gold, lookback)
    staged = lake.stage("gold_transactions", content)
    candidate = stored_gold.where(~in_partitions("sale_date", touched)).unionByName(staged.read(lake.spark))
    # Stored once: they are checked first and published afterwards.
    profiles = materialize(candidate_profiles(lake, candidate, as_of, months))
    rows = write_report(lake, quality.dq_report(candidate, profiles), as_of)
    if gate:
        enforce_gate(rows)
    if touched:
        lake.put_in_place("gold_transactions", staged, touched)
    _publish(lake, profiles)
    return rows


def replay_bronze(lake: Lakehouse, bronze: Bronze, as_of: str, months: int = 6) -> DataFrame:
    """Rebuild Silver and Gold from all retained Bronze rows, with no lookback.

    Recovers rows that missed a lookback window (a first load, an outage).
    The report is recorded but does not block the rebuild.
    """
    silver = normalize.silver_transactions(ingested_by(bronze.pos_raw, as_of), ingested_by(bronze.ecom_raw, as_of))
    lake.overwrite("transactions", silver)
    lake.mark_loaded("transactions", _naive_utc(as_of))
    crm_to_history(lake, bronze, as_of)
    refresh_inventory(lake, bronze, as_of)
    gold = versions.gold_as_of(lake.read("transactions"), as_of)
    lake.overwrite("gold_transactions", gold)
    publish_profiles(lake, as_of, months)
    write_report(lake, quality.dq_report(lake.read("gold_transactions"), lake.read("customer_profiles")), as_of)
    register_views(lake, bronze)
    return lake.read("gold_transactions")


def midnights(start: str, end: str) -> list[datetime]:
    """Every midnight UTC from ``start`` to ``end``, both included."""
    first, last = as_instant(start), as_instant(end)
    out, day = [], first
    while day <= last:
        out.append(day)
        day += timedelta(days=1)
    return out


__all__ = [
    "QualityGateError",
    "bronze_to_silver",
    "crm_to_history",
    "daily_refresh",
    "merge_into_gold",
    "midnights",
    "replay_bronze",
    "silver_to_gold",
]


def session_lake(spark: SparkSession, root: str) -> Lakehouse:
    configure(spark)
    return Lakehouse(spark, root)
