"""Catching up missed daily runs over a past range, set-based.

Running the daily refresh once per missed day would read all of Silver once
per day.  The result is known in closed form instead: with a run every
midnight and a lookback of at least a day, the Gold a run at midnight ``d``
leaves is the latest version of each id ingested by ``d`` (counting only rows
ingested within the lookback of the first run or later).  So:

* Gold advances one chunk of runs at a time: the latest versions ingested
  during the chunk are merged with the strictly-newer rule, exactly what the
  chunk's daily runs would have merged.
* Each run's check report is computed for every run at once with difference
  arrays: a version adds its issue flags at the first midnight after it
  landed and removes them at the first midnight after it was superseded; a
  running sum over the (few) runs gives each run's counts.  Profiles work the
  same way with the CRM row that makes each customer's current version.

A chunk's reports are written after its Gold merge and mark it complete, so a
stopped backfill resumes at the first run without a report.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.temporal import instant_literal
from tillstream.operators import customers, ordered, quality, versions
from tillstream.plans import jobs
from tillstream.schemas import GOLD_TRANSACTION_COLUMNS, GOLD_TRANSACTION_SCHEMA
from tillstream.session import materialize
from tillstream.sources.bronze import Bronze
from tillstream.sources.tables import Lakehouse

# Runs merged into Gold by one set of jobs: half a year. Each merge searches all of Gold and rewrites every date that a
# late row belongs to, so short chunks would rewrite most of Gold again and again.
RUNS_PER_CHUNK = 184

# Holds one folder for each run that a backfill has merged into Gold.
COMPLETED = "backfilled_runs"


def _next_midnight(ts: Column) -> Column:
    """The first midnight at or after an instant."""
    day = F.date_trunc("day", ts)
    return F.when(ts == day, day).otherwise(day + F.expr("INTERVAL 1 DAY"))


def _flag_deltas(events: DataFrame, flags: list[str], first: datetime, last: datetime) -> DataFrame:
    """Per run, the change of each flag count, from rows visible over [start_run, end_run)."""
    lo, hi = instant_literal(first), instant_literal(last)
    visible = events.withColumn("start_run", F.greatest("start_run", lo)).where(
        (F.col("start_run") <= hi) & (F.col("end_run").isNull() | (F.col("start_run") < F.col("end_run")))
    )
    plus = visible.select(F.col("start_run").alias("run"), *[F.col(f).cast("long").alias(f) for f in flags])
    minus = visible.where(F.col("end_run").isNotNull() & (F.col("end_run") <= hi)).select(
        F.col("end_run").alias("run"), *[(-F.col(f).cast("long")).alias(f) for f in flags]
    )
    return plus.unionByName(minus).groupBy("run").agg(*[F.sum(f).alias(f) for f in flags])


def run_reports(silver: DataFrame, crm_raw: DataFrame, first: datetime, last: datetime, days: int = 3) -> DataFrame:
    """The check report of every run from ``first`` to ``last`` (midnights), one row per run and check."""
    spark = silver.sparkSession
    lower = instant_literal(first - timedelta(days=days))
    rows = silver.where((F.col("ingestion_timestamp") >= lower) & (F.col("ingestion_timestamp") <= instant_literal(last)))
    per_instant = versions.latest_wins(rows, ["transaction_id", "ingestion_timestamp"])
    nxt = F.lead("ingestion_timestamp").over(Window.partitionBy("transaction_id").orderBy("ingestion_timestamp"))
    gold_events = per_instant.select(
        _next_midnight(F.col("ingestion_timestamp")).alias("start_run"),
        _next_midnight(nxt).alias("end_run"),
        F.col("transaction_id").isNull().alias("f_tid"),
        F.col("customer_id").isNull().alias("f_customer"),
        F.coalesce(F.col("sale_amount") < 0, F.lit(False)).alias("f_amount"),
        (~F.col("is_return") & F.coalesce(F.col("quantity") <= 0, F.lit(True))).alias("f_quantity"),
    )
    gold_flags = ["f_tid", "f_customer", "f_amount", "f_quantity"]

    staged = materialize(
        customers.stage_crm(crm_raw.where(F.col("ingestion_timestamp") <= instant_literal(last)))
        .where(F.col("customer_id").isNotNull())
        .withColumn("_key_arrival", F.struct("ingestion_timestamp", "profile_updated_ts", "loyalty_tier", "country"))
    )
    # A CRM row makes its customer's current version from its arrival until a row
    # with a later (update time, ingestion time) arrives.
    key = F.struct("profile_updated_ts", "ingestion_timestamp")
    arrival_day = F.to_date("ingestion_timestamp")
    ranked = ordered.max_before(staged.withColumn("_key", key), ["customer_id"], "_key_arrival", arrival_day, F.col("_key"), "_best")
    leaders = ranked.where(F.col("_best").isNull() | (F.col("_key") > F.col("_best")))
    leaders = ordered.next_value(leaders, ["customer_id"], "_key_arrival", arrival_day, "ingestion_timestamp", "_next")
    tier = F.col("loyalty_tier")
    profile_events = leaders.select(
        _next_midnight(F.col("ingestion_timestamp")).alias("start_run"),
        _next_midnight(F.col("_next")).alias("end_run"),
        (tier.isNotNull() & ~tier.isin(*quality.VALID_TIERS)).alias("f_tier"),
    )

    n_runs = (last - first).days + 1
    runs = spark.range(n_runs).select((instant_literal(first) + F.make_dt_interval(F.col("id"))).alias("run"))
    deltas = runs.join(_flag_deltas(gold_events, gold_flags, first, last), "run", "left").join(
        _flag_deltas(profile_events, ["f_tier"], first, last), "run", "left"
    )
    # One row per run reaches this window; the number of runs is the range length.
    upto = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    counts = deltas.select(
        "run", *[F.sum(F.coalesce(f, F.lit(0))).over(upto).alias(f) for f in gold_flags + ["f_tier"]]
    )
    names = {
        "f_tid": quality.TRANSACTION_ID_NOT_NULL,
        "f_customer": quality.CUSTOMER_ID_NOT_NULL,
        "f_amount": quality.AMOUNT_NON_NEGATIVE,
        "f_quantity": quality.QUANTITY_POSITIVE,
        "f_tier": quality.LOYALTY_TIER_VALID,
    }
    # Gold holds one row per id by construction, so no id is ever duplicated.
    stacked = counts.select("run", F.lit(0).cast("long").alias(quality.UNIQUE_TRANSACTION_ID), *[F.col(k).alias(v) for k, v in names.items()])
    long = stacked.unpivot(["run"], [quality.UNIQUE_TRANSACTION_ID, *names.values()], "check_name", "issue_count")
    status = F.when(F.col("issue_count") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return long.select(
        F.date_format("run", "yyyyMMdd'T'HHmmss").alias("run_as_of"),
        "check_name",
        status.alias("status"),
        F.col("issue_count").cast("long").alias("issue_count"),
    )


def _label(run: datetime) -> str:
    return run.strftime("%Y%m%dT%H%M%S")


def _completed_runs(lake: Lakehouse) -> set[str]:
    """Runs whose versions are in Gold. A report alone says nothing: blocked runs have one, too."""
    fs, base = lake.filesystem(lake.path(COMPLETED))
    if not fs.exists(base):
        return set()
    return {
        s.getPath().getName().split("=", 1)[1]
        for s in fs.listStatus(base)
        if s.isDirectory() and s.getPath().getName().startswith("run_as_of=")
    }


def store_versions(lake: Lakehouse, silver: DataFrame, first: datetime, last: datetime, days: int, runs_per_chunk: int) -> DataFrame:
    """The latest version of each id among the rows that each chunk of runs merges, stored by chunk.

    Silver is laid out by sale date, so finding a chunk's rows takes a scan of
    all of it; this one serves all chunks.
    """
    arrived = F.col("ingestion_timestamp")
    run = F.greatest(F.datediff(_next_midnight(arrived), F.lit(first.date())), F.lit(0))
    seen = silver.where((arrived >= instant_literal(first - timedelta(days=days))) & (arrived <= instant_literal(last)))
    latest = versions.latest_wins(seen.withColumn("chunk", F.floor(run / runs_per_chunk)), ["transaction_id", "chunk"])
    path = lake.staging_path("backfill_versions")
    latest.select("chunk", *GOLD_TRANSACTION_COLUMNS).hint("rebalance", "chunk").write.partitionBy("chunk").parquet(path)
    return lake.spark.read.schema(f"{GOLD_TRANSACTION_SCHEMA}, chunk long").parquet(path)


def backfill_daily_runs(
    lake: Lakehouse,
    bronze: Bronze,
    start: str,
    end: str,
    days: int = 3,
    runs_per_chunk: int = RUNS_PER_CHUNK,
) -> DataFrame:
    """Gold and one report per run after catching up every midnight from ``start`` to ``end``."""
    first = jobs.as_instant(start).replace(tzinfo=None)
    last = jobs.as_instant(end).replace(tzinfo=None)
    silver = jobs.bronze_to_silver(lake, bronze, end)

    reports_path = lake.staging_path("backfill_reports")
    run_reports(silver, bronze.crm_raw, first, last, days).write.parquet(reports_path)
    reports = lake.spark.read.parquet(reports_path)

    done = _completed_runs(lake)
    all_runs = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    incoming = store_versions(lake, silver, first, last, days, runs_per_chunk)
    for i in range(0, len(all_runs), runs_per_chunk):
        labels = [_label(d) for d in all_runs[i : i + runs_per_chunk]]
        if all(lb in done for lb in labels):
            continue
        jobs.merge_into_gold(lake, incoming.where(F.col("chunk") == i // runs_per_chunk))
        (
            reports.where(F.col("run_as_of").isin(labels))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_as_of")
            .parquet(lake.path("dq_reports"))
        )
        completed = lake.spark.createDataFrame([(label, True) for label in labels], "run_as_of string, merged boolean")
        completed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_as_of").parquet(lake.path(COMPLETED))
    return lake.read("gold_transactions")
