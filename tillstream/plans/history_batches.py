"""Customer history maintained one CRM export date at a time.

The stored history cannot absorb a late change by itself: it keeps only the
first row of each run of equal values, and a late change can split such a
run.  So each batch recomputes the customers it touches from all their
staged CRM rows seen so far, and stores their new versions in a log
partitioned by batch date.  The history after batch ``k`` is, per customer,
the versions written by the last batch at or before ``k`` that touched them.

Staged rows are typed once and kept partitioned by export date.  A batch only
reads the staged rows of its own customers, and writing its log partition is
its commit: rerunning a batch replaces that partition with the same rows.

Versions in the log carry the number and a digest of the staged rows that they
were computed from.  A batch is due while these differ from what is staged for
any of its customers.  So a stopped run resumes with what is missing, and rows
that land late for an export date renew that batch and all later ones that
touch the same customers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators import customers
from tillstream.schemas import HISTORY_COLUMNS
from tillstream.sources.tables import Lakehouse

STAGED = "crm_staged"
LOG = "history_log"
#: What the log says about the rows behind each version.
USED = "customer_id bigint, batch_date date, used_rows bigint, used_digest bigint"


def _path(lake: Lakehouse, name: str) -> str:
    return f"{lake.root.rstrip('/')}/silver/{name}"


def stage_all(lake: Lakehouse, crm_raw: DataFrame) -> None:
    """Type and hash every CRM row once, partitioned by export date."""
    staged = customers.with_record_hash(customers.stage_crm(crm_raw, keep_file_date=True)).where(
        F.col("customer_id").isNotNull()
    )
    staged.write.mode("overwrite").partitionBy("file_date").parquet(_path(lake, STAGED))


def completed_batches(lake: Lakehouse) -> set[date]:
    fs, base = lake.filesystem(_path(lake, LOG))
    if not fs.exists(base):
        return set()
    done = set()
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_date="):
            done.add(date.fromisoformat(name.split("=", 1)[1]))
    return done


def rows_used(staged: DataFrame) -> DataFrame:
    """Number and digest of the staged rows that each batch uses, for each customer that it touches."""
    row = F.xxhash64("record_hash", "profile_updated_ts", "ingestion_timestamp")
    own = (
        staged.where(F.col("file_date").isNotNull())
        .groupBy("customer_id", F.col("file_date").alias("batch_date"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.bit_xor(row).alias("_digest"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    return own.select(
        "customer_id",
        "batch_date",
        F.sum("_rows").over(so_far).alias("used_rows"),
        F.bit_xor("_digest").over(so_far).alias("used_digest"),
    )


def due_batches(lake: Lakehouse, staged: DataFrame) -> list[date]:
    """Export dates with a customer whose stored versions do not come from all rows staged up to that date."""
    due = rows_used(staged)
    if completed_batches(lake):
        # Versions stored without these columns read as null and so are due.
        log = lake.spark.read.schema(USED).parquet(_path(lake, LOG))
        due = due.join(log.distinct(), due.columns, "left_anti")
    return sorted(r[0] for r in due.select("batch_date").distinct().collect())


def apply_batches(lake: Lakehouse, staged: DataFrame, batch_dates: list[date]) -> None:
    """Recompute, for each batch date, the history of every customer it touches.

    A batch depends only on the staged rows up to its date, so consecutive
    batches can share one job: each staged row of a touched customer is
    paired with the batches of the group at or after its export date that
    touch the same customer (at most the group's size), and one history is
    computed per (customer, batch).  Each batch still gets its own log
    partition, written in the same commit.
    """
    known = staged.where(F.col("file_date") <= F.lit(max(batch_dates)))
    touched = rows_used(known).where(F.col("batch_date").isin(batch_dates))
    seen = (
        known.join(touched, "customer_id")
        .where(F.col("file_date") <= F.col("batch_date"))
        .drop("file_date")
    )
    history = customers.history_from_changes(seen, by=("batch_date", "used_rows", "used_digest"))
    (
        history.hint("rebalance", "batch_date")
        .sortWithinPartitions("customer_id", "effective_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(_path(lake, LOG))
    )


def history_after(lake: Lakehouse, batch_date: date | None = None) -> DataFrame:
    """The history as it stood after ``batch_date`` (after the last batch when None)."""
    log = lake.spark.read.parquet(_path(lake, LOG))
    if batch_date is not None:
        log = log.where(F.col("batch_date") <= F.lit(batch_date))
    last = F.max("batch_date").over(Window.partitionBy("customer_id"))
    return log.withColumn("_last", last).where(F.col("batch_date") == F.col("_last")).select(*HISTORY_COLUMNS)


def maintain_history(lake: Lakehouse, crm_raw: DataFrame, batches_per_job: int = 31) -> DataFrame:
    """Apply every export date in ascending order, skipping batches that have used all their rows.

    ``batches_per_job`` consecutive due batches are computed by one job;
    it bounds how often a staged row is paired, not the result.
    """
    stage_all(lake, crm_raw)
    staged = lake.spark.read.parquet(_path(lake, STAGED))
    due = due_batches(lake, staged)
    for i in range(0, len(due), batches_per_job):
        apply_batches(lake, staged, due[i : i + batches_per_job])
    return history_after(lake)
