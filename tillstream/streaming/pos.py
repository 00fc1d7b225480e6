"""Structured Streaming jobs for the POS message bus.

The bus delivers at least once and roughly in publish order.  Landing keeps
every delivery (Bronze is raw); deduplication keeps one row per message id;
the near-real-time table keeps the latest version of each transaction and is
merged per micro-batch with the same strictly-newer rule as Gold, so a
replayed micro-batch changes nothing.  Every query checkpoints its progress,
so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.measures import net_amount
from tillstream.operators import normalize, versions
from tillstream.plans.jobs import in_partitions, plan_gold_merge
from tillstream.schemas import SILVER_TRANSACTION_COLUMNS
from tillstream.sources.bronze import stream_table
from tillstream.sources.tables import DELIVERY, Lakehouse, dates_from_text, dates_to_text

MESSAGE_SCHEMA = "message_id string, publish_time timestamp, ordering_key string, data string"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Sale dates merged into the transactions table whose totals are not written yet.
STALE_TOTALS = "stale-totals"
Totals = dict[str, Callable[[DataFrame], DataFrame]]
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_messages(spark: SparkSession, folder: str, name: str = "pos_messages.parquet", per_batch: int | None = None) -> DataFrame:
    """The bus messages stored as Parquet in ``folder``, read as a stream."""
    return stream_table(spark, folder, name, MESSAGE_SCHEMA, per_batch)


def _run(writer, available_now: bool = True) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def land_pos(
    messages: DataFrame, lake: Lakehouse, checkpoint: str, available_now: bool = True, arrival: Column | None = None
) -> StreamingQuery:
    """Append every delivered message to Bronze POS, stamped with its landing time or with ``arrival``.

    The file sink commits each micro-batch atomically in its metadata log, so
    a restart from the checkpoint neither loses nor repeats a batch.
    """
    raw = messages.select(
        F.lit("POS").alias("source_system"),
        F.col("data").alias("payload"),
        (F.current_timestamp() if arrival is None else arrival).alias("ingestion_timestamp"),
    ).withColumns({"ingestion_date": F.to_date("ingestion_timestamp"), DELIVERY: F.lit("stream")})
    writer = (
        raw.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingestion_date", DELIVERY)
        .outputMode("append")
        .option("path", lake.path("pos_raw"))
    )
    return _run(writer, available_now)


def dedupe_messages(messages: DataFrame, lake: Lakehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first delivery of every message id.

    The set of seen ids lives in the checkpointed state store; no watermark
    is set because no message may be dropped for lateness.
    """
    spark = messages.sparkSession
    if not spark.conf.get(STATE_PROVIDER_KEY, None):
        # The seen-id state grows with the stream; RocksDB keeps it off the JVM heap.
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    unique = messages.dropDuplicates(["message_id"])
    writer = (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", lake.path("pos_messages_unique"))
    )
    return _run(writer, available_now)


def store_day_totals(transactions: DataFrame) -> DataFrame:
    """Sales, returns and net amount per store and sale day."""
    return transactions.groupBy("store_id", "sale_date").agg(
        F.count_if(~F.col("is_return")).alias("sales"),
        F.count_if(F.col("is_return")).alias("returns"),
        net_amount(F.col("sale_amount"), F.col("is_return")).alias("net_amount"),
    )


def country_tier_totals(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sales, returns, net amount and distinct customers per sale day, customer country and loyalty tier.

    A transaction without a customer, or whose customer has no profile,
    counts under NULL country and tier.  Customers are reduced to one row per
    day before the join, so a busy account is looked up once a day.
    """
    per_customer = transactions.groupBy("sale_date", "customer_id").agg(
        F.count_if(~F.col("is_return")).alias("sales"),
        F.count_if(F.col("is_return")).alias("returns"),
        net_amount(F.col("sale_amount"), F.col("is_return")).alias("net_amount"),
    )
    known = profiles.select("customer_id", "country", "loyalty_tier")
    return per_customer.join(known, "customer_id", "left").groupBy("sale_date", "country", "loyalty_tier").agg(
        F.sum("sales").alias("sales"),
        F.sum("returns").alias("returns"),
        F.sum("net_amount").cast("decimal(38,9)").alias("net_amount"),
        F.count("customer_id").alias("customers"),
    )


STORE_DAY_TOTALS: Totals = {"stream_sales_by_store_day": store_day_totals}


def merge_batch(lake: Lakehouse, batch: DataFrame, totals: Totals | None = None) -> None:
    """Normalise one micro-batch of messages and merge its latest versions into the table.

    The merge is strictly-newer-wins, so replaying a batch leaves the table
    unchanged.  ``totals`` names tables of daily totals and how to compute them.
    Those of every touched sale date are computed from the merged table and
    replaced, so a corrected version replaces the old one's contribution.
    Touched dates stay on record until their totals are written: a replay
    after a stop in between finds nothing to merge, but still renews the totals.
    """
    raw = batch.select(
        F.lit("POS").alias("source_system"),
        F.col("data").alias("payload"),
        F.col("publish_time").alias("ingestion_timestamp"),
    )
    latest = versions.latest_wins(normalize.normalize_pos(raw))
    lake.finish_switch("stream_transactions")
    target = lake.read("stream_transactions")
    content, touched = plan_gold_merge(target, latest, columns=SILVER_TRANSACTION_COLUMNS)
    if not totals:
        lake.replace_partitions("stream_transactions", content, touched)
        return
    for table in totals:
        lake.finish_switch(table)
    stale = lake.unfinished(STALE_TOTALS)
    dates = list({*touched, *(d for value in stale.values() for d in dates_from_text(value["dates"]))})
    if not dates:
        return
    with lake.pending(STALE_TOTALS, {"dates": dates_to_text(dates)}):
        lake.replace_partitions("stream_transactions", content, touched)
        merged = lake.read("stream_transactions").where(in_partitions("sale_date", dates))
        for table, compute in totals.items():
            lake.replace_partitions(table, compute(merged), dates)
    for record in stale:
        lake.settle(record)


def refresh_transactions(
    messages: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    totals: Totals | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the job's transactions table current with the latest version of each id."""
    writer = (
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: merge_batch(lake, batch, totals))
    )
    return _run(writer, available_now)
