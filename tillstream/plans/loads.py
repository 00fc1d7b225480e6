"""Incremental Silver loads: every ingestion date of the sales feeds is read once.

The load log is both the report of what each load did and the record of the
dates that are complete.  A run reads only Bronze rows of other dates and
compares them only with Silver rows of those dates, so its cost follows the
new data and not the history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators import normalize
from tillstream.schemas import SILVER_LOAD_SCHEMA, SILVER_TRANSACTION_COLUMNS
from tillstream.session import materialize
from tillstream.sources.tables import Lakehouse, ddl_columns

# Ingestion dates loaded by one set of jobs; each still has its own log entry.
DATES_PER_LOAD = 92


def _arrived() -> Column:
    return F.to_date("ingestion_timestamp")


def _between(first: date, last: date) -> Column:
    """Rows ingested from the start of one date to the end of another, as a range that scans can push down."""
    start, end = (F.lit(day).cast("timestamp") for day in (first, last + timedelta(days=1)))
    return (F.col("ingestion_timestamp") >= start) & (F.col("ingestion_timestamp") < end)


def pending_dates(lake: Lakehouse, bronze) -> list[date]:
    """Ingestion dates with Bronze sales that no completed load has covered, in order."""
    arrived = bronze.pos_raw.select(_arrived().alias("day")).unionByName(bronze.ecom_raw.select(_arrived().alias("day"))).distinct()
    done = lake.read("silver_loads").select(F.col("ingestion_date").alias("day")).distinct()
    return sorted(row["day"] for row in arrived.join(done, "day", "left_anti").collect())


def _before(lake: Lakehouse, day: date) -> DataFrame:
    """Ids of the Silver rows ingested before a date."""
    return lake.read("transactions").where(F.col("ingestion_timestamp") < F.lit(day).cast("timestamp")).select("transaction_id")


def id_counts(ids: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per ingestion date and source, how many distinct ids are new and how many an earlier date or ``earlier`` holds.

    An id is kept once per date and source before its first date is sought, so an id with very many versions is no burden.
    """
    known = earlier.select("transaction_id", F.lit(None).cast("string").alias("source_system"), F.lit(None).cast("date").alias("ingestion_date"))
    held = ids.unionByName(known).distinct()
    # Rows of `earlier` have no date, and NULL sorts first.
    first = F.first("ingestion_date").over(Window.partitionBy("transaction_id").orderBy("ingestion_date"))
    is_new = F.coalesce(F.col("first") == F.col("ingestion_date"), F.lit(False))
    dated = held.withColumn("first", first).where("ingestion_date is not null")
    return dated.groupBy("ingestion_date", "source_system").agg(F.count_if(is_new).alias("new_ids"), F.count_if(~is_new).alias("known_ids"))


def load_dates(lake: Lakehouse, bronze, dates: list[date]) -> None:
    """Append the sales ingested on these consecutive pending dates to Silver and log each date.

    Silver comes first.  After a stop before the log is written, the same
    dates are loaded again, and rows that Silver already holds are left out.
    """
    within = _between(dates[0], dates[-1]) & _arrived().isin(dates)
    pos, ecom = bronze.pos_raw.where(within), bronze.ecom_raw.where(within)
    columns = list(SILVER_TRANSACTION_COLUMNS)
    typed = normalize.silver_transactions(pos, ecom)
    counted = materialize(typed.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")))

    # Silver holds rows of these dates only after a load that stopped.
    new, stored = counted.select(*columns), lake.read("transactions").where(within).select(*columns)
    lake.append("transactions", new if stored.isEmpty() else new.subtract(stored))

    by = ["ingestion_date", "source_system"]
    per_ids = id_counts(counted.select("transaction_id", "source_system", _arrived().alias("ingestion_date")), _before(lake, dates[0]))
    per_rows = counted.groupBy(_arrived().alias("ingestion_date"), "source_system").agg(
        F.count(F.lit(1)).alias("rows_appended"), F.sum(F.col("copies") - 1).alias("rows_repeated")
    )
    read = [raw.groupBy(_arrived().alias("ingestion_date")).agg(F.count(F.lit(1)).alias("rows_read")).withColumn("source_system", F.lit(name)) for raw, name in ((pos, "POS"), (ecom, "ECOM"))]
    log = read[0].unionByName(read[1]).join(per_rows, by, "left").join(per_ids, by, "left").fillna(0)
    log = log.withColumn("rows_rejected", F.col("rows_read") - F.col("rows_appended") - F.col("rows_repeated"))
    log.select(*ddl_columns(SILVER_LOAD_SCHEMA)).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingestion_date").parquet(lake.path("silver_loads"))


def load_silver(lake: Lakehouse, bronze, before: date | None = None, dates_per_load: int = DATES_PER_LOAD) -> DataFrame:
    """Load every pending ingestion date, in order, and return the load log.

    With ``before``, only dates that were over by then are loaded, as rows of
    the current date may still arrive.
    """
    dates = [day for day in pending_dates(lake, bronze) if before is None or day < before]
    for start in range(0, len(dates), dates_per_load):
        load_dates(lake, bronze, dates[start : start + dates_per_load])
    return lake.read("silver_loads")
