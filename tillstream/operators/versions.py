"""Version handling for transactions: latest wins, lookback, strict-newer upsert.

A transaction id can arrive many times (corrections, re-sends, repeats).  The
version ingested last is the truth; sale time never orders versions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.temporal import instant_literal
from tillstream.schemas import GOLD_TRANSACTION_COLUMNS, SILVER_TRANSACTION_COLUMNS
from tillstream.sources.bronze import ingested_by


def _tiebreakers(df: DataFrame, skip: set[str]) -> list[Column]:
    # Orders rows that tie on the version column, so reruns pick the same row.
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in skip]


def latest_wins(
    df: DataFrame,
    keys: str | list[str] = "transaction_id",
    version: str = "ingestion_timestamp",
) -> DataFrame:
    """One row per key: the row with the greatest ``version``, all columns kept.

    ``row_number() == 1`` over the key lets Spark insert a partial
    WindowGroupLimit before the shuffle, so repeated copies of a version
    collapse on the map side instead of piling into one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [F.col(version).desc()] + _tiebreakers(df, set(keys) | {version})
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def cutoff(as_of: datetime | str, days: int) -> Column:
    """``as_of`` minus whole days, as a timestamp literal."""
    return instant_literal(as_of) - F.make_dt_interval(F.lit(days))


def lookback_window(silver: DataFrame, as_of: datetime | str, days: int = 3) -> DataFrame:
    """Latest versions ingested within ``days`` before ``as_of`` (both bounds inclusive).

    The lower bound is on the version column, so filtering before ranking
    keeps the same rows and lets the scan skip older data.
    """
    recent = ingested_by(silver, as_of).where(F.col("ingestion_timestamp") >= cutoff(as_of, days))
    return latest_wins(recent)


def to_gold_columns(df: DataFrame) -> DataFrame:
    return df.select(*GOLD_TRANSACTION_COLUMNS)


def gold_as_of(silver: DataFrame, as_of: datetime | str | None) -> DataFrame:
    """Gold transactions as a full replay gives them: the latest version of each id
    among rows ingested at or before ``as_of``, in Gold columns."""
    return to_gold_columns(latest_wins(ingested_by(silver, as_of)))


def upsert_newer(
    target: DataFrame,
    source: DataFrame,
    key: str = "transaction_id",
    version: str = "ingestion_timestamp",
    columns: tuple[str, ...] = GOLD_TRANSACTION_COLUMNS,
) -> DataFrame:
    """Merge ``source`` into ``target`` by key.

    Unseen ids are inserted; an id in both takes every non-key column from the
    source only when the source version is strictly greater (a NULL source
    value overwrites); nothing is deleted.  Merging the same source again
    changes nothing.
    """
    values = [c for c in columns if c != key]
    t = target.select(F.col(key), F.struct(*values).alias("_t"))
    s = source.select(F.col(key), F.struct(*values).alias("_s"))
    joined = t.join(s, key, "full_outer")
    take_source = F.col("_t").isNull() | (
        F.col("_s").isNotNull() & (F.col(f"_s.{version}") > F.col(f"_t.{version}"))
    )
    chosen = joined.select(F.col(key), F.when(take_source, F.col("_s")).otherwise(F.col("_t")).alias("_row"))
    return chosen.select(F.col(key), *[F.col(f"_row.{c}").alias(c) for c in values])


def append_new_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct batch rows whose columns (NULLs equal) match no stored row.

    Both sides are made distinct first, which collapses repeated copies on the
    map side before the rows are shuffled for the comparison.
    """
    cols = list(SILVER_TRANSACTION_COLUMNS)
    return batch.select(*cols).distinct().subtract(stored.select(*cols).distinct())
