"""Access to the Bronze landing tables kept as Parquet files in one folder."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.temporal import instant_literal

if TYPE_CHECKING:
    from tillstream.sources.tables import Lakehouse

BRONZE_TABLES = ("pos_raw", "ecom_raw", "crm_raw", "inventory_raw")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, schema: str, per_batch: int | None = None) -> DataFrame:
    """Tables in ``folder`` whose names match the pattern ``name``, read as a stream.

    A table is one Parquet file or a folder of them.  The braces make any
    name a pattern, since Spark streams a single file only by a pattern.
    """
    reader = spark.readStream.schema(schema)
    if per_batch:
        reader = reader.option("maxFilesPerTrigger", per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}")


def parquet_source(path: str) -> str:
    """Parquet files as a table expression for SQL; each query lists the files anew."""
    return "parquet.`" + path.replace("`", "``") + "`"


def spread(df: DataFrame) -> DataFrame:
    """Spread a raw scan over the cluster's cores when it arrives in fewer splits.

    Parsing payloads is the CPU-heavy step.  A feed stored as a few large,
    unsplittable files would otherwise parse on a few cores; a feed already
    split into at least as many partitions as there are cores is left alone,
    so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def ingested_by(df: DataFrame, as_of: datetime | str | None) -> DataFrame:
    """Rows that had landed at or before ``as_of`` (all rows when it is None)."""
    if as_of is None:
        return df
    return df.where(F.col("ingestion_timestamp") <= instant_literal(as_of))


def ingested_since(df: DataFrame, instant: datetime | str | None) -> DataFrame:
    """Rows that landed at or after ``instant`` (all rows when it is None)."""
    return df if instant is None else df.where(F.col("ingestion_timestamp") >= instant_literal(instant))


@dataclass(frozen=True)
class Bronze:
    """The four raw feeds of one Bronze folder, read lazily."""

    spark: SparkSession
    folder: str

    @property
    def pos_raw(self) -> DataFrame:
        return read_table(self.spark, self.folder, "pos_raw")

    @property
    def ecom_raw(self) -> DataFrame:
        return read_table(self.spark, self.folder, "ecom_raw")

    @property
    def crm_raw(self) -> DataFrame:
        return read_table(self.spark, self.folder, "crm_raw")

    @property
    def inventory_raw(self) -> DataFrame:
        return read_table(self.spark, self.folder, "inventory_raw")

    def crm_source(self) -> str:
        """The raw CRM rows as a table expression for SQL views."""
        return parquet_source(f"{self.folder.rstrip('/')}/crm_raw.parquet")

    @property
    def pos_messages(self) -> DataFrame:
        return read_table(self.spark, self.folder, "pos_messages")

    @property
    def landing_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "landing_files")


@dataclass(frozen=True)
class LandedBronze:
    """The raw feeds of a Bronze folder together with the rows that have landed in a lakehouse since."""

    stored: Bronze
    lake: Lakehouse

    def _all(self, name: str) -> DataFrame:
        landed = self.lake.read(name)
        return getattr(self.stored, name).select(*landed.columns).unionByName(landed)

    @property
    def pos_raw(self) -> DataFrame:
        return self._all("pos_raw")

    @property
    def ecom_raw(self) -> DataFrame:
        return self._all("ecom_raw")

    @property
    def crm_raw(self) -> DataFrame:
        return self._all("crm_raw")

    @property
    def inventory_raw(self) -> DataFrame:
        return self._all("inventory_raw")

    def crm_source(self) -> str:
        if not self.lake.exists("crm_raw"):
            return self.stored.crm_source()
        sources = (self.stored.crm_source(), parquet_source(self.lake.path("crm_raw")))
        return "(" + " UNION ALL ".join(f"SELECT payload, ingestion_timestamp FROM {source}" for source in sources) + ")"


@dataclass(frozen=True)
class MixedBronze:
    """Four feeds that arrive in one table, told apart by the source system of each row."""

    spark: SparkSession
    path: str

    def _feed(self, source_system: str, *columns: str) -> DataFrame:
        rows = self.spark.read.parquet(self.path).where(F.col("source_system") == source_system)
        return rows.select("source_system", "payload", *columns, "ingestion_timestamp")

    @property
    def pos_raw(self) -> DataFrame:
        return self._feed("POS")

    @property
    def ecom_raw(self) -> DataFrame:
        return self._feed("ECOM")

    @property
    def crm_raw(self) -> DataFrame:
        return self._feed("CRM", "file_date")

    @property
    def inventory_raw(self) -> DataFrame:
        return self._feed("ERP", "file_date")

    def crm_source(self) -> str:
        return f"(SELECT payload, ingestion_timestamp FROM {parquet_source(self.path)} WHERE source_system = 'CRM')"
