"""Layer tables stored as Parquet folders under one lakehouse root.

Tables are addressed by path so the same code runs on any shared file system.
Date-partitioned tables are changed partition by partition; whole snapshots
are published as new versions so readers never see an empty or partial one.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import schemas

# table -> (layer, partition column, clustering columns, DDL schema)
LAYOUT = {
    "pos_raw": ("bronze", "ingestion_date", (), schemas.RAW_STREAM_SCHEMA),
    "ecom_raw": ("bronze", "ingestion_date", (), schemas.RAW_STREAM_SCHEMA),
    "crm_raw": ("bronze", "file_date", (), schemas.RAW_FILE_SCHEMA),
    "inventory_raw": ("bronze", "file_date", (), schemas.RAW_FILE_SCHEMA),
    "transactions": ("silver", "sale_date", ("store_id", "product_id", "customer_id"), schemas.SILVER_TRANSACTION_SCHEMA),
    "customer_profiles_scd": ("silver", "effective_start_date", ("customer_id",), schemas.HISTORY_SCHEMA),
    "inventory": ("silver", "snapshot_date", ("store_id", "product_id"), schemas.INVENTORY_SCHEMA),
    "rejected_payloads": ("silver", "ingestion_date", (), None),
    "gold_transactions": ("gold", "sale_date", ("product_id", "store_id", "customer_id"), schemas.GOLD_TRANSACTION_SCHEMA),
    "customer_profiles": ("gold", None, ("country", "loyalty_tier"), schemas.PROFILE_SCHEMA),
    "dq_reports": ("gold", "run_as_of", (), None),
    "silver_loads": ("silver", "ingestion_date", (), schemas.SILVER_LOAD_SCHEMA),
    "backfilled_runs": ("gold", "run_as_of", (), None),
    "stream_transactions": ("stream", "sale_date", ("store_id",), schemas.SILVER_TRANSACTION_SCHEMA),
    "stream_sales_by_store_day": ("stream", "sale_date", ("store_id",), None),
    "stream_sales_by_country_tier": ("stream", "sale_date", ("country", "loyalty_tier"), None),
    "pos_messages_unique": ("stream", None, (), None),
}

# Bronze tables keep each delivery of a day in a folder of its own.
DELIVERY = "delivery"


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", ddl)]


def dates_to_text(dates: list[date | None]) -> list[str | None]:
    return [None if d is None else d.isoformat() for d in dates]


def dates_from_text(texts: list[str | None]) -> list[date | None]:
    return [None if t is None else date.fromisoformat(t) for t in texts]


def _derived_partition(df: DataFrame, column: str | None) -> DataFrame:
    # Partitioning by an expression is not possible on Parquet, so a date
    # column is derived when the table is partitioned by the date of a timestamp.
    if column == "ingestion_date" and column not in df.columns:
        return df.withColumn(column, F.to_date("ingestion_timestamp"))
    if column == "effective_start_date" and column not in df.columns:
        return df.withColumn(column, F.to_date("effective_start"))
    return df


def clustered(df: DataFrame, partition: str | None, cluster: tuple[str, ...]) -> DataFrame:
    """Group rows by partition value for writing and sort them by the cluster columns.

    The rebalance hint hash-partitions on the date and lets adaptive
    execution split a busy date over several tasks and merge quiet ones, so
    files come out near the advisory size without a sampling pass over the
    input.  Sorting inside each task keeps every file's min/max statistics
    on the cluster columns tight, which lets scans skip files.
    """
    keys = ([partition] if partition else []) + list(cluster)
    balanced = df.hint("rebalance", partition) if partition else df.hint("rebalance")
    return balanced.sortWithinPartitions(*keys) if keys else balanced


def write_clustered(
    df: DataFrame,
    path: str,
    partition: str | None,
    cluster: tuple[str, ...] = (),
    mode: str = "append",
) -> None:
    """Write a table partitioned by a date and ordered by cluster columns inside each date."""
    df = _derived_partition(df, partition)
    writer = clustered(df, partition, cluster).write.mode(mode)
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


@dataclass(frozen=True)
class Staged:
    """Rows written next to a table that they are to change."""

    path: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class Lakehouse:
    """The Bronze, Silver and Gold tables of one deployment, under ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        layer = LAYOUT[table][0]
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def staging_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def filesystem(self, path: str):
        """The Hadoop file system holding ``path``, and the path as a Hadoop path."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, table: str) -> bool:
        """True once the table folder holds committed data (files, partitions or a stream log)."""
        fs, base = self.filesystem(self.path(table))
        if not fs.exists(base):
            return False
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if name in ("_SUCCESS", "_spark_metadata") or not name.startswith(("_", ".")):
                return True
        return False

    def read(self, table: str) -> DataFrame:
        """The table, or an empty frame of its schema when it has never been written."""
        _, partition, _, ddl = LAYOUT[table]
        derived = partition in ("ingestion_date", "effective_start_date") and partition not in ddl_columns(ddl or "")
        if table == "customer_profiles":
            return self.read_snapshot(table)
        if not self.exists(table) and ddl is not None:
            return self.spark.createDataFrame([], ddl)
        df = self.spark.read.parquet(self.path(table))
        if derived:
            df = df.drop(partition)
        if ddl is not None:
            df = df.select(*ddl_columns(ddl))
        return df

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows by column name, laid out by the table's partition and clustering."""
        layer, partition, cluster, _ = LAYOUT[table]
        if layer == "bronze":
            self.land(table, df, uuid.uuid4().hex)
        else:
            write_clustered(df, self.path(table), partition, cluster, mode="append")

    def land(self, table: str, df: DataFrame, delivery: str) -> None:
        """Append one delivery to a Bronze table. A delivery that comes again under the same name replaces itself."""
        partition = LAYOUT[table][1]
        named = _derived_partition(df, partition).withColumn(DELIVERY, F.lit(f"delivery-{delivery}"))
        writer = named.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition, DELIVERY).parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (which must not read the table itself)."""
        self.finish_switch(table)
        _, partition, cluster, _ = LAYOUT[table]
        df = _derived_partition(df, partition)
        writer = clustered(df, partition, cluster).write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(self.path(table))

    def replace_partitions(self, table: str, df: DataFrame, touched: list[date | None]) -> None:
        """Rewrite the partitions in ``touched`` with the rows of ``df``.

        ``df`` holds the complete new content of those partitions.  It is
        staged first, because Spark cannot overwrite a table it is reading.
        Partitions are replaced one after another.  After a stop in between,
        ``finish_switch`` completes the change from the staged rows.
        """
        if touched:
            self.put_in_place(table, self.stage(table, df), touched)

    def stage(self, table: str, df: DataFrame) -> Staged:
        """Write new content of some partitions next to the table, for ``put_in_place``."""
        _, partition, cluster, _ = LAYOUT[table]
        df = _derived_partition(df, partition)
        path = self.staging_path(table)
        write_clustered(df, path, partition, cluster, mode="overwrite")
        return Staged(path, df.schema)

    def put_in_place(self, table: str, staged: Staged, touched: list[date | None]) -> None:
        """Replace the partitions in ``touched`` with staged rows, which are gone afterwards."""
        switch = {"staged": staged.path, "schema": staged.schema.json(), "touched": dates_to_text(touched)}
        with self.pending(f"switch-{table}", switch):
            self._switch(table, switch)
        fs, path = self.filesystem(staged.path)
        fs.delete(path, True)

    def finish_switch(self, table: str) -> None:
        """Complete a change of partitions that an earlier run began.  Every job calls this before it reads a table to change it."""
        for record, switch in self.unfinished(f"switch-{table}").items():
            self._switch(table, switch)
            self.settle(record)

    def _switch(self, table: str, switch: dict) -> None:
        """Put staged partitions in place; doing it again changes nothing.

        Partitions that end up with no rows are overwritten with an empty
        file, so rows moved to another date do not linger in the old one.
        """
        _, partition, cluster, _ = LAYOUT[table]
        schema = StructType.fromJson(json.loads(switch["schema"]))
        staged = self.spark.read.schema(schema).parquet(switch["staged"])
        (
            clustered(staged, partition, cluster)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(self.path(table))
        )
        present = {r[0] for r in staged.select(partition).distinct().collect()}
        empty = staged.limit(0).drop(partition)
        for value in dates_from_text(switch["touched"]):
            if value not in present:
                label = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
                empty.write.mode("overwrite").parquet(f"{self.path(table)}/{partition}={label}")

    # Records of work in progress, so that a later run can complete what a stopped one began.

    @contextmanager
    def pending(self, name: str, value: dict) -> Iterator[None]:
        """Keep ``value`` on record until the block has ended without an error."""
        record = f"{self.root.rstrip('/')}/_pending/{name}/{uuid.uuid4().hex}"
        self.spark.createDataFrame([(json.dumps(value),)], "value string").coalesce(1).write.text(record)
        yield
        fs, path = self.filesystem(record)
        fs.delete(path, True)

    def unfinished(self, name: str) -> dict[str, dict]:
        """The values that stopped runs left on record, by record."""
        fs, base = self.filesystem(f"{self.root.rstrip('/')}/_pending/{name}")
        if not fs.exists(base):
            return {}
        has = lambda record, file: fs.exists(self.filesystem(f"{record}/{file}")[1])
        records = [status.getPath().toString() for status in fs.listStatus(base)]
        return {r: json.loads(self.spark.read.text(r).first()[0]) for r in records if has(r, "_SUCCESS") and not has(r, "_settled")}

    def settle(self, record: str) -> None:
        """Mark what an earlier run left on record as completed."""
        fs, path = self.filesystem(f"{record}/_settled")
        fs.createNewFile(path)

    def mark_loaded(self, table: str, until: datetime) -> None:
        """Record that a table holds all raw rows ingested by an instant."""
        state = self.spark.createDataFrame([(datetime.now(timezone.utc).isoformat(), until)], "written_at string, until timestamp")
        state.coalesce(1).write.mode("append").parquet(f"{self.root.rstrip('/')}/_loaded/{table}")

    def loaded_until(self, table: str) -> datetime | None:
        """The instant of the last such record."""
        path = f"{self.root.rstrip('/')}/_loaded/{table}"
        fs, base = self.filesystem(path)
        return self.spark.read.parquet(path).agg(F.max_by("until", "written_at")).first()[0] if fs.exists(base) else None

    # Snapshot tables: every publish is a new version; readers take the newest complete one.

    def _versions(self, table: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        fs, base = self.filesystem(self.path(table))
        if not fs.exists(base):
            return []
        done = []
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            ):
                done.append(name)
        return sorted(done)

    def read_snapshot(self, table: str) -> DataFrame:
        ddl = LAYOUT[table][3]
        versions = self._versions(table)
        if not versions:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.parquet(f"{self.path(table)}/{versions[-1]}")

    def publish_snapshot(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new version; it becomes visible only once complete."""
        _, _, cluster, _ = LAYOUT[table]
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        target = f"{self.path(table)}/version={stamp}-{uuid.uuid4().hex[:8]}"
        write_clustered(df, target, None, cluster, mode="errorifexists")
        return target


# Catalog names of the layer tables: (database, table) -> lakehouse table.
CATALOG = {
    ("bronze", "pos_raw"): "pos_raw",
    ("bronze", "ecom_raw"): "ecom_raw",
    ("bronze", "crm_raw"): "crm_raw",
    ("bronze", "inventory_raw"): "inventory_raw",
    ("silver", "transactions"): "transactions",
    ("silver", "customer_profiles_scd"): "customer_profiles_scd",
    ("silver", "inventory"): "inventory",
    ("gold", "transactions"): "gold_transactions",
    ("gold", "customer_profiles"): "customer_profiles",
}


def quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _lies_in(lake: Lakehouse, name: str) -> bool:
    """Whether a catalog table's files are in this lakehouse."""
    described = lake.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    path = lambda text: lake.filesystem(text)[1].toUri().getPath().rstrip("/")
    return described is not None and f"{path(described['data_type'])}/".startswith(f"{path(lake.root)}/")


def create_layer_tables(lake: Lakehouse) -> list[str]:
    """Create the three layer databases and their nine tables in the catalog, where absent.

    Tables are external Parquet tables over the lakehouse folders, so data
    written by the jobs is what the catalog serves.  The Gold customer
    snapshot table points at the newest complete version (see
    ``point_snapshot``).  An entry that points into another lakehouse gives
    way to this one's; its files stay.
    """
    spark = lake.spark
    created = []
    for database in ("bronze", "silver", "gold"):
        location = quote(f"{lake.root.rstrip('/')}/_catalog/{database}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    for (database, name), table in CATALOG.items():
        layer, partition, _, ddl = LAYOUT[table]
        columns = ddl + (f", {partition} date" if partition in ("ingestion_date", "effective_start_date") else "")
        partitions = [partition, DELIVERY] if layer == "bronze" else [partition] if partition else []
        columns += f", {DELIVERY} string" if layer == "bronze" else ""
        partitioned = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        location = lake.path(table) if table != "customer_profiles" else lake.path(table) + "/_empty"
        if spark.catalog.tableExists(f"{database}.{name}") and not _lies_in(lake, f"{database}.{name}"):
            spark.sql(f"DROP TABLE {database}.{name}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet{partitioned} "
            f"LOCATION {quote(location)}"
        )
        created.append(f"{database}.{name}")
    return created


def point_snapshot(lake: Lakehouse, version_path: str) -> None:
    """Switch the catalog's Gold customer snapshot to a complete version in one step."""
    lake.spark.sql(f"ALTER TABLE gold.customer_profiles SET LOCATION {quote(version_path)}")


def refresh_catalog(lake: Lakehouse) -> None:
    """Make the catalog see partitions and files written by path since the last refresh."""
    for (database, name), table in CATALOG.items():
        if table == "customer_profiles" or not lake.exists(table):
            continue
        if LAYOUT[table][1]:
            lake.spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")
        lake.spark.sql(f"REFRESH TABLE {database}.{name}")


def table_completeness(spark: SparkSession) -> DataFrame:
    """A data dictionary of the layer tables: per column its type, the table's rows and those where it is filled.

    Each table is read once, whatever its number of columns.
    """
    parts = []
    for (database, name), table in CATALOG.items():
        rows = spark.table(f"{database}.{name}").select(*ddl_columns(LAYOUT[table][3]))
        counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.struct(*[F.count(c).alias(c) for c in rows.columns]).alias("filled"))
        columns = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows").alias("row_count"), F.col(f"filled.{f.name}").alias("filled_rows"))
            for f in rows.schema
        ])
        parts.append(counts.select(F.lit(f"{database}.{name}").alias("table_name"), F.inline(columns)))
    return reduce(DataFrame.unionByName, parts)
