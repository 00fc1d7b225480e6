"""Published states of Gold transactions that stay readable after later publishes.

A publish writes only the sale dates that changed, each into a folder of its
own.  The state of a publish is the newest folder of every date up to it, so
unchanged dates are shared and never copied.  A catalog table serves one
state: its partitions point at those folders, and readers of an earlier
state, such as a month-end close, are not touched by later publishes.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.schemas import GOLD_TRANSACTION_COLUMNS, GOLD_TRANSACTION_SCHEMA
from tillstream.sources.tables import LAYOUT, Lakehouse, quote, write_clustered

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _root(lake: Lakehouse) -> str:
    return f"{lake.root.rstrip('/')}/gold/published_transactions"


def _names(lake: Lakehouse, path: str, start: str) -> list[str]:
    fs, base = lake.filesystem(path)
    found = [status.getPath().getName() for status in fs.listStatus(base)] if fs.exists(base) else []
    return sorted(name for name in found if name.startswith(start))


def publish(lake: Lakehouse, content: DataFrame, touched: list[date | None] | None) -> str:
    """Write the complete new content of the touched sale dates (None: of all dates) and return the publish's name."""
    name = f"publish={datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    folder = f"{_root(lake)}/{name}"
    write_clustered(content.select(*GOLD_TRANSACTION_COLUMNS), folder, "sale_date", LAYOUT["gold_transactions"][2], mode="errorifexists")
    written = set(_names(lake, folder, "sale_date="))
    # A date that lost all its rows gets an empty folder, which hides the older one.
    for value in touched or []:
        day = f"sale_date={_NO_DATE if value is None else value}"
        if day not in written:
            content.select(*GOLD_TRANSACTION_COLUMNS).drop("sale_date").limit(0).write.parquet(f"{folder}/{day}")
    return name


def published_folders(lake: Lakehouse, until: str | None = None) -> dict[str, str]:
    """The folder of each sale date in the state of a publish, by default the last one.

    A publish counts once it is complete.
    """
    folders: dict[str, str] = {}
    for name in _names(lake, _root(lake), "publish="):
        folder = f"{_root(lake)}/{name}"
        if (until is None or name <= until) and _names(lake, folder, "_SUCCESS"):
            folders |= {day.removeprefix("sale_date="): f"{folder}/{day}" for day in _names(lake, folder, "sale_date=")}
    return folders


def read_publish(lake: Lakehouse, until: str | None = None) -> DataFrame:
    """Gold transactions in the state of a publish."""
    folders = published_folders(lake, until)
    if not folders:
        return lake.spark.createDataFrame([], GOLD_TRANSACTION_SCHEMA)
    rows = lake.spark.read.schema(GOLD_TRANSACTION_SCHEMA.replace("sale_date date, ", "")).parquet(*folders.values())
    day = F.regexp_extract(F.input_file_name(), "sale_date=([0-9-]*)", 1)
    return rows.withColumn("sale_date", day.try_cast("date")).select(*GOLD_TRANSACTION_COLUMNS)


def show_publish(lake: Lakehouse, table: str, until: str | None = None) -> None:
    """Let a catalog table serve the state of a publish, by default the last one."""
    spark = lake.spark
    database = table.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote(f'{lake.root}/_catalog/{database}.db')}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({GOLD_TRANSACTION_SCHEMA}) USING parquet PARTITIONED BY (sale_date) LOCATION {quote(_root(lake))}")
    value = lambda day: "NULL" if day == _NO_DATE else f"DATE'{day}'"
    partitions = " ".join(f"PARTITION (sale_date = {value(day)}) LOCATION {quote(path)}" for day, path in published_folders(lake, until).items())
    if partitions:
        spark.sql(f"ALTER TABLE {table} ADD {partitions}")
