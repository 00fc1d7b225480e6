"""Running reference SQL in DuckDB and comparing its rows with a Spark result."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("pos_raw", "ecom_raw", "crm_raw", "inventory_raw", "pos_messages", "landing_files")


def duckdb_rows(folder: Path, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return ("dec", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        return ("float", None if math.isnan(value) else round(value, 9))
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, int) and not isinstance(value, bool):
        return ("dec", Decimal(value).normalize() if value != 0 else Decimal(0))
    return value


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)
