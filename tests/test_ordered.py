"""Bucketed ordered windows agree with plain per-key windows, also for a hot key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstream.operators import ordered

# Rows are made up for the test: key 0 holds about a third of them, spread over many days.


def _rows(seed: int = 11, n: int = 600):
    rng = random.Random(seed)
    start = datetime(2024, 1, 1)
    rows, used = [], set()
    while len(rows) < n:
        key = 0 if rng.random() < 0.34 else rng.randint(1, 40)
        ts = start + timedelta(minutes=rng.randint(0, 60 * 24 * 90))
        if (key, ts) in used:
            continue
        used.add((key, ts))
        rows.append((key, ts, rng.choice(["a", "b", None]), rng.randint(-5, 50)))
    return rows


def test_bucketed_windows_match_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k bigint, ts timestamp, v string, x bigint")
    day = F.to_date("ts")
    w = Window.partitionBy("k").orderBy("ts")
    expected = df.select(
        "k",
        "ts",
        F.lag("v").over(w).alias("prev_v"),
        F.lead("ts").over(w).alias("next_ts"),
        F.max("x").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_x"),
    )
    got = ordered.previous_value(df, ["k"], "ts", day, "v", "prev_v")
    got = ordered.next_value(got, ["k"], "ts", day, "ts", "next_ts")
    got = ordered.max_before(got, ["k"], "ts", day, F.col("x"), "max_x")
    got = got.select("k", "ts", "prev_v", "next_ts", "max_x")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
