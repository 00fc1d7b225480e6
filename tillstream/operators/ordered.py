"""Ordered window functions over keys that may be hot.

A plain window partitioned by a key puts every row of that key into one
task; one customer with a third of all rows would run alone.  These
functions compute the same values inside (key, bucket) partitions, where the
bucket is a coarse, monotone function of the ordering column (such as its
day), and carry values across bucket boundaries through a per-bucket summary
that has one row per key and bucket.  The summaries stay small, and the
rows spread over as many tasks as a key has buckets.

The ordering column must be unique within a key and non-decreasing with the
bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _spec(keys, *extra):
    return Window.partitionBy(*keys, *extra)


def previous_value(df: DataFrame, keys: list[str], order: str, bucket: Column, value: str, out: str) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row in ``order`` within each key (NULL for the first)."""
    b = df.withColumn("_bucket", bucket)
    in_bucket = _spec(keys, "_bucket").orderBy(order)
    last = b.groupBy(*keys, "_bucket").agg(F.max_by(value, order).alias("_last_value"))
    carried = last.select(*keys, "_bucket", F.lag("_last_value").over(_spec(keys).orderBy("_bucket")).alias("_carried"))
    # The first row of a bucket takes the carried value; the others the row before them.
    first = F.row_number().over(in_bucket) == 1
    return (
        b.withColumn("_first", first)
        .withColumn("_within", F.lag(value).over(in_bucket))
        .join(carried, [*keys, "_bucket"])
        .withColumn(out, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_within")))
        .drop("_first", "_within", "_carried", "_bucket")
    )


def next_value(df: DataFrame, keys: list[str], order: str, bucket: Column, value: str, out: str) -> DataFrame:
    """Adds ``out``: ``value`` of the next row in ``order`` within each key (NULL for the last)."""
    b = df.withColumn("_bucket", bucket)
    in_bucket = _spec(keys, "_bucket").orderBy(order)
    first = b.groupBy(*keys, "_bucket").agg(F.min_by(value, order).alias("_first_value"))
    carried = first.select(*keys, "_bucket", F.lead("_first_value").over(_spec(keys).orderBy("_bucket")).alias("_carried"))
    last = F.row_number().over(_spec(keys, "_bucket").orderBy(F.col(order).desc())) == 1
    return (
        b.withColumn("_last", last)
        .withColumn("_within", F.lead(value).over(in_bucket))
        .join(carried, [*keys, "_bucket"])
        .withColumn(out, F.when(F.col("_last"), F.col("_carried")).otherwise(F.col("_within")))
        .drop("_last", "_within", "_carried", "_bucket")
    )


def max_before(df: DataFrame, keys: list[str], order: str, bucket: Column, value: Column, out: str) -> DataFrame:
    """Adds ``out``: the greatest ``value`` over all earlier rows in ``order`` within each key."""
    b = df.withColumn("_bucket", bucket).withColumn("_value", value)
    in_bucket = _spec(keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    bucket_max = b.groupBy(*keys, "_bucket").agg(F.max("_value").alias("_bucket_max"))
    earlier = _spec(keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select(*keys, "_bucket", F.max("_bucket_max").over(earlier).alias("_carried"))
    within = F.max("_value").over(in_bucket)
    return (
        b.withColumn("_within", within)
        .join(carried, [*keys, "_bucket"])
        .withColumn(out, F.greatest("_within", "_carried"))
        .drop("_within", "_carried", "_bucket", "_value")
    )
