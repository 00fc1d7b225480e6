"""Session settings the pipeline relies on, and where it keeps job state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Every timestamp in the pipeline is an instant; dates are UTC calendar dates.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitions of date-partitioned tables are replaced one by one.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Payload typing generates large expressions; a generated method above
    # HotSpot's 8000-byte limit is never JIT-compiled, so such a stage runs
    # faster without whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job of the pipeline assumes."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; the pipeline keeps its tables and "
            "stream checkpoints in that shared folder"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a plan reads the same expensive rows in several branches (a
    self-join with per-bucket summaries): without it each branch would parse
    and shuffle the raw rows again.  The checkpoint also cuts the lineage,
    so a lost executor does not force recomputing the rows from raw data.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{state_root(df.sparkSession)}/tillstream/_rdd_checkpoints")
    return df.checkpoint(eager=True)


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the state root for one run of a job."""
    return f"{state_root(spark)}/tillstream/{name}-{uuid.uuid4().hex[:12]}"
