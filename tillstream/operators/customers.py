"""CRM staging and the Type 2 customer history.

A customer's CRM rows are changes (or touches) stamped with the time the
profile was updated.  The history keeps one version per distinct consecutive
state, with half-open ``[effective_start, effective_end)`` ranges; the last
version is open and current.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.hashing import record_hash as digest
from tillstream.functions.payload import field_text, first_digits, is_json_object, keep_typed, parse_fields
from tillstream.functions.temporal import instant, strict_date
from tillstream.operators import ordered
from tillstream.schemas import CRM_STAGING_COLUMNS, HISTORY_COLUMNS
from tillstream.session import materialize
from tillstream.sources.bronze import spread

# The tier field was renamed twice; the first non-null of these names wins.
TIER_FIELDS = ("membership_tier", "loyalty_tier", "loyalty_status")

CRM_FIELDS = ("customer_id", "country", "registration_date", *TIER_FIELDS, "updated_at")
_P = "_payload"


def stage_crm(crm_raw: DataFrame, keep_file_date: bool = False) -> DataFrame:
    """Typed CRM rows.

    A row is kept when its payload is an object with a non-null scalar
    customer_id, even one without digits (its id is then NULL).  An absent
    update time falls back to the ingestion time; an unreadable one fails.
    """
    p = F.col(_P)
    raw_id = field_text(p.getField("customer_id"))
    usable = is_json_object(p) & raw_id.isNotNull()
    # Only rows that are kept may fail on an unreadable update time.
    updated = F.when(usable, instant(field_text(p.getField("updated_at")), what="CRM updated_at"))
    extra = [F.col("file_date").alias("file_date")] if keep_file_date else []
    return keep_typed(
        spread(crm_raw).select("*", parse_fields(F.col("payload"), CRM_FIELDS).alias(_P)),
        usable,
        [
            first_digits(raw_id).alias("customer_id"),
            field_text(p.getField("country")).alias("country"),
            strict_date(field_text(p.getField("registration_date"))).alias("registration_date"),
            F.coalesce(*[field_text(p.getField(f)) for f in TIER_FIELDS]).alias("loyalty_tier"),
            F.coalesce(updated, F.col("ingestion_timestamp")).alias("profile_updated_ts"),
            F.col("ingestion_timestamp").alias("ingestion_timestamp"),
            *extra,
        ],
    )


def with_record_hash(staged: DataFrame) -> DataFrame:
    """Adds the change-detection digest of id, country, registration date and tier."""
    return staged.withColumn(
        "record_hash",
        digest(F.col("customer_id"), F.col("country"), F.col("registration_date"), F.col("loyalty_tier")),
    )


def history_from_changes(changes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Type 2 history from hashed staged rows (NULL ids are excluded).

    Per customer: keep the last-ingested row per update time, drop a row whose
    digest equals the previous row's, and end each version where the next one
    starts.  Columns in ``by`` split the computation further (one history per
    value) and are kept in the output.

    No step needs all rows of one customer in one task.  The first is a
    per-(customer, instant) top-1, limited on the map side.  The other two
    run within (customer, day) buckets, so a customer with a huge share of
    the rows spreads over its days.  A bucket's first row then takes its
    previous digest, and a bucket's last version its end, from per-bucket
    summaries, which hold one row per customer and day.
    """
    keys = ["customer_id", *by]
    rows = changes.where(F.col("customer_id").isNotNull())
    rest = [c for c in ("record_hash", "country", "loyalty_tier", "registration_date") if c in rows.columns]
    per_instant = Window.partitionBy(*keys, "profile_updated_ts").orderBy(
        F.col("ingestion_timestamp").desc(), *[F.col(c).desc_nulls_last() for c in rest]
    )
    deduped = materialize(
        rows.withColumn("_rank", F.row_number().over(per_instant)).where("_rank = 1").drop("_rank")
    )
    day = F.to_date("profile_updated_ts")
    versions = ordered.previous_value(deduped, keys, "profile_updated_ts", day, "record_hash", "_prev_hash").where(
        F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col("record_hash"))
    )
    ended = ordered.next_value(versions, keys, "profile_updated_ts", day, "profile_updated_ts", "effective_end")
    return ended.select(
        "customer_id",
        "country",
        "registration_date",
        "loyalty_tier",
        F.col("profile_updated_ts").alias("effective_start"),
        "effective_end",
        F.col("effective_end").isNull().alias("is_current"),
        "record_hash",
        "ingestion_timestamp",
        *by,
    )


def scd2_history(crm_raw: DataFrame) -> DataFrame:
    """Full customer history from raw CRM rows."""
    return history_from_changes(with_record_hash(stage_crm(crm_raw)))


def current_versions(history: DataFrame) -> DataFrame:
    """The open, current version of every customer."""
    return history.where(F.col("is_current"))


def versions_at(history: DataFrame, at: datetime | str) -> DataFrame:
    """The version of each customer in effect at an instant (half-open ranges)."""
    t = F.lit(at).cast("timestamp")
    return history.where(
        (F.col("effective_start") <= t) & (F.col("effective_end").isNull() | (F.col("effective_end") > t))
    )


def batch_changes(hashed: DataFrame) -> DataFrame:
    """One change per customer from a batch: the greatest (update time, ingestion time)."""
    rows = hashed.where(F.col("customer_id").isNotNull())
    order = [F.col("profile_updated_ts").desc(), F.col("ingestion_timestamp").desc()] + [
        F.col(c).asc_nulls_first() for c in ("record_hash", "country", "loyalty_tier", "registration_date")
    ]
    w = Window.partitionBy("customer_id").orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def close_changed(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Every history row; current rows whose customer changed are ended at the change."""
    change = changes.select(
        "customer_id",
        F.col("record_hash").alias("_new_hash"),
        F.col("profile_updated_ts").alias("_new_start"),
    )
    current = history.where(F.col("is_current"))
    past = history.where(~F.col("is_current") | F.col("is_current").isNull())
    changed = F.col("_new_hash").isNotNull() & (F.col("_new_hash") != F.col("record_hash"))
    closed = current.join(change, "customer_id", "left").select(
        "customer_id",
        "country",
        "registration_date",
        "loyalty_tier",
        "effective_start",
        F.when(changed, F.col("_new_start")).otherwise(F.col("effective_end")).alias("effective_end"),
        F.when(changed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "record_hash",
        "ingestion_timestamp",
    )
    return past.select(*HISTORY_COLUMNS).unionByName(closed)


def open_changed(history: DataFrame, changes: DataFrame) -> DataFrame:
    """New open, current rows for customers that are new or whose digest changed."""
    current = history.where(F.col("is_current")).select("customer_id", "record_hash")
    fresh = changes.join(current, ["customer_id", "record_hash"], "left_anti")
    return fresh.select(
        "customer_id",
        "country",
        "registration_date",
        "loyalty_tier",
        F.col("profile_updated_ts").alias("effective_start"),
        F.lit(None).cast("timestamp").alias("effective_end"),
        F.lit(True).alias("is_current"),
        "record_hash",
        "ingestion_timestamp",
    )


def tier_transitions_by_month(history: DataFrame) -> DataFrame:
    """Counts of customers moving from one tier to another, per UTC month of the move."""
    ranked = materialize(history.select("customer_id", "effective_start", F.col("loyalty_tier").alias("to_tier")))
    day = F.to_date("effective_start")
    with_prev = ordered.previous_value(ranked, ["customer_id"], "effective_start", day, "to_tier", "from_tier")
    # The previous version exists exactly when some earlier start exists.
    with_first = ordered.max_before(with_prev, ["customer_id"], "effective_start", day, F.col("effective_start"), "_earlier")
    moves = with_first.where(F.col("_earlier").isNotNull() & ~F.col("from_tier").eqNullSafe(F.col("to_tier")))
    return moves.groupBy(
        F.trunc(F.to_date("effective_start"), "month").alias("month"), "from_tier", "to_tier"
    ).agg(F.count(F.lit(1)).alias("transitions"))


def staged_columns(df: DataFrame) -> DataFrame:
    return df.select(*CRM_STAGING_COLUMNS)
