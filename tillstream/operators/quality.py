"""Data-quality checks on Gold, the customer history and the raw feeds.

Each check is an issue count.  The four row-level checks on Gold are fused
into one aggregate so Gold is scanned once for them; the duplicate-id check
needs its own grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payload import field_text, is_json_object, parse_fields
from tillstream.operators import ordered
from tillstream.session import materialize
from tillstream.sources.bronze import spread

# Check names, as they appear in the report.
TRANSACTION_ID_NOT_NULL = "transactions_transaction_id_not_null"
CUSTOMER_ID_NOT_NULL = "transactions_customer_id_not_null"
AMOUNT_NON_NEGATIVE = "transactions_sale_amount_non_negative"
QUANTITY_POSITIVE = "transactions_quantity_positive"
UNIQUE_TRANSACTION_ID = "transactions_no_duplicate_transaction_id"
LOYALTY_TIER_VALID = "customer_profiles_loyalty_tier_valid"

# Loyalty tiers a profile may carry (case-sensitive).
VALID_TIERS = ("Gold", "Silver", "Bronze")


def _row_checks(gold: DataFrame) -> dict:
    return {
        TRANSACTION_ID_NOT_NULL: F.count_if(F.col("transaction_id").isNull()),
        CUSTOMER_ID_NOT_NULL: F.count_if(F.col("customer_id").isNull()),
        AMOUNT_NON_NEGATIVE: F.count_if(F.col("sale_amount") < 0),
        QUANTITY_POSITIVE: F.count_if(
            ~F.col("is_return") & (F.col("quantity").isNull() | (F.col("quantity") <= 0))
        ),
    }


def _as_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    return one_row.unpivot([], names, "check_name", "issue_count").select(
        "check_name", F.coalesce(F.col("issue_count"), F.lit(0)).cast("long").alias("issue_count")
    )


def count_check(gold: DataFrame, name: str) -> DataFrame:
    """One of the four row-level Gold checks as a single (check_name, issue_count) row."""
    return _as_rows(gold.agg(_row_checks(gold)[name].alias(name)), [name])


def duplicate_transaction_ids(gold: DataFrame) -> DataFrame:
    """Number of ids (NULL counting as one) that occur in more than one row."""
    dup = gold.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return _as_rows(dup.agg(F.count(F.lit(1)).alias(UNIQUE_TRANSACTION_ID)), [UNIQUE_TRANSACTION_ID])


def invalid_loyalty_tiers(profiles: DataFrame) -> DataFrame:
    """Profiles whose tier is set but not one of the allowed values."""
    tier = F.col("loyalty_tier")
    bad = F.count_if(tier.isNotNull() & ~tier.isin(*VALID_TIERS)).alias(LOYALTY_TIER_VALID)
    return _as_rows(profiles.agg(bad), [LOYALTY_TIER_VALID])


def with_status(counts: DataFrame) -> DataFrame:
    status = F.when(F.col("issue_count") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return counts.select("check_name", status.alias("status"), "issue_count").orderBy(
        F.desc("status"), F.desc("issue_count"), F.asc("check_name")
    )


def dq_report(gold: DataFrame, profiles: DataFrame) -> DataFrame:
    """The six-check report with PASS or FAIL, PASS rows first."""
    checks = _row_checks(gold)
    fused = _as_rows(gold.agg(*[c.alias(n) for n, c in checks.items()]), list(checks))
    counts = fused.unionByName(duplicate_transaction_ids(gold)).unionByName(invalid_loyalty_tiers(profiles))
    return with_status(counts)


def dq_gate(report: DataFrame) -> DataFrame:
    """One row: whether every check passed, and how many failed."""
    return report.agg(
        (F.count_if(F.col("status") != "PASS") == 0).alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed_checks"),
    )


class QualityGateError(RuntimeError):
    """Raised when a data-quality check fails before publishing."""


def enforce_gate(report_rows: list) -> None:
    """Fail the run when any collected report row is not PASS."""
    failed = [(r["check_name"], r["issue_count"]) for r in report_rows if r["status"] != "PASS"]
    if failed:
        raise QualityGateError(f"data-quality checks failed: {failed}")


def scd_integrity(history: DataFrame) -> DataFrame:
    """Four structural checks of a customer history.

    Overlaps are found with a running maximum of earlier range ends per
    customer, so no pair of rows is ever formed.
    """
    per_customer = history.groupBy("customer_id").agg(F.count_if(F.col("is_current")).alias("_cur"))
    not_one_current = per_customer.agg(F.count_if(F.col("_cur") != 1).alias("scd_one_current_per_customer"))

    inverted = history.agg(
        F.count_if(F.col("effective_end").isNotNull() & (F.col("effective_end") <= F.col("effective_start"))).alias(
            "scd_end_after_start"
        ),
        F.count_if(~F.col("is_current").eqNullSafe(F.col("effective_end").isNull())).alias("scd_current_flag"),
    )

    # Empty or inverted ranges contain no instant, so they cannot overlap anything.
    ranged = materialize(history).where(
        F.col("effective_start").isNotNull()
        & (F.col("effective_end").isNull() | (F.col("effective_end") > F.col("effective_start")))
    )
    far = F.lit("9999-12-31 23:59:59").cast("timestamp")
    # Ranges in start order overlap exactly when a start lies before the latest earlier end.
    ordered_ranges = ranged.withColumn(
        "_order", F.struct("effective_start", F.coalesce("effective_end", far), "record_hash", "ingestion_timestamp")
    )
    with_earlier = ordered.max_before(
        ordered_ranges, ["customer_id"], "_order", F.to_date("effective_start"),
        F.coalesce(F.col("effective_end"), far), "_earlier_end",
    )
    overlapping = (
        with_earlier.where(F.col("effective_start") < F.col("_earlier_end"))
        .select("customer_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("scd_no_overlap"))
    )
    counts = (
        _as_rows(not_one_current, ["scd_one_current_per_customer"])
        .unionByName(_as_rows(inverted, ["scd_end_after_start", "scd_current_flag"]))
        .unionByName(_as_rows(overlapping, ["scd_no_overlap"]))
    )
    return with_status(counts)


# Required id field per raw feed; ERP rows have none.
ID_FIELDS = {"POS": "transaction_id", "ECOM": "order_id", "CRM": "customer_id", "ERP": None}


def parse_health(raw: DataFrame, id_field: str | None) -> DataFrame:
    """Per source and UTC ingestion day: rows, non-object payloads and objects missing their id."""
    p = F.col("_payload")
    fields = [id_field] if id_field else []
    no_id = F.lit(False) if id_field is None else field_text(p.getField(id_field)).isNull()
    staged = (
        spread(raw)
        .select("*", parse_fields(F.col("payload"), fields).alias("_payload"))
        .select(
            "source_system",
            "ingestion_timestamp",
            is_json_object(p).alias("_obj"),
            no_id.alias("_no_id"),
        )
    )
    missing = F.lit(None).cast("long") if id_field is None else F.count_if(F.col("_obj") & F.col("_no_id"))
    return staged.groupBy("source_system", F.to_date("ingestion_timestamp").alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("_obj")).alias("not_object"),
        missing.alias("missing_id"),
    )
