"""CRM schema drift: which field names each export date uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payload import is_json_object, parse_fields
from tillstream.operators.customers import TIER_FIELDS

# Field names the CRM staging understands; anything else is reported as drift.
KNOWN_CRM_FIELDS = (
    "customer_id",
    "country",
    "registration_date",
    "membership_tier",
    "loyalty_tier",
    "loyalty_status",
    "updated_at",
)


def crm_field_drift(crm_raw: DataFrame) -> DataFrame:
    """Per export date: rows, rows with each tier field name, without any, and with unknown fields."""
    p = F.col("_payload")
    objects = (
        crm_raw.select("file_date", "payload", parse_fields(F.col("payload"), []).alias("_payload"))
        .where(is_json_object(p))
        .select("file_date", F.json_object_keys("payload").alias("_keys"))
    )
    known = F.array(*[F.lit(k) for k in KNOWN_CRM_FIELDS])
    has = {f: F.array_contains("_keys", f) for f in TIER_FIELDS}
    other = F.exists("_keys", lambda k: ~F.array_contains(known, k))
    return objects.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has["membership_tier"]).alias("with_membership_tier"),
        F.count_if(has["loyalty_tier"]).alias("with_loyalty_tier"),
        F.count_if(has["loyalty_status"]).alias("with_loyalty_status"),
        F.count_if(~(has["membership_tier"] | has["loyalty_tier"] | has["loyalty_status"])).alias("without_tier"),
        F.count_if(other).alias("with_other_fields"),
    )
