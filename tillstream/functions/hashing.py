"""Change-detection digest for customer profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The digest covers these profile attributes, joined with '|' in this order.
HASHED_COLUMNS = ("customer_id", "country", "registration_date", "loyalty_tier")


def record_hash(
    customer_id: Column, country: Column, registration_date: Column, loyalty_tier: Column
) -> Column:
    """Lower-case hex SHA-256 of 'id|country|YYYY-MM-DD|tier', a NULL part being ''.

    The separator is not escaped, so NULL and '' hash alike; this keeps digests
    equal to those already stored by earlier loads.
    """
    parts = [
        customer_id.cast("string"),
        country,
        F.date_format(registration_date, "yyyy-MM-dd"),
        loyalty_tier,
    ]
    return F.sha2(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]), 256)
