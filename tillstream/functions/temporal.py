"""Strict readers for instants and dates held as text.

Spark's casts are lenient: '2024' casts to a date and '10:00:00' to a time of
today.  The readers below first require a full ISO-8601 shape.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with T or a space, optional seconds and fraction, and Z,
# an offset or no zone (which means UTC in a UTC session).
INSTANT_TEXT = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def instant_literal(value: datetime | str) -> Column:
    """A fixed instant; a datetime without a zone is UTC, wherever the program runs."""
    if isinstance(value, datetime):
        value = (value if value.tzinfo else value.replace(tzinfo=timezone.utc)).isoformat()
    return F.lit(value).cast("timestamp")


def instant(text: Column, lenient: bool = False, what: str = "timestamp") -> Column:
    """Read an ISO-8601 instant.

    NULL text gives NULL.  Unreadable text fails the job, or gives NULL when
    ``lenient`` is set.
    """
    readable = F.when(text.rlike(INSTANT_TEXT), text.try_cast("timestamp"))
    if lenient:
        return readable
    return F.when(text.isNull(), F.lit(None).cast("timestamp")).otherwise(
        F.coalesce(
            readable,
            F.raise_error(F.concat(F.lit(f"unreadable {what}: "), text)).cast("timestamp"),
        )
    )


def strict_date(text: Column) -> Column:
    """A date only when the text is exactly YYYY-MM-DD and a valid day, else NULL."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def month_start(day: Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(day, "month")
