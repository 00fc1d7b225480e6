"""Typing raw sales payloads into Silver transaction rows.

Each payload is parsed once into a struct of the fields the channel needs;
every column is then read from that struct in the same projection.  Rows
whose payload is not an object, or whose id is not a top-level scalar, are
dropped here and can be listed with ``rejected_sales``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payload import (
    first_digits,
    integer_field,
    is_json_object,
    keep_typed,
    kind_column,
    parse_fields,
    text_column,
    to_decimal,
    with_scalars,
)
from tillstream.functions.temporal import instant
from tillstream.schemas import SILVER_TRANSACTION_COLUMNS
from tillstream.sources.bronze import spread

_P = "_payload"


@dataclass(frozen=True)
class SalesFeed:
    """How one sales channel spells its payload fields."""

    source_system: str
    id_field: str
    amount_field: str
    store_field: str | None  # None: every sale of the channel is online (store 0)
    return_field: str
    return_value: str  # lower-cased text of return_field that marks a return

    @property
    def fields(self) -> list[str]:
        names = [self.id_field, "timestamp", "product_id", "customer_id", "quantity", self.amount_field]
        names += [self.return_field] + ([self.store_field] if self.store_field else [])
        return names


POS = SalesFeed("POS", "transaction_id", "amount", "store_id", "event_type", "return")
ECOM = SalesFeed("ECOM", "order_id", "total_amount", None, "is_return", "true")


def _text(name: str) -> Column:
    return F.col(text_column(name))


def _kind(name: str) -> Column:
    return F.col(kind_column(name))


def _parsed(raw: DataFrame, feed: SalesFeed, fields: list[str]) -> DataFrame:
    parsed = spread(raw).select("*", parse_fields(F.col("payload"), fields).alias(_P))
    return with_scalars(parsed, _P, fields, [f for f in fields if f != feed.amount_field])


def _usable(feed: SalesFeed) -> Column:
    return is_json_object(F.col(_P)) & _text(feed.id_field).isNotNull()


def normalize_sales(raw: DataFrame, feed: SalesFeed, lenient: bool = False) -> DataFrame:
    """Silver rows for one channel; unreadable sale times fail the job unless ``lenient``."""
    usable = _usable(feed)
    # Only rows that are kept may fail on an unreadable sale time.
    sale_ts = F.when(usable, instant(_text("timestamp"), lenient=lenient, what="sale timestamp"))
    if feed.store_field:
        store = first_digits(_text(feed.store_field))
    else:
        store = F.lit(0).cast("long")
    is_return = F.coalesce(F.lower(_text(feed.return_field)) == feed.return_value, F.lit(False))
    typed = keep_typed(
        _parsed(raw, feed, feed.fields),
        usable,
        [
            _text(feed.id_field).alias("transaction_id"),
            sale_ts.alias("sale_ts"),
            integer_field(_text("product_id"), _kind("product_id")).alias("product_id"),
            store.alias("store_id"),
            first_digits(_text("customer_id")).alias("customer_id"),
            F.coalesce(integer_field(_text("quantity"), _kind("quantity")), F.lit(1).cast("long")).alias("quantity"),
            to_decimal(F.col(_P).getField(feed.amount_field), _kind(feed.amount_field)).alias("sale_amount"),
            is_return.alias("is_return"),
            F.lit(feed.source_system).alias("source_system"),
            F.col("ingestion_timestamp").alias("ingestion_timestamp"),
        ],
    )
    return typed.withColumn("sale_date", F.to_date("sale_ts")).select(*SILVER_TRANSACTION_COLUMNS)


def normalize_pos(pos_raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Silver rows from raw POS events."""
    return normalize_sales(pos_raw, POS, lenient)


def normalize_ecom(ecom_raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Silver rows from raw online orders; the store is always 0 (online)."""
    return normalize_sales(ecom_raw, ECOM, lenient)


def unify_transactions(*channels: DataFrame) -> DataFrame:
    """Multiset union of normalised channels in Silver column order; nothing is deduplicated."""
    out = channels[0].select(*SILVER_TRANSACTION_COLUMNS)
    for other in channels[1:]:
        out = out.unionByName(other.select(*SILVER_TRANSACTION_COLUMNS))
    return out


def silver_transactions(pos_raw: DataFrame, ecom_raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Both channels normalised and stacked, every version and repeat kept."""
    return unify_transactions(normalize_pos(pos_raw, lenient), normalize_ecom(ecom_raw, lenient))


def rejected_sales(raw: DataFrame, feed: SalesFeed) -> DataFrame:
    """Raw rows normalisation drops, with the reason: 'not_object' or 'missing_id'."""
    obj = is_json_object(F.col(_P))
    return keep_typed(
        _parsed(raw, feed, [feed.id_field]),
        ~_usable(feed),
        [
            F.col("source_system").alias("source_system"),
            F.col("payload").alias("payload"),
            F.col("ingestion_timestamp").alias("ingestion_timestamp"),
            F.when(obj, F.lit("missing_id")).otherwise(F.lit("not_object")).alias("reason"),
        ],
    )


def rejected_payloads(pos_raw: DataFrame, ecom_raw: DataFrame) -> DataFrame:
    """Quarantine of both sales feeds."""
    return rejected_sales(pos_raw, POS).unionByName(rejected_sales(ecom_raw, ECOM))
