"""Column expressions shared by the pipeline: payload fields, safe casts, hashes and amounts."""

from tillstream.functions.payload import (
    field_text,
    first_digits,
    is_json_object,
    parse_fields,
    strict_integer,
    text_to_decimal,
    to_decimal,
)
from tillstream.functions.temporal import instant, strict_date
from tillstream.functions.hashing import record_hash

__all__ = [
    "field_text",
    "first_digits",
    "instant",
    "is_json_object",
    "parse_fields",
    "record_hash",
    "strict_date",
    "strict_integer",
    "text_to_decimal",
    "to_decimal",
]
