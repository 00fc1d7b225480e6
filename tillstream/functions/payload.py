"""Reading top-level scalar fields out of JSON text payloads.

A payload is parsed once with ``from_json`` into a struct whose fields are
variants, one per field the caller needs.  Variants keep numbers as written
decimals, so a 17-digit amount stays exact where a double would round it.  A
field counts only when it is a top-level scalar: an object, an array, JSON
null or a missing key all read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,9)"
# Payloads are parsed between these, followed by an empty object.
ARRAY_START, ARRAY_END = "[", ",{}]"
# Stands in for the fields when only the shape of a payload matters.
NO_FIELD = "_"
# Single quotes and NaN are no JSON.
PARSER_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGRAL_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# An optionally signed run of ASCII digits and nothing else.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# A plain decimal number, optionally with an exponent.
NUMBER_TEXT = r"\A[ ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ ]*\z"


def parse_fields(payload: Column, fields: list[str] | tuple[str, ...]) -> Column:
    """Struct of the named top-level fields as variants; NULL unless the payload is one well-formed JSON object.

    The parser stops after the first value of a text.  So the payload is read
    as the first of exactly two elements of an array; anything after its own
    end adds elements, hides the second one or makes the whole unreadable.
    """
    elements = F.from_json(F.concat(F.lit(ARRAY_START), payload, F.lit(ARRAY_END)), elements_schema(fields), PARSER_OPTIONS)
    # Inside a lambda the elements have a name, so each payload is parsed once.
    return F.get(F.transform(F.array(elements), lambda found: F.when(F.size(found) == 2, F.get(found, F.lit(0)))), F.lit(0))


def elements_schema(fields: list[str] | tuple[str, ...]) -> str:
    """The type of an array of objects whose named fields are variants."""
    return "array<struct<" + ", ".join(f"`{f}`: variant" for f in dict.fromkeys(fields or [NO_FIELD])) + ">>"


def is_json_object(parsed: Column) -> Column:
    """True when `parse_fields` found a well-formed JSON object (never NULL)."""
    return parsed.isNotNull()


def with_scalars(df: DataFrame, parsed: str, fields: list[str], texts: list[str]) -> DataFrame:
    """Add the kind of each named field of a parsed payload, and the text of those in ``texts``.

    They are computed in projections of their own.  Typed columns mention them
    many times, mostly in conditions, where Spark would compute each mention anew.
    """
    value = lambda name: F.col(parsed).getField(name)
    kinds = df.select("*", *[F.schema_of_variant(value(f)).alias(kind_column(f)) for f in dict.fromkeys(fields)])
    return kinds.select("*", *[field_text(value(f), F.col(kind_column(f))).alias(text_column(f)) for f in dict.fromkeys(texts)])


def kind_column(field: str) -> str:
    return f"_kind_{field}"


def text_column(field: str) -> str:
    return f"_text_{field}"


def is_scalar(value: Column, kind: Column | None = None) -> Column:
    """True when a variant field holds a string, number or boolean."""
    kind = F.schema_of_variant(value) if kind is None else kind
    return F.coalesce(
        ~(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID")),
        F.lit(False),
    )


def field_text(value: Column, kind: Column | None = None) -> Column:
    """Text of a scalar variant field: a string as is, a number or boolean as written."""
    return F.when(is_scalar(value, kind), F.try_variant_get(value, "$", "string"))


def keep_typed(df: DataFrame, usable: Column, columns: list[Column]) -> DataFrame:
    """Rows where ``usable`` holds, typed into ``columns``, with the payload parsed once.

    The typed columns are computed in one projection, where common
    subexpressions (field kinds, texts) are shared across columns.  Rows are
    then kept by a generator rather than a filter: a filter on a parsed field
    is pushed below the projection by the optimizer, which would parse every
    payload twice (and before any repartition that spreads the parsing).
    Columns that can fail on bad input should be guarded with ``usable``.
    """
    typed = df.select(*columns, usable.alias("_usable"))
    names = [c for c in typed.columns if c != "_usable"]
    row = F.struct(*[F.col(f"`{n}`") for n in names])
    return typed.select(F.inline(F.when(F.col("_usable"), F.array(row))))


def first_digits(text: Column) -> Column:
    """The first run of ASCII digits as a long; NULL when there is none or it overflows."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("long")


def strict_integer(text: Column) -> Column:
    """A long only when the text is an optionally signed digit run (SKU9 and 1.5 are NULL)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def text_to_decimal(text: Column) -> Column:
    """Exact decimal(38,9) of a text; NULL when it is not a plain number."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast(AMOUNT_TYPE))


def to_decimal(value: Column, kind: Column | None = None) -> Column:
    """Exact decimal(38,9) of a numeric field or numeric text; NULL otherwise.

    Numbers are cast straight from the variant's decimal, text through
    Spark's string-to-decimal cast; booleans, objects and arrays give NULL.
    """
    kind = F.schema_of_variant(value) if kind is None else kind
    numeric = kind.startswith("DECIMAL") | kind.isin(*_INTEGRAL_KINDS, "DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(value, "$", AMOUNT_TYPE)).when(
        kind == "STRING", text_to_decimal(F.try_variant_get(value, "$", "string"))
    )


def integer_field(text: Column, kind: Column) -> Column:
    """A long from a JSON integer as written, or from text that is a signed digit run.

    A number written with a fraction or exponent is not an integer, even when
    its value is whole.
    """
    return F.when(kind.isin(*_INTEGRAL_KINDS), text.try_cast("long")).when(kind == "STRING", strict_integer(text))
