"""Column expressions over JSON payloads, parsed once into Spark's VARIANT.

VARIANT keeps the JSON value types, so the rules below can tell a JSON
string from a number, an object from an array, and a missing key from an
explicit ``null`` without a second parse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names of JSON integers; a record ID is a string or an integer.
# Short decimals are numbers written with a fraction, such as 5.0.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL(38,0)"]
# An integer that hardly any payload contains; it marks where one ends.
_END = "7305481926205713"
# Each number outside strings, after all that stands before it.
_NUMBERS = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse(payload: Column) -> Column:
    """Payload text to VARIANT; NULL when it is NULL or not one valid JSON value.

    The parser stops after the first value. So the text is parsed as an array's first
    element, before a number that it does not contain: if that number comes second, the
    text is exactly one value.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f",{_END}]")))
    return F.when(payload.contains(_END), _parse_twice(payload)).otherwise(
        _once(pair, lambda pair: F.when(F.try_variant_get(pair, "$[1]", "string") == _END, F.try_variant_get(pair, "$[0]", "variant"))))


def _parse_twice(payload: Column) -> Column:
    """:func:`parse` for any text.

    Text that is valid both as the only element of an array and as the value of an
    object's only member is exactly one value: what could follow it in one place is an
    error in the other.
    """
    element = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    return F.when(element.isNotNull(), F.try_variant_get(member, "$.v", "variant"))


def with_computed(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``value`` as column ``name``, computed once per row.

    Filters on a plain column, or on fields of it, would be moved below it, each with
    a copy of the expression. They stay above a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it.

    Spark computes what stands in several branches of a condition anew in each.
    """
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def node(v: Column, path: str) -> Column:
    """Sub-value at a JSON path, NULL when any step is missing."""
    return F.try_variant_get(v, path, "variant")


def type_of(v: Column) -> Column:
    """Variant type name, such as STRING or BIGINT; used on scalars only."""
    return F.schema_of_variant(v)


def is_object(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object (false for null or
    missing). Only objects convert to an empty struct, and the conversion
    reads no fields, which is far cheaper than naming the value's type."""
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def is_array(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON array (false for null or missing)."""
    return F.try_variant_get(v, path, "array<variant>").isNotNull()


def _number_as_written(source: Column, path: str) -> Column:
    """The digits of a number at a path of ``source``; numbers become strings before they are parsed."""
    return F.try_variant_get(F.try_parse_json(F.regexp_replace(source, _NUMBERS, '$1"$2"')), path, "string")


def text(v: Column, path: str, source: Column | None = None) -> Column:
    """Text at a path: a JSON string as is, any other value as its JSON text.

    Missing keys and JSON null give NULL. ``source`` is the JSON that ``v`` came
    from; with it, objects keep the order of their keys and numbers are as written.
    """
    value = F.try_variant_get(v, path, "string")
    if source is None:
        return value

    def odd(value: Column) -> Column:
        return (F.when(value.rlike(r"^[\[{]") & (is_object(v, path) | is_array(v, path)), F.get_json_object(source, path))
                .when(value.rlike("^-?[0-9]") & type_of(node(v, path)).rlike("^(DOUBLE|FLOAT|DECIMAL)"), _number_as_written(source, path))
                .otherwise(value))

    # Almost all values are strings that look like neither, and need no second look.
    return _once(value, lambda value: F.when(value.rlike(r"^(?:[\[{]|-?[0-9][0-9.E-]*\z)"), odd(value)).otherwise(value))


def record_id(v: Column, path: str, source: Column | None = None) -> Column:
    """A record ID: a non-empty JSON string, or a JSON integer as its digits.

    Integers beyond 38 digits are read from ``source``, the JSON that ``v`` came from.
    """
    def scalar(n: Column) -> Column:
        t = type_of(n)
        value = F.when(t == "STRING", F.try_variant_get(n, "$", "string")).when(
            t.isin(_INTEGER_TYPES) | t.rlike(r"^DECIMAL\((?:19|[23]\d),0\)$"),
            F.try_variant_get(n, "$", "string"))
        if source is not None:
            digits = _number_as_written(source, path)
            value = value.when(t.isin("DOUBLE", "FLOAT") & digits.rlike(r"^-?[0-9]+\z"), digits)
        return value

    return _once(_once(node(v, path), scalar), lambda value: F.when(value != "", value))
