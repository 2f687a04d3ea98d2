"""Strict JSON parsing.

By default, ``from_json`` returns partial results for truncated input and ignores trailing content
after the first value. Either could cause a malformed response to be treated as a created order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from reconflow.functions.columns import ColumnOrName, bind_once

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse exactly one JSON value of ``data_type``, returning null for any other input."""
    # Wrapping the value in an array turns trailing content into a syntax error or a third element.
    wrapped = concat(lit('{"items":['), text, lit(",null]}"))
    parsed = from_json(
        wrapped, f"items array<{data_type}>, unreadable string", STRICT_OPTIONS
    )
    return bind_once(
        parsed, lambda x: when(x.unreadable.isNull() & (size(x.items) == 2), x.items[0])
    )


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse a JSON object into a struct. A ``string`` field accepts any value as raw JSON."""
    return parse_strict(text, f"struct<{fields}>")


def object_array(text: ColumnOrName, fields: str) -> Column:
    """Parse a JSON array of objects. Only elements that do not match the schema become null."""
    per_element = transform(
        parse_strict(text, "array<string>"), lambda item: parse_object(item, fields)
    )
    return coalesce(parse_strict(text, f"array<struct<{fields}>>"), per_element)


def parse_object_map(text: ColumnOrName, fields: str) -> Column:
    """Parse a JSON object into a map of structs, preserving key order. Invalid values are null."""
    per_value = transform_values(
        parse_strict(text, "map<string,string>"),
        lambda _, item: parse_object(item, fields),
    )
    return coalesce(parse_strict(text, f"map<string,struct<{fields}>>"), per_value)


def record(**fields: object) -> Column:
    """Build a struct from columns and literals, using the keywords as field names."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def serialize(value: ColumnOrName) -> Column:
    """Convert a value to a JSON string, preserving null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
