"""Strict JSON parsing, validation error labels and binary UUID encoding."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, expr, from_json, lit, when

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Check whether `text` is exactly one JSON object. The result is never null.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array that must end
    with a sentinel object. The sentinel key is generated per call so that it cannot collide with the input.
    The parser also tolerates syntax errors inside declared fields, so the schema declares only the sentinel.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped = concat(lit("["), text, lit(f',{{"{sentinel}":true}}]'))
    elements = from_json(
        wrapped, f"array<struct<{sentinel}: boolean>>", _STRICT_JSON_OPTIONS
    )
    return elements.eqNullSafe(
        expr(f"array(struct(boolean(NULL) AS {sentinel}), struct(true AS {sentinel}))")
    )


def parse_json_object(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse the top-level `fields` (name to type) into a struct, or return null if `text` is not one JSON object.

    Missing fields and type mismatches yield null. For duplicate keys, whose handling JSON leaves undefined,
    the last value of the expected type is used.
    """
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    return when(is_json_object(text), from_json(text, schema))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def pack_uuid(column: str) -> Column:
    """Encode a lowercase UUID as 0x00 plus 16 bytes, and any other string as 0x01 plus its raw bytes."""
    is_uuid = (
        rf"`{column}` RLIKE r'\A[0-9a-f]{{8}}(?:-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}\z'"
    )
    return expr(
        f"IF({is_uuid}, X'00' || unhex(replace(`{column}`, '-')), X'01' || binary(`{column}`))"
    )


def unpack_uuid(column: str) -> Column:
    """Decode the output of `pack_uuid` back to the original string."""
    groups = ", ".join(
        f"hex(substr(`{column}`, {pos}, {n}))"
        for pos, n in ((2, 4), (6, 2), (8, 2), (10, 2), (12, 6))
    )
    as_uuid = f"lower(concat_ws('-', {groups}))"
    as_text = f"string(substr(`{column}`, 2))"
    return expr(f"IF(substr(`{column}`, 1, 1) = X'00', {as_uuid}, {as_text})")
