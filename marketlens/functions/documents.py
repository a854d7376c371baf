"""Strict JSON parsing and serialization.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an array and followed by a sentinel, which only appears at the expected index if the
input was exactly one value. The sentinel is random so that input data cannot spoof it.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.schemas import Fields, ddl

OBJECT = "object"
NOT_OBJECT = "not_object"
MALFORMED = "malformed"

# Schema for a JSON object that preserves value types and distinguishes missing keys from nulls.
JSON_OBJECT_SCHEMA = "map<string,variant>"

_CORRUPT_RECORD_COLUMN = "_unparsed"
_SENTINEL = f"m{uuid.uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes to a string; null if they are not valid UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(value.cast("string"))


def parse_json_value(
    text: Column, data_type: str = "variant", path: str = ""
) -> Column:
    """Parse ``text``, or its element at ``path``, as ``data_type``; null unless ``text`` is exactly one JSON value."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))
    return _evaluate_once(
        wrapped,
        lambda items: F.when(
            F.try_variant_get(items, "$[1]", "string") == _SENTINEL,
            F.try_variant_get(items, f"$[0]{path}", data_type),
        ),
    )


def members(value: Column) -> Column:
    """Cast a JSON object to ``JSON_OBJECT_SCHEMA``; null for any other value."""
    return F.try_variant_get(value, "$", JSON_OBJECT_SCHEMA)


def value_status(value: Column) -> Column:
    """Classify the result of ``parse_json_value`` as malformed, not_object or object."""
    return (
        F.when(value.isNull(), MALFORMED)
        .when(members(value).isNull(), NOT_OBJECT)
        .otherwise(OBJECT)
    )


def cast_json_value(value: Column, data_type: str) -> Column:
    """Cast a JSON value to a string, double or integer type; null on a type mismatch."""
    converted = F.try_variant_get(value, "$", data_type)
    if data_type == "string":
        return converted
    json_type = F.schema_of_variant(value)
    is_compatible = (
        ~json_type.isin("STRING", "BOOLEAN")
        if data_type == "double"
        else json_type == "BIGINT"
    )
    return F.when(is_compatible, converted)


def parse_payload(text: Column, fields: Fields) -> Column:
    """Parse text expected to be a single JSON object with ``fields`` into ``struct<status, body>``.

    ``body`` is null unless the status is ``object``; a type mismatch nulls only the affected field.
    Valid input is parsed once. Only input that fails typed parsing is parsed again, to distinguish
    type mismatches from syntax errors.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{ddl(fields)}, {_SENTINEL} boolean>>, {_CORRUPT_RECORD_COLUMN} string"

    def with_status(parsed: Column) -> Column:
        body = F.get(parsed[_SENTINEL], 0).dropFields(_SENTINEL)
        trailer = F.get(parsed[_SENTINEL], 1)
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & trailer[_SENTINEL]
            & body.isNotNull()
        )
        status = F.when(is_valid, OBJECT).otherwise(
            _evaluate_once(parse_json_value(text), value_status)
        )
        return _evaluate_once(
            status,
            lambda s: F.struct(
                s.alias("status"), F.when(s == OBJECT, body).alias("body")
            ),
        )

    return _evaluate_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), with_status
    )


def parse_leading_object(text: Column, fields: Fields) -> Column:
    """Parse the JSON object at the start of ``text``, ignoring trailing content; null if it is malformed."""
    parsed = F.from_json(
        text, ddl(fields | {_CORRUPT_RECORD_COLUMN: "string"}), _STRICT_JSON_OPTIONS
    )
    return _evaluate_once(
        parsed,
        lambda record: F.when(
            record[_CORRUPT_RECORD_COLUMN].isNull()
            | F.try_parse_json(text).isNotNull(),
            record.dropFields(_CORRUPT_RECORD_COLUMN),
        ),
    )


def encode_json(columns: Iterable[Column | str], keep_nulls: bool = False) -> Column:
    """Serialize the columns as a UTF-8 JSON object. Null fields are omitted unless ``keep_nulls`` is set."""
    options = {"ignoreNullFields": str(not keep_nulls).lower()}
    return F.to_json(F.struct(*columns), options).cast("binary")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)
