"""Decode, classify and profile topic payloads. Everything except profiling also supports streaming."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import documents
from marketlens.operators.columns import with_column_evaluated_once
from marketlens.schemas import BAR, QUOTE, Fields


def decode(records: DataFrame, fields: Fields) -> DataFrame:
    """Add ``fields`` decoded from the JSON in ``value``, along with a ``payload_status`` column.

    No records are dropped: payloads that are not JSON objects produce null in every field.
    """
    payload = documents.parse_payload(documents.decode_utf8("value"), fields)
    return with_column_evaluated_once(records, "_payload", payload).select(
        *records.columns,
        F.col("_payload.status").alias("payload_status"),
        "_payload.body.*",
    )


def decode_quotes(records: DataFrame) -> DataFrame:
    """Decode topic records into ``seq``, the quote fields and ``received_at``."""
    return decode(records, QUOTE).select("seq", *QUOTE, "received_at")


def decode_bars(records: DataFrame) -> DataFrame:
    """Decode topic records into ``seq``, the bar fields and ``received_at``."""
    return decode(records, BAR).select("seq", *BAR, "received_at")


def encode(rows: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Serialize ``fields`` to a JSON ``value``, omitting nulls. Keeps ``seq`` and ``received_at`` as columns."""
    return rows.select(
        "seq", documents.encode_json(fields).alias("value"), "received_at"
    )


def classify_payloads(records: DataFrame) -> DataFrame:
    """Add each payload's ``status``, top-level key count and size in bytes."""
    text = documents.decode_utf8("value")
    key_count = F.array_size(
        F.map_keys(documents.parse_json_value(text, documents.JSON_OBJECT_SCHEMA))
    )
    # Only the few non-object payloads are parsed again, to determine the failure reason.
    failure_status = documents.value_status(documents.parse_json_value(text))
    status = F.when(F.col("key_count").isNotNull(), documents.OBJECT).otherwise(
        failure_status
    )
    return with_column_evaluated_once(records, "key_count", key_count).withColumns(
        {"status": status, "payload_bytes": F.octet_length("value")}
    )


def profile_fields(records: DataFrame, fields: Fields) -> DataFrame:
    """Count missing, null, mistyped and well-typed values per declared field across JSON object payloads."""
    parsed = documents.parse_json_value(
        documents.decode_utf8("value"), documents.JSON_OBJECT_SCHEMA
    )
    objects = with_column_evaluated_once(records, "_members", parsed).filter(
        F.col("_members").isNotNull()
    )

    def profile_field(name: str, data_type: str) -> Column:
        value = F.try_element_at("_members", F.lit(name))
        present_count = F.count(value)
        null_count = F.count_if(F.is_variant_null(value))
        well_typed_count = F.count(documents.cast_json_value(value, data_type))
        return F.struct(
            F.lit(name).alias("field"),
            (F.count("*") - present_count).alias("absent"),
            null_count.alias("null_values"),
            (present_count - null_count - well_typed_count).alias("mistyped"),
            well_typed_count.alias("well_typed"),
        )

    field_profiles = F.array(
        *(profile_field(name, data_type) for name, data_type in fields.items())
    )
    return objects.agg(field_profiles.alias("_tallies")).select(F.inline("_tallies"))
