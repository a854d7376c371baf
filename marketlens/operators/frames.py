"""Parse and route feed frames, which are JSON arrays of messages with abbreviated keys.

Each message is stored as a map from key to JSON value. A struct is unsuitable because the keys ``T``
and ``t`` differ only by case, and a missing key must be distinguishable from an explicit null.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import documents
from marketlens.functions.market import random_tag
from marketlens.operators.columns import (
    concat_matching_names,
    with_column_evaluated_once,
)
from marketlens.operators.running import RunningAggregator, running_sum
from marketlens.schemas import KINDS, QUOTES, MessageKind

TYPE_KEY = "T"
SYMBOL_KEY = "S"
TIME_KEY = "t"
MESSAGE_COUNT_SCHEMA = {"messages": "bigint"}


def explode_frames(frames: DataFrame, first_only: bool = False) -> DataFrame:
    """Explode each well-formed frame into one row per element, with ``pos`` and ``message`` columns.

    ``message`` is null for elements that are not objects. With ``first_only``, only the first
    element of each frame is returned, and only if it is an object.
    """
    if first_only:
        elements = F.array_compact(
            F.array(
                documents.parse_json_value(
                    F.col("value"), documents.JSON_OBJECT_SCHEMA, "[0]"
                )
            )
        )
    else:
        elements = documents.parse_json_value(
            F.col("value"), f"array<{documents.JSON_OBJECT_SCHEMA}>"
        )
    passthrough_cols = [name for name in frames.columns if name != "value"]
    return frames.select(
        *passthrough_cols, F.posexplode(elements).alias("pos", "message")
    )


def assign_sequence_numbers(
    messages: DataFrame, initial_state: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Assign each message a unique ``seq``, ordered by frame and then by ``pos``.

    Also returns the cumulative message count (``MESSAGE_COUNT_SCHEMA``). Pass it as
    ``initial_state`` to continue the numbering for later frames.
    """
    frame_sizes = messages.groupBy("seq").agg(
        (F.max("pos") + 1).cast("bigint").alias("size")
    )
    counter = RunningAggregator([], "seq", {"messages": running_sum(F.col("size"))})
    frame_offsets = counter.attach(frame_sizes, initial_state).select(
        "seq", (F.col("messages") - F.col("size")).alias("first")
    )
    numbered = messages.join(frame_offsets, "seq").withColumn(
        "seq", F.col("first") + F.col("pos")
    )
    return numbered.drop("first"), counter.closing(frame_sizes, initial_state)


def get_message_field(key: str) -> Column:
    """Return the string value of ``key`` in ``message``, or null if the key is missing."""
    return documents.cast_json_value(_message_field(key), "string")


def kind_name() -> Column:
    """Map the message's type tag to ``quote`` or ``bar``, or null for any other type."""
    tag = get_message_field(TYPE_KEY)
    return F.coalesce(*(F.when(tag == kind.tag, kind.name) for kind in KINDS))


def is_usable(kind: MessageKind) -> Column:
    """Check that the message matches ``kind`` and has all required keys. Explicit nulls count as present."""
    key_checks = (_message_field(key).isNotNull() for key in kind.wire_keys)
    return reduce(
        operator.and_, key_checks, get_message_field(TYPE_KEY).eqNullSafe(kind.tag)
    )


def route(messages: DataFrame) -> DataFrame:
    """Filter to quotes and bars, adding ``kind``, ``symbol`` and ``timestamp`` columns."""
    routing_cols = {
        "kind": kind_name(),
        "symbol": get_message_field(SYMBOL_KEY),
        "timestamp": get_message_field(TIME_KEY),
    }
    return messages.withColumns(routing_cols).filter(F.col("kind").isNotNull())


def normalize_messages(messages: DataFrame, kind: MessageKind) -> DataFrame:
    """Convert usable messages of one kind to typed columns with their full field names."""
    field_types = kind.normalized_fields
    typed_cols = {
        name: documents.cast_json_value(_message_field(key), field_types[name])
        for key, name in kind.wire_keys.items()
    }
    return (
        messages.filter(is_usable(kind))
        .withColumns({"message_type": F.lit(kind.tag)} | typed_cols)
        .drop("message")
    )


def build_raw_topic_messages(messages: DataFrame, *kinds: MessageKind) -> DataFrame:
    """Route usable messages of the given kinds and serialize each raw topic payload to ``value``.

    Field values are passed through as received, including nulls and incorrect types; validation is
    left to the consumers. Quotes also get a random tag.
    """
    usable = route(messages.filter(reduce(operator.or_, map(is_usable, kinds))))
    payloads = (
        F.when(F.col("kind") == kind.name, _encode_raw_payload(kind)) for kind in kinds
    )
    return usable.withColumn("value", F.coalesce(*payloads)).drop("message")


def _encode_raw_payload(kind: MessageKind) -> Column:
    fields = [F.lit(kind.tag).alias("message_type")]
    for key, name in kind.wire_keys.items():
        value = _message_field(key)
        if kind.fields.get(name) == "int":
            # VARIANT serializes the decimal 2.0 as 2, which would make a mistyped size look valid.
            is_decimal = F.schema_of_variant(value).startswith("DECIMAL")
            value = F.when(
                is_decimal, value.try_cast("double").cast("variant")
            ).otherwise(value)
        fields.append(value.alias(name))
    if kind is QUOTES:
        fields.append(random_tag().alias("random"))
    return documents.encode_json(fields, keep_nulls=True)


def find_rejected_frames(frames: DataFrame) -> DataFrame:
    """Return frames without a publishable first element, with the ``reason`` and any missing keys."""
    frame = F.col("_frame")
    parsed = with_column_evaluated_once(
        frames, "_frame", documents.parse_json_value(F.col("value"))
    )
    first_element = F.try_variant_get(frame, "$[0]", "variant")
    with_message = with_column_evaluated_once(
        parsed, "message", documents.members(first_element)
    )

    missing_keys = F.coalesce(
        *(
            F.when(
                get_message_field(TYPE_KEY) == kind.tag,
                concat_matching_names(
                    {key: _message_field(key).isNull() for key in kind.wire_keys}
                ),
            )
            for kind in KINDS
        )
    )
    is_array = F.try_variant_get(frame, "$", "array<variant>").isNotNull()
    reason = (
        F.when(frame.isNull(), "malformed")
        .when(
            first_element.isNull(),
            F.when(is_array, "empty_array").otherwise("not_array"),
        )
        .when(F.col("missing_keys").isNull(), "other_type")
        .otherwise("missing_keys")
    )
    return (
        with_column_evaluated_once(with_message, "missing_keys", missing_keys)
        .filter(~F.col("missing_keys").eqNullSafe(""))
        .select("seq", reason.alias("reason"), "missing_keys", "value")
    )


def audit_message_loss(frames: DataFrame) -> DataFrame:
    """Count usable messages lost by publishing only each frame's first element, per kind and symbol."""
    usable = explode_frames(frames).filter(reduce(operator.or_, map(is_usable, KINDS)))
    return (
        route(usable)
        .groupBy("kind", "symbol")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("pos") == 0).alias("published"),
        )
        .withColumn("lost", F.col("messages") - F.col("published"))
        .withColumn("lost_share", F.col("lost") / F.col("messages"))
    )


def _message_field(key: str) -> Column:
    return F.try_element_at("message", F.lit(key))
