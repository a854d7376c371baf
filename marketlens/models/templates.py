"""Log template mining.

Numbers, identifiers and JSON documents are masked by regex, and records are counted per masked
message, so later steps process only distinct messages. The remaining variable tokens are inferred
among messages with the same logger, level and token count:

1. tokens that are rare at a position are masked, if that makes enough messages identical
   (as in SLCT; Vaarandi, 2003);
2. a position is masked if enough messages match at every other position.

A message unlike any other keeps its tokens, so it surfaces as its own template. The exception is
extracted from a record's continuation lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import log_text
from marketlens.functions.clock import to_utc_date
from marketlens.operators.joins import join_lookup
from marketlens.operators.log_records import with_headers
from marketlens.session import materialize

WILDCARD = "<*>"
# In order: a JSON document, whole or continued on the next line; a UUID; a hex dump; a decimal
# number, date or address; a hex number; any other digits; and a list of masked values, so that its
# length does not matter.
MASKS = {
    r'\{\s*(?:".*)?$': "<json>",
    r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b": WILDCARD,
    r"\b\p{XDigit}{2}(?: \p{XDigit}{2}\b){3,}+": WILDCARD,
    r"\b\d+[.:-][\d.:-]*\d": WILDCARD,
    r"\b(?:0x|(?=\p{XDigit}*\d))\p{XDigit}+\b": WILDCARD,
    r"\d+": WILDCARD,
    r"<\*>[<*>, ]*<\*>": WILDCARD,
}
_SOURCE_COLUMNS = ["level", "logger", "exception"]


def mine_templates(
    records: DataFrame, min_variants: int = 4, rare_share: float = 0.001
) -> DataFrame:
    """Return one row per template, counting each record under exactly one.

    ``is_rare`` flags templates with less than ``rare_share`` of the records. ``is_new`` flags those
    first seen on the last UTC day of a multi-day log.
    """
    message = F.coalesce("message", F.substring_index("record", "\n", 1))
    messages = _merged(
        with_headers(records).select(
            "level",
            "logger",
            F.get(log_text.extract_exception_chain(), 0).alias("exception"),
            F.split(F.trim(mask_message(message)), r"\s+").alias("words"),
            F.lit(1).alias("records"),
            F.col("log_time").alias("first_time"),
            F.col("log_time").alias("last_time"),
            message.alias("example"),
        )
    )
    templates = _mask_single_positions(
        _mask_rare_tokens(messages, min_variants), min_variants
    )

    total_records, first_day, last_day = templates.agg(
        F.sum("records"),
        to_utc_date(F.min("first_time")),
        to_utc_date(F.max("last_time")),
    ).first()
    share = F.col("records") / F.lit(total_records)
    is_new = to_utc_date("first_time").eqNullSafe(F.lit(last_day)) & F.lit(
        first_day != last_day
    )
    return templates.select(
        F.substring("id", 1, 16).alias("template_id"),
        *_SOURCE_COLUMNS,
        F.array_join("words", " ").alias("template"),
        "records",
        share.alias("share"),
        "first_time",
        "last_time",
        (share < rare_share).alias("is_rare"),
        is_new.alias("is_new"),
        "example",
    )


def mask_message(message: Column) -> Column:
    """Apply each regex replacement in ``MASKS`` to the message, in order."""
    for pattern, replacement in MASKS.items():
        message = F.regexp_replace(message, pattern, replacement)
    return message


def _mask_rare_tokens(messages: DataFrame, min_variants: int) -> DataFrame:
    tokens = _explode_tokens(messages).withColumn(
        "place", F.xxhash64("family", "position", "word")
    )
    rare_tokens = join_lookup(
        tokens,
        _find_frequent_keys(tokens, "place", min_variants),
        ["place"],
        "left_anti",
        ["id"],
    )
    candidates = materialize(
        _with_candidate_template(messages, rare_tokens).withColumn(
            "outcome", _template_id("proposed")
        )
    )
    frequent_templates = _find_frequent_keys(
        candidates, "outcome", min_variants
    ).withColumn("accepted", F.lit(True))
    flagged_candidates = join_lookup(
        candidates, frequent_templates, ["outcome"], "left", ["id"]
    )
    template_tokens = F.when(F.col("accepted"), F.col("proposed")).otherwise(
        F.col("words")
    )
    return _merged(flagged_candidates.withColumn("words", template_tokens))


def _mask_single_positions(messages: DataFrame, min_variants: int) -> DataFrame:
    # XORing one token's hash out of the combined hash gives the hash of the rest in constant time.
    context_hash = F.col("all_words").bitwiseXOR(F.xxhash64("position", "word"))
    tokens = _explode_tokens(messages).withColumn(
        "gap", F.xxhash64("family", "position", context_hash)
    )
    variable_tokens = join_lookup(
        tokens,
        _find_frequent_keys(tokens, "gap", min_variants),
        ["gap"],
        "left_semi",
        ["id"],
    )
    return _merged(
        _with_candidate_template(messages, variable_tokens).withColumn(
            "words", F.col("proposed")
        )
    )


def _explode_tokens(messages: DataFrame) -> DataFrame:
    hashes = F.transform("words", lambda token, position: F.xxhash64(position, token))
    return messages.select(
        "id",
        "words",
        F.xxhash64(F.struct(*_SOURCE_COLUMNS).cast("string"), F.size("words")).alias(
            "family"
        ),
        F.aggregate(
            hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        ).alias("all_words"),
    ).select(
        "id", "family", "all_words", F.posexplode("words").alias("position", "word")
    )


def _find_frequent_keys(df: DataFrame, key: str, min_count: int) -> DataFrame:
    return df.groupBy(key).count().filter(F.col("count") >= min_count).select(key)


def _with_candidate_template(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``proposed``: the tokens with ``positions`` masked, unless that would mask more than half."""
    positions_by_message = positions.groupBy("id").agg(
        F.collect_list("position").alias("variable")
    )
    masked_tokens = F.transform(
        "words",
        lambda token, position: F.when(
            F.array_contains("variable", position), WILDCARD
        ).otherwise(token),
    )
    within_mask_limit = 2 * F.array_size("variable") <= F.size("words")
    return messages.join(positions_by_message, "id", "left").withColumn(
        "proposed", F.when(within_mask_limit, masked_tokens).otherwise(F.col("words"))
    )


def _merged(messages: DataFrame) -> DataFrame:
    return materialize(
        messages.groupBy(*_SOURCE_COLUMNS, "words")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.min("example").alias("example"),
        )
        .withColumn("id", _template_id("words"))
    )


def _template_id(tokens_col: str) -> Column:
    return F.md5(
        F.to_json(F.struct(*_SOURCE_COLUMNS, F.col(tokens_col).alias("words")))
    )
