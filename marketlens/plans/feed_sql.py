"""DuckDB statements for the queries over frames, payloads and watchlists."""

from marketlens.plans.shared_sql import (
    BAR_FIELDS,
    MESSAGES,
    QUOTE_FIELDS,
    TOPIC_BARS,
    TOPIC_QUOTES,
    payloads_subquery,
    text_at,
)

_LABELS = f"{text_at('element', 'S')} AS symbol, {text_at('element', 't')} AS timestamp"

_REQUESTS = """requests AS (
    SELECT list_id, 'quote' AS kind, unnest(quote_symbols) AS symbol FROM watchlists
    UNION ALL SELECT list_id, 'bar', unnest(bar_symbols) FROM watchlists)"""

_PAYLOADS = f"""payloads AS (
    SELECT 'quote' AS kind, * FROM {payloads_subquery("quote_topic")}
    UNION ALL SELECT 'bar', * FROM {payloads_subquery("bar_topic")})"""

FRAME_MESSAGES_ALL = f"""
WITH {MESSAGES}
SELECT seq, pos, is_object, tag AS message_type, {_LABELS} FROM messages"""

ROUTE_MESSAGES = f"""
WITH {MESSAGES}
SELECT seq, kind, {_LABELS} FROM messages WHERE pos = 0 AND kind IS NOT NULL"""

NORMALIZE_BARS = f"""
WITH {MESSAGES}
SELECT * EXCLUDE (pos, received_at) FROM feed_bars WHERE pos = 0"""

FEED_QUOTES_ALL = f"WITH {MESSAGES} SELECT * EXCLUDE (received_at) FROM feed_quotes"

FEED_BARS_ALL = f"WITH {MESSAGES} SELECT * EXCLUDE (received_at) FROM feed_bars"

FRAME_REJECTS = f"""
WITH {MESSAGES}
SELECT frames.seq,
    CASE WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
        WHEN pos IS NULL THEN 'empty_array'
        WHEN kind IS NULL THEN 'other_type' ELSE 'missing_keys' END AS reason,
    array_to_string(absent, ',') AS missing_keys, value
FROM frames LEFT JOIN (SELECT * FROM messages WHERE pos = 0) AS firsts USING (seq)
WHERE absent IS NULL OR len(absent) > 0"""

FRAME_LOSS_AUDIT = f"""
WITH {MESSAGES}
SELECT kind, {text_at("element", "S")} AS symbol, count(*) AS messages,
    count(*) FILTER (pos = 0) AS published, count(*) FILTER (pos > 0) AS lost,
    count(*) FILTER (pos > 0) / count(*) AS lost_share
FROM messages WHERE len(absent) = 0 GROUP BY 1, 2"""

SUBSCRIPTION_FILTER = f"""
WITH {MESSAGES}, {_REQUESTS}
SELECT * FROM (SELECT seq, pos, kind, {_LABELS} FROM messages)
SEMI JOIN requests USING (kind, symbol)"""

SUBSCRIPTION_COVERAGE = f"""
WITH {_REQUESTS},
asked AS (
    SELECT kind, symbol, count(DISTINCT list_id) AS named FROM requests
    WHERE symbol IS NOT NULL GROUP BY ALL),
sent AS (
    SELECT kind, symbol, count(*) AS arrived, max(epoch_us(received_at)) AS latest
    FROM (SELECT 'quote' AS kind, symbol, received_at FROM quote_ticks
        UNION ALL SELECT 'bar', symbol, received_at FROM minute_bars)
    WHERE symbol IS NOT NULL GROUP BY ALL)
SELECT kind, symbol, coalesce(named, 0) AS lists, coalesce(arrived, 0) AS messages,
    make_timestamp(latest) AS last_received_at,
    CASE WHEN arrived IS NULL THEN 'silent' WHEN named IS NULL THEN 'unsubscribed' ELSE 'live' END
        AS status
FROM asked FULL JOIN sent USING (kind, symbol)"""

DECODE_QUOTES = f"""
SELECT seq, {QUOTE_FIELDS}, make_timestamp(epoch_us(received_at)) AS received_at
FROM {TOPIC_QUOTES}"""

DECODE_BARS = f"""
SELECT seq, {BAR_FIELDS}, make_timestamp(epoch_us(received_at)) AS received_at
FROM {TOPIC_BARS}"""

PAYLOAD_TRIAGE = f"""
WITH {_PAYLOADS}
SELECT kind, seq, status, len(json_keys(body))::INTEGER AS key_count,
    octet_length(value)::INTEGER AS payload_bytes
FROM payloads"""

PAYLOAD_FIELD_PROFILE = rf"""
WITH {_PAYLOADS},
fields AS (
    SELECT 'quote' AS kind, unnest(regexp_extract_all('{QUOTE_FIELDS}', '\w+')) AS field
    UNION ALL SELECT 'bar', unnest(regexp_extract_all('{BAR_FIELDS}', '\w+'))),
judged AS (
    SELECT kind, field, json_type(body, '$.' || field) AS found,
        CASE WHEN body IS NULL THEN NULL
            WHEN found IS NULL THEN 'absent'
            WHEN found = 'NULL' THEN 'null'
            WHEN field LIKE '%size' AND (found NOT IN ('BIGINT', 'UBIGINT')
                OR try_cast(json_extract_string(body, '$.' || field) AS INTEGER) IS NULL)
                THEN 'mistyped'
            WHEN (field LIKE '%price' OR field = 'volume')
                AND found NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'mistyped'
            ELSE 'good' END AS verdict
    FROM fields LEFT JOIN payloads USING (kind))
SELECT kind, field, count(*) FILTER (verdict = 'absent') AS absent,
    count(*) FILTER (verdict = 'null') AS null_values,
    count(*) FILTER (verdict = 'mistyped') AS mistyped,
    count(*) FILTER (verdict = 'good') AS well_typed
FROM judged GROUP BY kind, field"""
