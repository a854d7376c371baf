"""DuckDB statements for the outputs of the monitoring, export, replay and alert jobs."""

from marketlens.plans.shared_sql import (
    LATEST_QUOTES,
    QUOTES_DURING_BARS,
    STORED_RECORDS,
    SYMBOL_STATE,
    TOPIC_BARS,
    TOPIC_QUOTES,
    VWAP_TOTALS,
    bars_cte,
    quotes_cte,
)

# The quote job's per-batch metrics, excluding timings.
MEASURED_BATCHES = f"""
WITH {quotes_cte(TOPIC_QUOTES)},
batched AS (
    SELECT *, row_number() OVER (ORDER BY seq) AS taken, count(*) OVER () AS messages FROM quotes)
SELECT sink, (taken - 1) // ((messages + 7) // 8) AS batch_no, min(seq) AS first_seq, max(seq) AS last_seq,
    count(*) AS numInputRows, count(*) FILTER (sink = 'topic' OR symbol IS NOT NULL) AS written_rows,
    count(*) FILTER (NOT is_complete) AS missing_quotes, min(messages - taken) AS messages_behind
FROM (SELECT *, unnest(['archive', 'topic']) AS sink FROM batched) GROUP BY ALL"""

ARCHIVE_EXPORT_JOB = f"""
WITH {quotes_cte(TOPIC_QUOTES)}
SELECT kind, seq, make_timestamp(epoch_us(received_at))::DATE AS day, symbol, timestamp, message_type,
    ask_exchange_code, ask_price, ask_size, bid_exchange_code, bid_price, bid_size, bid_ask_spread, order_imbalance,
    open_price, high_price, low_price, close_price, volume
FROM (SELECT 'quote' AS kind, * FROM quotes UNION ALL BY NAME SELECT 'bar' AS kind, * FROM {TOPIC_BARS})
WHERE symbol IS NOT NULL"""

# Gaps and islands: minute minus row number is constant for consecutive minutes, so it identifies each incident.
_INCIDENTS = f"""{quotes_cte(TOPIC_QUOTES)},
bad AS (
    SELECT date_trunc('minute', arrived) AS minute, count(*) AS total, count(*) FILTER (NOT is_complete) AS missing
    FROM quotes GROUP BY ALL HAVING 10 * missing > total),
covered AS (
    SELECT minute, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS incident
    FROM (SELECT DISTINCT minute + to_minutes(unnest([-1, 0, 1])) AS minute FROM bad)),
incidents AS (
    SELECT min(minute) AS incident_start, max(minute) + to_minutes(1) AS incident_end, count(total) AS bad_minutes,
        sum(total)::BIGINT AS total_quotes, sum(missing)::BIGINT AS missing_quotes
    FROM covered LEFT JOIN bad USING (minute) GROUP BY incident)"""

QUOTE_INCIDENTS = (
    f"WITH {_INCIDENTS} SELECT *, missing_quotes / total_quotes AS dqi FROM incidents"
)

INCIDENT_REPLAY_JOB = f"""
WITH {_INCIDENTS},
messages AS (
    SELECT 'quote' AS kind, seq, symbol, timestamp, is_complete, arrived FROM quotes
    UNION ALL SELECT 'bar', seq, symbol, timestamp, NULL, make_timestamp(epoch_us(received_at)) FROM {TOPIC_BARS})
SELECT kind, seq, incident_start, incident_end,
    row_number() OVER (PARTITION BY kind, incident_start ORDER BY seq) - 1 AS position, symbol, timestamp, is_complete
FROM messages JOIN incidents ON arrived >= incident_start AND arrived < incident_end"""

ALERT_DISPATCH_JOB = f"""
WITH {STORED_RECORDS},
clocked AS (
    SELECT *, date_trunc('second', log_time) AS window_start,
        max(log_time) OVER (PARTITION BY file ORDER BY first_line) AS clock
    FROM records),
alerts AS (
    SELECT *, CASE WHEN clock < window_start + INTERVAL 2 SECOND THEN 'digest' ELSE 'late' END AS sink
    FROM clocked WHERE kind IN ('error', 'warn'))
SELECT sink, file, min(alerts.first_line) AS first_line, kind, window_start, count(*) AS records,
    string_agg(record, chr(10) ORDER BY alerts.first_line) AS text
FROM alerts GROUP BY sink, file, kind, window_start, CASE WHEN sink = 'late' THEN alerts.first_line END"""

VWAP_CATCHUP_JOB = f"""
WITH {bars_cte(TOPIC_BARS)},
cuts AS (
    SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // ceil(count(*) OVER () / 4)::BIGINT AS step FROM bar_topic),
steps AS (
    SELECT step, symbol, sum(close_price * volume) AS traded, sum(volume) AS shares
    FROM bars JOIN cuts USING (seq) WHERE is_valid GROUP BY ALL),
totals AS (
    SELECT step, symbol, sum(traded) OVER so_far AS price_volume_sum, sum(shares) OVER so_far AS total_volume
    FROM steps WINDOW so_far AS (PARTITION BY symbol ORDER BY step))
SELECT *, price_volume_sum / nullif(total_volume, 0) AS vwap FROM totals"""

BAR_QUOTE_CATCHUP_JOB = (
    f"WITH {quotes_cte(TOPIC_QUOTES)}, {bars_cte(TOPIC_BARS)} {QUOTES_DURING_BARS}"
)

LIVE_MARKET_OVERVIEW = f"""
WITH {quotes_cte(TOPIC_QUOTES)}, {bars_cte(TOPIC_BARS)}
SELECT symbol, valid_bars, max_volume, total_volume, vwap, event_time AS quoted_at, bid_price, ask_price,
    bid_ask_spread, order_imbalance
FROM ({SYMBOL_STATE}) AS state LEFT JOIN ({VWAP_TOTALS}) AS totals USING (symbol)
    FULL JOIN ({LATEST_QUOTES}) AS latest USING (symbol)"""
