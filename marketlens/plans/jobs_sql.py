"""DuckDB statements for the expected output of the streaming jobs after all input is processed."""

from marketlens.plans.shared_sql import (
    BAR_FIELDS,
    FILE_RECORDS,
    MESSAGES,
    QUOTE_FIELDS,
    REPORTS,
    TOPIC_BARS,
    TOPIC_QUOTES,
    bars_cte,
    quotes_cte,
)

# Messages published by the ingest job, excluding the random tag added to quotes.
PUBLISHED_MESSAGES = f"""
WITH {MESSAGES}
SELECT seq, 'symbol_topic' AS topic, {QUOTE_FIELDS}, tape FROM feed_quotes WHERE pos = 0
UNION ALL BY NAME
SELECT seq, 'symbol_topic2' AS topic, message_type, {BAR_FIELDS} FROM feed_bars WHERE pos = 0"""

QUOTE_STREAM_JOB = f"""
WITH {quotes_cte(TOPIC_QUOTES)}
SELECT sink, seq, {QUOTE_FIELDS}, bid_ask_spread, order_imbalance
FROM (SELECT *, unnest(['archive', 'topic']) AS sink FROM quotes)
WHERE sink = 'topic' OR symbol IS NOT NULL"""

BAR_STREAM_JOB = f"""
SELECT sink, seq, {BAR_FIELDS}
FROM (SELECT *, unnest(['archive', 'topic']) AS sink FROM {TOPIC_BARS})
WHERE sink = 'topic' OR symbol IS NOT NULL"""

QUOTE_BOARD_JOB = f"""
WITH {quotes_cte(TOPIC_QUOTES)},
counted AS (
    SELECT seq, CASE WHEN is_complete THEN 'complete' ELSE 'incomplete' END AS verdict,
        count(*) OVER so_far AS total_quotes,
        count(CASE WHEN NOT is_complete THEN 1 END) OVER so_far AS missing_quotes
    FROM quotes WHERE status = 'object' WINDOW so_far AS (ORDER BY seq)),
drawn AS (
    SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS position, timestamp, bid_price, ask_price,
        bid_ask_spread, order_imbalance
    FROM quotes WHERE is_complete)
SELECT seq, coalesce(verdict, status) AS status, drawn.* EXCLUDE (seq), total_quotes,
    missing_quotes, missing_quotes / total_quotes AS dqi
FROM quotes LEFT JOIN counted USING (seq) LEFT JOIN drawn USING (seq)"""

BAR_BOARD_JOB = f"""
WITH {bars_cte(TOPIC_BARS)},
history AS (
    SELECT seq, row_number() OVER so_far - 1 AS position, max(volume) OVER so_far AS max_volume
    FROM bars WHERE is_valid WINDOW so_far AS (PARTITION BY symbol ORDER BY seq))
SELECT seq,
    CASE WHEN status <> 'object' THEN status WHEN symbol IS NULL THEN 'ignored'
        WHEN is_valid THEN 'valid' ELSE 'rejected' END AS status,
    {BAR_FIELDS}, symbol IS NOT NULL AND seq = min(seq) OVER (PARTITION BY symbol) AS new_symbol,
    position, max_volume, max_volume / 2 AS volume_axis_max
FROM bars LEFT JOIN history USING (seq)"""

DASHBOARD_CATCHUP_JOB = f"""
WITH {quotes_cte(TOPIC_QUOTES)}, {bars_cte(TOPIC_BARS)},
messages AS (
    SELECT 'quote' AS kind, seq, symbol, is_complete AS accepted, NULL AS series, NULL AS volume FROM quotes
    UNION ALL SELECT 'bar', seq, symbol, is_valid, symbol, volume FROM bars)
SELECT kind, seq, symbol,
    (row_number() OVER of_kind - 1) // ((count(*) OVER (PARTITION BY kind) + 3) // 4) AS batch_no, accepted,
    CASE WHEN accepted THEN row_number() OVER of_series - 1 END AS position,
    CASE WHEN kind = 'quote' THEN avg((NOT accepted)::INT) OVER of_kind END AS dqi,
    CASE WHEN accepted THEN max(volume) OVER of_series END AS max_volume
FROM messages
WINDOW of_kind AS (PARTITION BY kind ORDER BY seq), of_series AS (PARTITION BY kind, series, accepted ORDER BY seq)"""

FEED_TO_QUOTE_BOARD = f"""
WITH {MESSAGES}, {quotes_cte("(SELECT * FROM feed_quotes WHERE pos = 0)")}
SELECT seq, symbol, timestamp, bid_price, ask_price, bid_ask_spread, order_imbalance, is_complete,
    count(CASE WHEN NOT is_complete THEN 1 END) OVER so_far / count(*) OVER so_far AS dqi,
    symbol IS NOT NULL AS is_archived
FROM quotes WINDOW so_far AS (ORDER BY seq)"""

FEED_TO_BAR_BOARD = f"""
WITH {MESSAGES}, {bars_cte("(SELECT * FROM feed_bars WHERE pos = 0)")}
SELECT symbol, min(seq) AS first_seq, count(*) AS archived_bars,
    count(*) FILTER (is_valid) AS valid_bars, count(*) FILTER (NOT is_valid) AS rejected_bars,
    max(volume) FILTER (is_valid) AS max_volume,
    arg_max(close_price, seq) FILTER (is_valid) AS last_close
FROM bars WHERE symbol IS NOT NULL GROUP BY symbol"""

BAR_ANALYTICS_JOB = f"""
WITH {bars_cte(TOPIC_BARS)}
SELECT seq, symbol, timestamp, close_price, volume,
    sum(close_price * volume) OVER so_far AS price_volume_sum,
    sum(volume) OVER so_far AS total_volume, price_volume_sum / nullif(total_volume, 0) AS vwap,
    lag(close_price) OVER so_far AS prev_close_price,
    (close_price - prev_close_price) / prev_close_price * 100 AS percentage_change
FROM bars WHERE is_valid WINDOW so_far AS (PARTITION BY symbol ORDER BY seq)"""

MARKET_JOBS_RESTART = f"""
SELECT kind, symbol, count(*) AS published_messages, count(symbol) AS archived_rows,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT 'quote' AS kind, symbol, seq FROM {TOPIC_QUOTES}
    UNION ALL SELECT 'bar', symbol, seq FROM {TOPIC_BARS})
GROUP BY kind, symbol"""

LOG_MONITOR_JOB = f"""
WITH {FILE_RECORDS}, {REPORTS}
SELECT file, first_line, kind, record FROM records WHERE kind IN ('error', 'warn')
UNION ALL BY NAME
SELECT file, first_line, 'progress' AS kind, timestamp, input_rows AS numInputRows,
    ms AS duration_triggerExecution, end_offset AS endOffset, max_lag AS maxOffsetsBehindLatest
FROM reports"""

LOG_MONITOR_RESTART = f"""
SELECT file, count(*) FILTER (kind = 'progress') AS reports,
    count(*) FILTER (kind = 'error') AS errors, count(*) FILTER (kind = 'warn') AS warnings
FROM ({LOG_MONITOR_JOB}) GROUP BY file"""
