"""DuckDB statements for the expected contents of the live tables after all input is processed."""

from marketlens.plans.shared_sql import (
    ALERT_DIGESTS,
    FILE_RECORDS,
    LATEST_QUOTES,
    PERCENTAGE_CHANGES,
    QUALITY_COUNTS,
    QUOTE_FIELDS,
    QUOTES_DURING_BARS,
    STORED_BARS,
    STORED_QUOTES,
    STORED_RECORDS,
    SYMBOL_STATE,
    TOPIC_BARS,
    TOPIC_QUOTES,
    VWAP_TOTALS,
    bars_cte,
    quotes_cte,
)

STREAM_DQI = f"WITH {quotes_cte(TOPIC_QUOTES)} SELECT {QUALITY_COUNTS} FROM quotes"

STREAM_SYMBOL_STATE = f"WITH {bars_cte(TOPIC_BARS)} {SYMBOL_STATE}"

STREAM_VWAP = f"WITH {bars_cte(TOPIC_BARS)} {VWAP_TOTALS}"

STREAM_PERCENTAGE_CHANGE = f"WITH {bars_cte(TOPIC_BARS)} {PERCENTAGE_CHANGES}"

STREAM_LATEST_QUOTE = f"WITH {STORED_QUOTES} {LATEST_QUOTES}"

STREAM_SLIDING_DQI = f"""
WITH {STORED_QUOTES}
SELECT symbol, date_trunc('minute', arrived) - to_minutes(back) AS window_start, {QUALITY_COUNTS},
    avg(bid_ask_spread) FILTER (is_complete) AS mean_spread
FROM (SELECT *, unnest(range(5)) AS back FROM quotes) GROUP BY 1, 2"""

STREAM_ALERT_DIGEST = f"WITH {FILE_RECORDS} {ALERT_DIGESTS}"

STREAM_LOG_RECORDS = (
    f"WITH {STORED_RECORDS} SELECT file, first_line, kind, record FROM records"
)

STREAM_QUOTE_DEDUP = f"""
WITH {STORED_QUOTES}
SELECT seq, {QUOTE_FIELDS} FROM quotes
QUALIFY row_number() OVER (PARTITION BY {QUOTE_FIELDS} ORDER BY seq) = 1
    OR symbol IS NULL OR event_time IS NULL"""

STREAM_BAR_QUOTE_JOIN = f"WITH {STORED_QUOTES}, {STORED_BARS} {QUOTES_DURING_BARS}"

STREAM_QUOTE_SESSIONS = f"""
WITH {STORED_QUOTES},
paused AS (
    SELECT *, arrived > lag(arrived) OVER (PARTITION BY symbol ORDER BY arrived) + INTERVAL 60 SECOND
        AS opens
    FROM quotes WHERE symbol IS NOT NULL),
numbered AS (
    SELECT *, count(CASE WHEN opens THEN 1 END) OVER (PARTITION BY symbol ORDER BY arrived) AS session
    FROM paused)
SELECT symbol, min(arrived) AS first_at, max(arrived) AS last_at, count(*) AS total_quotes,
    count(*) FILTER (NOT is_complete) AS missing_quotes
FROM numbered GROUP BY symbol, session"""

STREAM_CHART_POINTS = f"""
WITH {quotes_cte(TOPIC_QUOTES)}
SELECT seq, symbol, timestamp, bid_price, ask_price, bid_ask_spread, order_imbalance FROM quotes WHERE is_complete"""


def _best_price_sql(side: str, sort_order: str) -> str:
    """Build a subquery for one side's best price and total size among the offers active as of each quote."""
    return f"""(
    SELECT quote.seq, price AS best_{side}, sum(size)::BIGINT AS best_{side}_size
    FROM quote_ticks quote JOIN (
        SELECT symbol, seq, received_at, {side}_price AS price, {side}_size AS size,
            lead(seq) OVER (PARTITION BY symbol, {side}_exchange_code ORDER BY seq) AS replaced_at
        FROM quote_ticks WHERE {side}_exchange_code IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL) offer
    ON offer.symbol = quote.symbol AND offer.seq <= quote.seq
    WHERE coalesce(quote.seq < replaced_at, true) AND price > 0 AND size > 0
        AND epoch_us(quote.received_at) - epoch_us(offer.received_at) <= 10000000
    GROUP BY quote.seq, price QUALIFY row_number() OVER (PARTITION BY quote.seq ORDER BY price {sort_order}) = 1)"""


BEST_BID_OFFER_JOB = f"""
SELECT seq, symbol, best_bid, best_bid_size, best_ask, best_ask_size,
    (best_ask - best_bid) / best_ask AS bid_ask_spread,
    (best_ask_size - best_bid_size) / (best_ask_size + best_bid_size) AS order_imbalance
FROM quote_ticks LEFT JOIN {_best_price_sql("bid", "DESC")} USING (seq) LEFT JOIN {_best_price_sql("ask", "ASC")} USING (seq)
WHERE symbol IS NOT NULL"""
