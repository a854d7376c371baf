"""DuckDB reference queries for the results of the storage batch jobs."""

from marketlens.plans.shared_sql import (
    BAR_FIELDS,
    CANDLES,
    QUOTE_FIELDS,
    STORED_BARS,
    STORED_QUOTES,
    TOPIC_BARS,
    TOPIC_QUOTES,
    bars_cte,
    candles_cte,
    quotes_cte,
)

ARCHIVE_SYMBOL_SLICE = f"""
WITH {STORED_QUOTES}
SELECT seq, {QUOTE_FIELDS}, bid_ask_spread, order_imbalance FROM quotes WHERE symbol = 'ZORVAX'"""

QUOTE_ARCHIVE_BACKFILL = f"""
WITH {quotes_cte(TOPIC_QUOTES)}
SELECT symbol, arrived::DATE AS day, count(*) AS quotes, min(seq) AS first_seq,
    max(seq) AS last_seq, avg(bid_ask_spread) AS mean_spread, avg(order_imbalance) AS mean_imbalance
FROM quotes WHERE symbol IS NOT NULL GROUP BY 1, 2"""

BAR_HISTORY_APPEND = f"""
WITH {STORED_BARS}, {bars_cte(TOPIC_BARS, "incoming")}
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY origin = 'new', seq) - 1 AS position
FROM (SELECT 'stored' AS origin, seq, {BAR_FIELDS} FROM bars WHERE is_valid
    UNION ALL SELECT 'new', seq, {BAR_FIELDS} FROM incoming WHERE is_valid)"""

BAR_UPSERT = f"""
WITH {CANDLES}, {bars_cte(TOPIC_BARS, "sent")}, {candles_cte("sent", "incoming")}
SELECT symbol, minute, open_price, high_price, low_price, close_price, volume,
    CASE WHEN count(*) OVER (PARTITION BY symbol, minute) = 2 THEN 'replaced'
        WHEN is_new THEN 'inserted' ELSE 'kept' END AS action
FROM (SELECT *, false AS is_new FROM candles UNION ALL BY NAME SELECT *, true AS is_new FROM incoming)
QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY is_new DESC) = 1"""

ARCHIVE_DAY_INDEX = f"""
WITH {STORED_QUOTES}
SELECT symbol, arrived::DATE AS day, count(*) AS quotes, min(seq) AS first_seq, max(seq) AS last_seq
FROM quotes WHERE symbol IS NOT NULL GROUP BY ALL"""
