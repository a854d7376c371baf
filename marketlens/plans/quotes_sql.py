"""DuckDB statements for the queries over stored quotes."""

from marketlens.plans.shared_sql import QUALITY_COUNTS, QUOTE_FIELDS, STORED_QUOTES

QUOTE_ENRICH = f"""
WITH {STORED_QUOTES}
SELECT seq, {QUOTE_FIELDS}, bid_ask_spread, order_imbalance, is_complete FROM quotes"""

QUOTE_SERIES = f"""
WITH {STORED_QUOTES}
SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS position,
    row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1 AS symbol_position,
    symbol, timestamp, bid_price, ask_price, bid_ask_spread, order_imbalance
FROM quotes WHERE is_complete"""

SPREAD_SERIES = f"""
WITH {STORED_QUOTES}
SELECT seq, symbol, timestamp, bid_ask_spread FROM quotes WHERE is_complete"""

BID_ASK_SERIES = f"""
WITH {STORED_QUOTES}
SELECT seq, symbol, timestamp, bid_price, ask_price FROM quotes WHERE is_complete"""

IMBALANCE_SERIES = f"""
WITH {STORED_QUOTES}
SELECT seq, symbol, timestamp, order_imbalance FROM quotes WHERE is_complete"""

QUOTE_DQI = f"""
WITH {STORED_QUOTES}
SELECT 'symbol' AS scope, symbol, {QUALITY_COUNTS} FROM quotes GROUP BY symbol
UNION ALL SELECT 'all', NULL, {QUALITY_COUNTS} FROM quotes"""

RUNNING_DQI = f"""
WITH {STORED_QUOTES}
SELECT seq, count(*) OVER so_far AS total_quotes,
    count(CASE WHEN NOT is_complete THEN 1 END) OVER so_far AS missing_quotes,
    missing_quotes / total_quotes AS dqi
FROM quotes WINDOW so_far AS (ORDER BY seq)"""

RUNNING_DQI_BY_SYMBOL = f"""
WITH {STORED_QUOTES}
SELECT seq, symbol, count(*) OVER so_far AS total_quotes,
    count(CASE WHEN NOT is_complete THEN 1 END) OVER so_far AS missing_quotes,
    missing_quotes / total_quotes AS dqi
FROM quotes WINDOW so_far AS (PARTITION BY symbol ORDER BY seq)"""

QUOTE_LATENESS = f"""
WITH {STORED_QUOTES},
timed AS (
    SELECT symbol, epoch_us(arrived) - epoch_us(event_time) AS delay,
        max(epoch_us(event_time)) OVER (PARTITION BY symbol ORDER BY seq) - epoch_us(event_time)
            AS behind
    FROM quotes WHERE symbol IS NOT NULL AND event_time IS NOT NULL)
SELECT symbol, count(*) AS quotes, min(delay) AS min_delay_us, max(delay) AS max_delay_us,
    avg(delay) AS mean_delay_us, count(*) FILTER (behind > 0) AS out_of_order,
    max(behind) AS max_behind_us
FROM timed GROUP BY symbol"""

IMBALANCE_PRICE_RESPONSE = f"""
WITH {STORED_QUOTES},
used AS (
    SELECT seq, symbol, event_time, (ask_price + bid_price) / 2 AS mid,
        (10 * ask_size::BIGINT // (ask_size::BIGINT + bid_size))::INT AS band,
        max(event_time) OVER (PARTITION BY symbol, event_time::DATE) AS day_end
    FROM quotes
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND ask_price >= bid_price AND bid_price > 0
        AND ask_size > 0 AND bid_size > 0),
mids AS (SELECT symbol, event_time, arg_max(mid, seq) AS later FROM used GROUP BY ALL),
targets AS (
    SELECT *, event_time + to_seconds(horizon_seconds) AS target
    FROM (SELECT *, unnest([1, 10, 60, 300]) AS horizon_seconds FROM used)),
moves AS (
    SELECT targets.symbol, horizon_seconds, band, (later - mid) / mid * 10000 AS move
    FROM targets ASOF JOIN mids ON targets.symbol = mids.symbol AND target >= mids.event_time
    WHERE target <= day_end)
SELECT symbol, horizon_seconds, band, count(*) AS quotes, count(*) FILTER (move > 0) AS ups,
    count(*) FILTER (move < 0) AS downs, median(move) AS median_move_bps
FROM moves GROUP BY ALL"""

QUOTE_MINUTE_SUMMARY = f"""
WITH {STORED_QUOTES}
SELECT symbol, date_trunc('minute', event_time) AS minute, {QUALITY_COUNTS},
    avg(bid_ask_spread) FILTER (is_complete) AS mean_spread,
    min(bid_ask_spread) FILTER (is_complete) AS min_spread,
    max(bid_ask_spread) FILTER (is_complete) AS max_spread,
    avg(order_imbalance) FILTER (is_complete) AS mean_imbalance,
    last(bid_price ORDER BY event_time, seq) FILTER (is_complete) AS last_bid,
    last(ask_price ORDER BY event_time, seq) FILTER (is_complete) AS last_ask
FROM quotes WHERE symbol IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"""

TIME_WEIGHTED_SPREAD = f"""
WITH {STORED_QUOTES},
standing AS (
    SELECT *, event_time::DATE AS day,
        coalesce(lead(epoch_us(event_time)) OVER (PARTITION BY symbol, day ORDER BY event_time, seq)
            - epoch_us(event_time), 0) AS stood
    FROM quotes WHERE is_complete AND symbol IS NOT NULL AND event_time IS NOT NULL)
SELECT symbol, day, count(*) AS quotes, sum(stood)::BIGINT AS covered_us,
    sum(bid_ask_spread * stood) / nullif(covered_us, 0) AS weighted_spread,
    sum(order_imbalance * stood) / nullif(covered_us, 0) AS weighted_imbalance
FROM standing GROUP BY symbol, day"""

CROSSED_MARKET_EPISODES = f"""
WITH {STORED_QUOTES},
priced AS (
    SELECT *, lead(arrived) OVER arrival AS next_arrived,
        count(CASE WHEN bid_price <= ask_price THEN 1 END) OVER arrival AS episode
    FROM quotes WHERE symbol IS NOT NULL AND bid_price > 0 AND ask_price > 0
    WINDOW arrival AS (PARTITION BY symbol ORDER BY seq))
SELECT symbol, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS quotes,
    min(bid_ask_spread) AS min_spread, first(arrived ORDER BY seq) AS started_at,
    last(next_arrived ORDER BY seq) AS ended_at
FROM priced WHERE bid_price > ask_price GROUP BY symbol, episode"""

EXCHANGE_QUOTE_QUALITY = f"""
WITH {STORED_QUOTES}
SELECT ['pair', 'ask', 'bid', 'all'][grouping(ask_exchange_code, bid_exchange_code) + 1] AS scope,
    ask_exchange_code, bid_exchange_code, {QUALITY_COUNTS},
    count(*) FILTER (is_complete AND bid_price > ask_price) AS crossed_quotes,
    avg(bid_ask_spread) FILTER (is_complete) AS mean_spread
FROM quotes GROUP BY CUBE (ask_exchange_code, bid_exchange_code)"""

SPREAD_CHART_DOWNSAMPLE = f"""
WITH {STORED_QUOTES},
points AS (
    SELECT seq, symbol, row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1 AS position,
        (position * 200 // count(*) OVER (PARTITION BY symbol))::INTEGER AS bucket,
        timestamp, bid_ask_spread
    FROM quotes WHERE is_complete AND symbol IS NOT NULL)
SELECT * FROM points
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY seq),
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY seq DESC),
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY bid_ask_spread, seq),
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY bid_ask_spread DESC, seq))"""
