"""DuckDB statements for the queries over stored bars."""

from marketlens.plans.shared_sql import (
    BAR_FIELDS,
    CANDLES,
    PERCENTAGE_CHANGES,
    STORED_BARS,
    STORED_QUOTES,
    VWAP_TOTALS,
)

KEYED_BARS = f"SELECT seq, {BAR_FIELDS} FROM minute_bars WHERE symbol IS NOT NULL"

VALID_BARS = f"WITH {STORED_BARS} SELECT seq, {BAR_FIELDS} FROM bars WHERE is_valid"

REJECTED_BARS = f"""
SELECT seq, {BAR_FIELDS},
    concat_ws(',',
        CASE WHEN coalesce(timestamp, '') = '' THEN 'timestamp' END,
        CASE WHEN coalesce(open_price, 0) = 0 THEN 'open_price' END,
        CASE WHEN coalesce(high_price, 0) = 0 THEN 'high_price' END,
        CASE WHEN coalesce(low_price, 0) = 0 THEN 'low_price' END,
        CASE WHEN coalesce(close_price, 0) = 0 THEN 'close_price' END,
        CASE WHEN coalesce(volume, 0) = 0 THEN 'volume' END) AS failed_fields
FROM minute_bars WHERE symbol IS NOT NULL AND failed_fields <> ''"""

OHLCV_HISTORY = f"""
WITH {STORED_BARS}
SELECT seq, {BAR_FIELDS}, row_number() OVER so_far - 1 AS position,
    max(volume) OVER so_far AS max_volume, max_volume / 2 AS volume_axis_max
FROM bars WHERE is_valid WINDOW so_far AS (PARTITION BY symbol ORDER BY seq)"""

CANDLESTICK_SERIES = f"""
WITH {STORED_BARS}
SELECT seq, symbol, timestamp, open_price, high_price, low_price, close_price
FROM bars WHERE is_valid"""

CLOSE_VOLUME_SERIES = f"""
WITH {STORED_BARS}
SELECT seq, symbol, timestamp, close_price, volume FROM bars WHERE is_valid"""

SYMBOL_REGISTRY = f"""
WITH {STORED_BARS}
SELECT symbol, min(seq) AS first_seq, row_number() OVER (ORDER BY min(seq)) - 1 AS position,
    count(*) FILTER (is_valid) AS valid_bars, count(*) FILTER (NOT is_valid) AS rejected_bars,
    max(volume) FILTER (is_valid) AS max_volume, max_volume / 2 AS volume_axis_max
FROM bars WHERE symbol IS NOT NULL GROUP BY symbol"""

SYMBOL_VWAP = f"WITH {STORED_BARS} {VWAP_TOTALS}"

CLOSE_PERCENTAGE_CHANGE = f"WITH {STORED_BARS} {PERCENTAGE_CHANGES}"

CLOSE_EMA = f"""
WITH {STORED_BARS}
SELECT seq, symbol, close_price,
    list_reduce(list(close_price) OVER (PARTITION BY symbol ORDER BY seq),
        lambda average, close: 2 / 21 * close + (1 - 2 / 21) * average) AS ema
FROM bars WHERE is_valid"""

BAR_CONSISTENCY_AUDIT = f"""
WITH {STORED_BARS}
SELECT seq, symbol, timestamp, high_price < low_price AS high_below_low,
    open_price > high_price OR open_price < low_price AS open_outside,
    close_price > high_price OR close_price < low_price AS close_outside,
    open_price < 0 OR high_price < 0 OR low_price < 0 OR close_price < 0 OR volume < 0
        AS has_negative,
    event_time IS NULL OR event_time <> date_trunc('minute', event_time) AS bad_time
FROM bars
WHERE is_valid AND (high_below_low OR open_outside OR close_outside OR has_negative OR bad_time)"""

BAR_GAPS = f"""
WITH {CANDLES}
SELECT symbol, minute + INTERVAL 1 MINUTE AS gap_start, next - INTERVAL 1 MINUTE AS gap_end,
    (date_diff('minute', minute, next) - 1)::INTEGER AS missing_minutes
FROM (SELECT *, lead(minute) OVER (PARTITION BY symbol, day ORDER BY minute) AS next FROM candles)
WHERE missing_minutes > 0"""

BAR_MINUTE_GRID = f"""
WITH {CANDLES},
clock AS (
    SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS tick FROM candles GROUP BY day),
grid AS (SELECT symbol, tick FROM (SELECT DISTINCT symbol FROM candles), clock)
SELECT grid.symbol, tick AS minute,
    if(tick = candles.minute, open_price, close_price) AS open_price,
    if(tick = candles.minute, high_price, close_price) AS high_price,
    if(tick = candles.minute, low_price, close_price) AS low_price, close_price,
    if(tick = candles.minute, volume, 0) AS volume, date_diff('minute', candles.minute, tick) AS stale_minutes
FROM grid ASOF JOIN candles ON grid.symbol = candles.symbol AND tick >= candles.minute"""

BAR_RESAMPLE = f"""
WITH {CANDLES}
SELECT symbol, width_minutes, time_bucket(to_minutes(width_minutes), minute) AS period_start,
    arg_min(open_price, minute) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, arg_max(close_price, minute) AS close_price,
    sum(volume) AS volume, count(*) AS bars
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS width_minutes FROM candles) GROUP BY 1, 2, 3"""

SESSION_VWAP = f"""
WITH {CANDLES}
SELECT symbol, minute, close_price, sum(volume) OVER so_far AS total_volume,
    sum(close_price * volume) OVER so_far / nullif(total_volume, 0) AS vwap,
    (close_price - vwap) / nullif(vwap, 0) * 100 AS deviation_pct
FROM candles WINDOW so_far AS (PARTITION BY symbol, day ORDER BY minute)"""

ROLLING_VOLATILITY = f"""
WITH {CANDLES},
moves AS (
    SELECT later.symbol, later.minute,
        (later.close_price - earlier.close_price) / earlier.close_price * 100 AS percentage_change
    FROM candles AS later JOIN candles AS earlier
        ON later.symbol = earlier.symbol AND later.minute = earlier.minute + INTERVAL 1 MINUTE)
SELECT *, (count(*) OVER recent)::INTEGER AS changes,
    stddev_samp(percentage_change) OVER recent AS volatility
FROM moves
WINDOW recent AS (PARTITION BY symbol ORDER BY minute RANGE INTERVAL 29 MINUTE PRECEDING)"""

DAILY_TOP_MOVERS = f"""
WITH {CANDLES},
moves AS (
    SELECT day, symbol, arg_min(open_price, minute) AS day_open,
        arg_max(close_price, minute) AS day_close,
        (day_close - day_open) / day_open * 100 AS change_pct
    FROM candles GROUP BY day, symbol HAVING day_open > 0 AND day_close > 0),
ranked AS (
    SELECT *, 'gainer' AS side,
        row_number() OVER (PARTITION BY day ORDER BY change_pct DESC, symbol) AS place
    FROM moves WHERE change_pct > 0
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY day ORDER BY change_pct, symbol)
    FROM moves WHERE change_pct < 0)
SELECT day, side, place::INTEGER AS place, symbol, day_open, day_close, change_pct
FROM ranked WHERE place <= 10"""

VOLUME_SPIKES = f"""
WITH {CANDLES}
SELECT symbol, minute, volume, avg(volume) OVER before AS baseline, volume / baseline AS ratio
FROM candles
WINDOW before AS (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before = 20 AND baseline > 0 AND volume >= 5 * baseline"""

DISTINCT_SYMBOLS = """
SELECT 'quote' AS kind, symbol FROM quote_ticks UNION SELECT 'bar', symbol FROM minute_bars"""

DAILY_SYMBOL_REPORT = f"""
WITH {STORED_QUOTES}, {STORED_BARS}
SELECT symbol, arrived::DATE AS day, count(is_complete) AS total_quotes,
    count(*) FILTER (NOT is_complete) / nullif(total_quotes, 0) AS dqi,
    avg(bid_ask_spread) FILTER (is_complete) AS mean_spread,
    count(*) FILTER (is_valid) AS valid_bars, count(*) FILTER (NOT is_valid) AS rejected_bars,
    sum(volume) FILTER (is_valid) AS total_volume,
    sum(close_price * volume) FILTER (is_valid) / nullif(total_volume, 0) AS vwap
FROM (SELECT * FROM quotes UNION ALL BY NAME SELECT * FROM bars)
WHERE symbol IS NOT NULL GROUP BY 1, 2"""

BAR_PREVAILING_QUOTE = f"""
WITH {STORED_QUOTES}, {STORED_BARS},
closes AS (
    SELECT seq, symbol, event_time + INTERVAL 60 SECOND AS bar_end, close_price
    FROM bars WHERE is_valid AND event_time IS NOT NULL),
books AS (
    SELECT * FROM quotes WHERE is_complete AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY seq DESC) = 1)
SELECT closes.*, books.seq AS quote_seq, bid_price, ask_price,
    epoch_us(bar_end) - epoch_us(event_time) AS quote_age_us,
    CASE WHEN close_price < bid_price THEN 'below' WHEN close_price > ask_price THEN 'above'
        WHEN books.seq IS NOT NULL THEN 'inside' END AS close_side
FROM closes ASOF LEFT JOIN books ON closes.symbol = books.symbol AND bar_end > event_time"""
