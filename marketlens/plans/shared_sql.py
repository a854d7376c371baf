"""Named subqueries, in DuckDB SQL, that the statements beside the queries build on.

The statements expect the captured tables as views under their own names. Times are naive UTC.
"""

QUOTE_FIELDS = """message_type, symbol, ask_exchange_code, ask_price, ask_size,
    bid_exchange_code, bid_price, bid_size, timestamp"""
BAR_FIELDS = "symbol, open_price, high_price, low_price, close_price, volume, timestamp"


def event_time_sql(text: str) -> str:
    """The event time of a text."""
    clock = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    layout = rf"\d{{4}}-\d\d-\d\dT{clock}(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)"
    cut = rf"regexp_replace({text}, '(\.\d{{6}})\d+', '\1')"
    return f"""CASE WHEN regexp_full_match({text}, '{layout}') AND NOT starts_with({text}, '0000')
        THEN make_timestamp(epoch_us(try_cast({cut} AS TIMESTAMPTZ))) END"""


def text_at(document: str, key: str) -> str:
    """The text under a key of a JSON object."""
    return f"json_extract_string({document}, '$.{key}')"


def number_at(document: str, key: str) -> str:
    """The number under a key of a JSON object; null for any other type."""
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN CAST({text_at(document, key)} AS DOUBLE) END"""


def integer_at(document: str, key: str, kind: str = "INTEGER") -> str:
    """The integer under a key of a JSON object; null for any other type or if it is too large."""
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({text_at(document, key)} AS {kind}) END"""


def quotes_cte(rows: str) -> str:
    """Defines ``quotes``: the given rows with measures, completeness and times."""
    return f"""quotes AS (
    SELECT *,
        (ask_price - bid_price) / nullif(ask_price, 0) AS bid_ask_spread,
        (ask_size::BIGINT - bid_size)::DOUBLE / nullif(ask_size::BIGINT + bid_size, 0)
            AS order_imbalance,
        timestamp IS NOT NULL AND bid_ask_spread IS NOT NULL AND order_imbalance IS NOT NULL
            AS is_complete,
        {event_time_sql("timestamp")} AS event_time,
        make_timestamp(epoch_us(received_at)) AS arrived
    FROM {rows})"""


def bars_cte(rows: str, name: str = "bars") -> str:
    """Defines ``bars``: the given rows with validity and times."""
    return f"""{name} AS (
    SELECT *,
        coalesce(symbol IS NOT NULL AND timestamp <> '' AND open_price <> 0 AND high_price <> 0
            AND low_price <> 0 AND close_price <> 0 AND volume <> 0, false) AS is_valid,
        {event_time_sql("timestamp")} AS event_time,
        make_timestamp(epoch_us(received_at)) AS arrived
    FROM {rows})"""


def candles_cte(bars: str, name: str = "candles") -> str:
    """Defines ``candles``: the last valid bar per symbol and minute."""
    return f"""{name} AS (
    SELECT *, date_trunc('minute', event_time) AS minute, event_time::DATE AS day
    FROM {bars} WHERE is_valid AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY seq DESC) = 1)"""


def payloads_subquery(topic: str) -> str:
    """A topic's records with their ``status`` and, for objects, their ``body``."""
    return f"""(
    SELECT seq, value, received_at,
        CASE WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object' ELSE 'object' END AS status,
        CASE WHEN json_type(document) = 'OBJECT' THEN document END AS body
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS document FROM {topic}))"""


def _quote_columns(body: str, keys: str) -> str:
    readers = (text_at,) * 3 + (
        number_at,
        integer_at,
        text_at,
        number_at,
        integer_at,
        text_at,
    )
    return _columns(body, keys, QUOTE_FIELDS, readers)


def _bar_columns(body: str, keys: str) -> str:
    return _columns(body, keys, BAR_FIELDS, (text_at, *(number_at,) * 5, text_at))


def _columns(body: str, keys: str, names: str, readers: tuple) -> str:
    parts = zip(readers, keys.split(","), names.split(","), strict=True)
    return ", ".join(
        f"{read(body, key.strip())} AS {name.strip()}" for read, key, name in parts
    )


TOPIC_QUOTES = f"""(
    SELECT seq, {_quote_columns("body", QUOTE_FIELDS)}, received_at, status
    FROM {payloads_subquery("quote_topic")})"""

TOPIC_BARS = f"""(
    SELECT seq, {_bar_columns("body", BAR_FIELDS)}, received_at, status
    FROM {payloads_subquery("bar_topic")})"""

QUOTE_KEYS = "['S', 'ax', 'ap', 'as', 'bx', 'bp', 'bs', 't', 'z']"
BAR_KEYS = "['S', 'o', 'h', 'l', 'c', 'v', 't']"

MESSAGES = f"""frames AS (
    SELECT *, try_cast(value AS JSON) AS document FROM feed_frames),
elements AS (
    SELECT seq, received_at, pos::INTEGER AS pos, json_extract(document, pos::INTEGER) AS element
    FROM (SELECT *, unnest(range(json_array_length(document)::BIGINT)) AS pos FROM frames)),
messages AS (
    SELECT *, json_type(element) = 'OBJECT' AS is_object,
        {text_at("element", "T")} AS tag,
        CASE tag WHEN 'q' THEN 'quote' WHEN 'b' THEN 'bar' END AS kind,
        list_filter(CASE tag WHEN 'q' THEN {QUOTE_KEYS} WHEN 'b' THEN {BAR_KEYS} END,
            lambda key: NOT list_contains(json_keys(element), key)) AS absent
    FROM elements),
feed_quotes AS (
    SELECT seq, pos, {_quote_columns("element", "T, S, ax, ap, as, bx, bp, bs, t")},
        {text_at("element", "z")} AS tape, received_at
    FROM messages WHERE kind = 'quote' AND len(absent) = 0),
feed_bars AS (
    SELECT seq, pos, tag AS message_type, {_bar_columns("element", "S, o, h, l, c, v, t")},
        received_at
    FROM messages WHERE kind = 'bar' AND len(absent) = 0)"""

STORED_QUOTES = quotes_cte("quote_ticks")
STORED_BARS = bars_cte("minute_bars")
CANDLES = f"{STORED_BARS}, {candles_cte('bars')}"

FILE_LINES = r"""(
    SELECT file, generate_subscripts(parts, 1)::BIGINT AS line_no, unnest(parts) AS line
    FROM (
        SELECT file, regexp_split_to_array(content, '\r\n|\r|\n') AS pieces,
            CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END AS parts
        FROM log_files WHERE content <> ''))"""

_HEADER_PATTERN = (
    r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([A-Z]+) +([^ :]+):(\d+|\?) - (?s:(.*))"
)


def records_cte(lines: str) -> str:
    """Defines ``records``: lines assembled and classified, with their header's parts."""
    return f"""assembled AS (
    SELECT file, min(line_no) AS first_line, count(*) AS line_count,
        string_agg(line, chr(10) ORDER BY line_no) AS record, arg_min(line, line_no) AS opening
    FROM (
        SELECT *, count(CASE WHEN starts_with(line, '2024') THEN 1 END)
            OVER (PARTITION BY file ORDER BY line_no) AS openings
        FROM {lines})
    GROUP BY file, openings),
records AS (
    SELECT *,
        CASE WHEN contains(record, 'Streaming query made progress') THEN 'progress'
            WHEN contains(record, 'ERROR') THEN 'error'
            WHEN contains(record, 'WARN') THEN 'warn' ELSE 'other' END AS kind,
        regexp_matches(opening, '{_HEADER_PATTERN}') AS has_header,
        CASE WHEN has_header THEN regexp_extract(opening, '{_HEADER_PATTERN}',
            ['stamp', 'level', 'logger', 'code_line', 'message']) END AS header,
        try_strptime(header['stamp'], '%Y-%m-%d %H:%M:%S,%g') AS log_time
    FROM assembled)"""


def _lag(name: str) -> str:
    text = text_at("report", f"sources[0].metrics.{name}")
    number = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{number}') THEN CAST({text} AS DOUBLE) END"


def _offset(name: str) -> str:
    return integer_at("report", f'sources[0].{name}.symbol_topic."0"', "BIGINT")


# A report ends at the first closing brace up to which the text is valid JSON.
REPORTS = f"""documents AS (
    SELECT file, first_line,
        list_filter(
            list_transform(range(1, len(pieces)), lambda n: array_to_string(pieces[:n], '}}') || '}}'),
            lambda text: json_valid(text))[1] AS report
    FROM (
        SELECT *, string_split(substr(record, instr(record, '{{')), '}}') AS pieces
        FROM records WHERE kind = 'progress' AND contains(record, '{{'))),
reports AS (
    SELECT *, {text_at("report", "id")} AS query_id, {text_at("report", "runId")} AS run_id,
        {integer_at("report", "batchId", "BIGINT")} AS batch_id,
        {text_at("report", "timestamp")} AS timestamp, {event_time_sql("timestamp")} AS batch_start,
        {integer_at("report", "numInputRows", "BIGINT")} AS input_rows,
        {integer_at("report", "durationMs.triggerExecution", "BIGINT")} AS ms,
        {_offset("startOffset")} AS start_offset, {_offset("endOffset")} AS end_offset,
        {_offset("latestOffset")} AS latest_offset,
        {_lag("avgOffsetsBehindLatest")} AS avg_lag, {_lag("maxOffsetsBehindLatest")} AS max_lag,
        {_lag("minOffsetsBehindLatest")} AS min_lag
    FROM documents WHERE report IS NOT NULL)"""

STORED_RECORDS = records_cte("log_lines")
STORED_REPORTS = f"{STORED_RECORDS}, {REPORTS}"
FILE_RECORDS = records_cte(FILE_LINES)

ALERT_DIGESTS = """
SELECT date_trunc('second', log_time) AS window_start, kind, count(*) AS records,
    string_agg(record, chr(10) ORDER BY log_time, file, first_line) AS digest
FROM records WHERE kind IN ('error', 'warn') AND log_time IS NOT NULL GROUP BY ALL"""

QUALITY_COUNTS = """count(*) AS total_quotes, count(*) FILTER (NOT is_complete) AS missing_quotes,
    count(*) FILTER (NOT is_complete) / nullif(count(*), 0) AS dqi"""

VWAP_TOTALS = """
SELECT symbol, sum(close_price * volume) AS price_volume_sum, sum(volume) AS total_volume,
    price_volume_sum / nullif(total_volume, 0) AS vwap
FROM bars WHERE is_valid GROUP BY symbol"""

PERCENTAGE_CHANGES = """
SELECT seq, symbol, timestamp, close_price,
    lag(close_price) OVER (PARTITION BY symbol ORDER BY seq) AS prev_close_price,
    (close_price - prev_close_price) / prev_close_price * 100 AS percentage_change
FROM bars WHERE is_valid"""

SYMBOL_STATE = """
SELECT symbol, min(seq) AS first_seq, count(*) FILTER (is_valid) AS valid_bars,
    max(volume) FILTER (is_valid) AS max_volume, max_volume / 2 AS volume_axis_max
FROM bars WHERE symbol IS NOT NULL GROUP BY symbol"""

LATEST_QUOTES = """
SELECT symbol, seq, event_time, bid_price, bid_size, ask_price, ask_size, bid_ask_spread,
    order_imbalance
FROM quotes WHERE is_complete AND symbol IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, seq DESC) = 1"""

QUOTES_DURING_BARS = """
SELECT bars.seq, bars.symbol, bars.event_time AS bar_start, count(books.seq) AS quotes,
    avg(bid_ask_spread) AS mean_spread, avg(order_imbalance) AS mean_imbalance
FROM bars LEFT JOIN (SELECT * FROM quotes WHERE is_complete) AS books
    ON books.symbol = bars.symbol AND books.event_time >= bars.event_time
        AND books.event_time < bars.event_time + INTERVAL 60 SECOND
WHERE is_valid AND bars.event_time IS NOT NULL GROUP BY 1, 2, 3"""
