"""Explicit schemas for every message and table. Schema inference is never used."""

from dataclasses import dataclass

Fields = dict[str, str]


def ddl(fields: Fields) -> str:
    """Return the fields as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


SEQ = {"seq": "bigint"}
RECEIVED_AT = {"received_at": "timestamp"}

QUOTE = {
    "message_type": "string",
    "symbol": "string",
    "ask_exchange_code": "string",
    "ask_price": "double",
    "ask_size": "int",
    "bid_exchange_code": "string",
    "bid_price": "double",
    "bid_size": "int",
    "timestamp": "string",
}
QUOTE_MEASURES = {"bid_ask_spread": "double", "order_imbalance": "double"}
ENRICHED_QUOTE = QUOTE | QUOTE_MEASURES

OHLCV = {
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume": "double",
}
BAR = {"symbol": "string"} | OHLCV | {"timestamp": "string"}
BAR_TRENDS = {
    "price_volume_sum": "double",
    "total_volume": "double",
    "vwap": "double",
    "prev_close_price": "double",
    "percentage_change": "double",
}

FRAME = SEQ | {"value": "string"} | RECEIVED_AT
TOPIC_RECORD = SEQ | {"topic": "string", "value": "binary"} | RECEIVED_AT
LOG_LINE = {"file": "string", "line_no": "bigint", "line": "string"}
LOG_FILE = {"file": "string", "content": "string", "closed_at": "timestamp"}
WATCHLIST = {
    "list_id": "bigint",
    "quote_symbols": "array<string>",
    "bar_symbols": "array<string>",
}
WATCHLIST_CHANGE = WATCHLIST | {"from_seq": "bigint"}


@dataclass(frozen=True)
class MessageKind:
    """A market data message type, with its wire format and topics."""

    name: str
    tag: str
    wire_keys: dict[str, str]
    fields: Fields
    raw_topic: str
    processed_topic: str

    @property
    def normalized_fields(self) -> Fields:
        """The feed message schema with full field names. Fields that are not decoded default to string."""
        names = ["message_type", *self.wire_keys.values()]
        return {name: self.fields.get(name, "string") for name in names}


# The feed's type tags and short keys, and the default topic names.
QUOTES = MessageKind(
    name="quote",
    tag="q",
    wire_keys={
        "S": "symbol",
        "ax": "ask_exchange_code",
        "ap": "ask_price",
        "as": "ask_size",
        "bx": "bid_exchange_code",
        "bp": "bid_price",
        "bs": "bid_size",
        "t": "timestamp",
        "z": "tape",
    },
    fields=QUOTE,
    raw_topic="symbol_topic",
    processed_topic="visual_topic",
)
BARS = MessageKind(
    name="bar",
    tag="b",
    wire_keys={
        "S": "symbol",
        "o": "open_price",
        "h": "high_price",
        "l": "low_price",
        "c": "close_price",
        "v": "volume",
        "t": "timestamp",
    },
    fields=BAR,
    raw_topic="symbol_topic2",
    processed_topic="visual_topic2",
)
KINDS = (QUOTES, BARS)
