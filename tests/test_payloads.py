"""Tests for payload and frame parsing. All JSON is synthetic, and much of it is intentionally malformed."""

import json

from marketlens.operators import frames, payloads
from marketlens.schemas import BARS, FRAME, QUOTE, QUOTES, TOPIC_RECORD
from tests.support import quotes_table, table, collect_values

WIRE_QUOTE = {
    "T": "q",
    "S": "A",
    "ax": "V",
    "ap": 2.5,
    "as": 3,
    "bx": "N",
    "bp": 2,
    "bs": 1,
}
WIRE_QUOTE |= {"t": "now", "z": "C"}
WIRE_BAR = {
    "T": "b",
    "S": "A",
    "o": 1,
    "h": 2,
    "l": 0.5,
    "c": 1.5,
    "v": 100,
    "t": "now",
}


def records(spark, values):
    return table(
        spark, TOPIC_RECORD, [{"seq": seq, "value": v} for seq, v in enumerate(values)]
    )


def make_frames_df(spark, values):
    texts = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    return table(
        spark, FRAME, [{"seq": seq, "value": text} for seq, text in enumerate(texts)]
    )


def test_decode_and_classify_agree_on_payload_status(spark):
    cases = {
        b'{"symbol": "A"}': "object",
        b' {"symbol": "A", "ask_size": "x"}\n': "object",
        b'[{"symbol": "A"}]': "not_object",
        b"null": "not_object",
        b'"{}"': "not_object",
        b'{"symbol": "A"': "malformed",
        b'{"symbol": "A", "deep": {"cut": [1': "malformed",
        b'{"symbol": "A"} and more': "malformed",
        b'{"symbol": "A"}, {"symbol": "B"}': "malformed",
        b'{"symbol": "A"}]}': "malformed",
        b'{"symbol":"A"},"end"': "malformed",
        b'{"symbol":"A"},null]} x': "malformed",
        b'{"symbol":"A"},{}],"items":[{"symbol":"A"}': "malformed",
        b"{'symbol': 'A'}": "malformed",
        b'{"symbol": "A", "ask_price": NaN}': "malformed",
        b'{"symbol": "\xff"}': "malformed",
        b"": "malformed",
        None: "malformed",
    }
    df = records(spark, cases)

    assert collect_values(payloads.classify_payloads(df), "status") == list(
        cases.values()
    )
    assert collect_values(payloads.decode(df, QUOTE), "payload_status", "symbol") == [
        (status, "A" if status == "object" else None) for status in cases.values()
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    sizes = [
        "7",
        '"7"',
        "2.5",
        "7.0",
        "true",
        "4294967296",
        "[7]",
        '{"ask_price": 9}',
        "null",
    ]
    df = records(
        spark, [f'{{"ask_size": {size}, "ask_price": 2}}'.encode() for size in sizes]
    )

    decoded = collect_values(payloads.decode_quotes(df), "ask_size", "ask_price")

    assert decoded == [(7, 2.0)] + [(None, 2.0)] * (len(sizes) - 1)


def test_encode_omits_nulls_and_preserves_strings(spark):
    nulls = dict.fromkeys(QUOTE)
    df = quotes_table(
        spark, [nulls, nulls | {"symbol": ' é"📉', "timestamp": "", "ask_size": 0}]
    )

    actual = [
        json.loads(value)
        for value in collect_values(payloads.encode(df, QUOTE), "value")
    ]

    assert actual == [{}, {"symbol": ' é"📉', "timestamp": "", "ask_size": 0}]


def test_explode_frames_respects_first_only(spark):
    df = make_frames_df(
        spark, [[WIRE_QUOTE, WIRE_BAR], [None, 7, WIRE_QUOTE], [], WIRE_QUOTE]
    )

    def collect_routed(first_only):
        routed_df = frames.route(frames.explode_frames(df, first_only))
        return sorted(collect_values(routed_df, "seq", "pos", "kind"))

    assert collect_routed(first_only=True) == [(0, 0, "quote")]
    assert collect_routed(first_only=False) == [
        (0, 0, "quote"),
        (0, 1, "bar"),
        (1, 2, "quote"),
    ]


def test_raw_topic_payloads_preserve_original_values(spark):
    df = make_frames_df(
        spark, [[WIRE_QUOTE | {"bp": None, "ap": "2.5", "as": 2.0}], [WIRE_BAR]]
    )
    messages_df = frames.explode_frames(df, first_only=True)

    [quote], [bar] = (
        collect_values(frames.build_raw_topic_messages(messages_df, kind), "value")
        for kind in (QUOTES, BARS)
    )

    quote = json.loads(quote)
    assert list(quote) == [*QUOTES.normalized_fields, "random"]
    assert (quote["bid_price"], quote["ask_price"], repr(quote["ask_size"])) == (
        None,
        "2.5",
        "2.0",
    )
    assert json.loads(bar) == dict(zip(BARS.normalized_fields, WIRE_BAR.values()))


def test_rejected_frames_include_rejection_reason(spark):
    incomplete_quote = {
        key: value for key, value in WIRE_QUOTE.items() if key not in ("t", "S")
    }
    cases = [
        (None, ("malformed", None)),
        ('[{"T":', ("malformed", None)),
        ("null", ("not_array", None)),
        (WIRE_QUOTE, ("not_array", None)),
        ([], ("empty_array", None)),
        ([None, WIRE_QUOTE], ("other_type", None)),
        ([WIRE_QUOTE | {"T": "Q"}], ("other_type", None)),
        ([incomplete_quote, WIRE_QUOTE], ("missing_keys", "S,t")),
    ]
    df = make_frames_df(
        spark, [frame for frame, _ in cases] + [[WIRE_BAR | {"v": None}]]
    )

    assert collect_values(
        frames.find_rejected_frames(df), "reason", "missing_keys"
    ) == [reason for _, reason in cases]
