"""A small synthetic capture that covers edge cases.

All data is generated for the tests, and much of it is deliberately corrupted. It is skewed: one symbol and
one log file hold a third of the rows. Sequence numbers include negative, dense and sparse ranges, timestamps
tie and span midnight, and line numbers have gaps, so that every kind of block boundary is crossed.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from marketlens.schemas import BARS, QUOTES
from marketlens.sources.captures import TABLE_SCHEMAS, table_path
from tests.support import ARROW_TYPES

START = datetime(2024, 2, 28, 23, 20, tzinfo=UTC)
SYMBOLS = ["ZORVAX"] * 5 + [
    "AB.C",
    "zorvax",
    "ZORVAX ",
    "",
    None,
    "É/=%" + "LONG" * 80,
    "123",
    "B",
]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2024-02-30T10:00:00Z",
    "2024-02-29T00:10:00",
    "2024-02-29T24:00:00Z",
]
BAD_JSON = [
    "",
    " ",
    "null",
    "42",
    '"ping"',
    "[]",
    "{}",
    "heartbeat",
    "{'a': 1}",
    '{"a": 1} x',
    "1,2",
]
WRONG_TYPE_VALUES = ["12.5", "NaN", "", True, 2.5, 2.0, 2**32, [1], {"a": 1}, None]


def write_table(rows: list[dict], name: str, path: str) -> None:
    """Write rows as one Parquet file with the schema of a captured table."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[type_name]
            for column, type_name in TABLE_SCHEMAS[name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_capture(tables: dict[str, list[dict]], folder: str) -> str:
    """Write a capture in shuffled row order. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        write_table(
            random.Random(0).sample(rows, len(rows)), name, table_path(folder, name)
        )
    return folder


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all capture tables, with rows in arrival order."""
    generator = _CaptureGenerator(seed)
    lines_by_file = {
        f"job-{index}/out.log": generator.log(150 if index == 0 else 50)
        for index in range(6)
    }
    return {
        "quote_ticks": generator.arrivals(generator.resent(generator.quote, 3000)),
        "minute_bars": generator.arrivals(generator.resent(generator.bar, 1500)),
        "feed_frames": generator.arrivals(
            [{"value": generator.frame()} for _ in range(500)]
        ),
        "quote_topic": generator.arrivals(
            [generator.record(QUOTES, generator.quote()) for _ in range(500)]
        ),
        "bar_topic": generator.arrivals(
            [generator.record(BARS, generator.bar()) for _ in range(500)]
        ),
        "watchlists": [
            {
                "list_id": 1,
                "quote_symbols": ["ZORVAX", "ZORVAX", None, ""],
                "bar_symbols": None,
            },
            {
                "list_id": 1,
                "quote_symbols": ["ZORVAX", "ZORVAX", None, ""],
                "bar_symbols": None,
            },
            {
                "list_id": 2,
                "quote_symbols": ["ZORVAX", "ab.c"],
                "bar_symbols": ["B", "MUTE"],
            },
            {"list_id": 3, "quote_symbols": [], "bar_symbols": ["123"]},
        ],
        "log_lines": [
            row
            for file, lines in lines_by_file.items()
            for row in generator.numbered(file, lines)
        ],
        "log_files": generator.rolled(lines_by_file),
    }


class _CaptureGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def rarely(self, edge_cases: list, default, probability: float = 0.04):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def moment(self, minutes: int = 80) -> datetime:
        seconds = self.pick(0, 0, 30, self.random.randrange(60))
        micros = self.pick(0, 0, self.random.randrange(10**6))
        return START + timedelta(
            0, seconds, micros, minutes=self.random.randrange(minutes)
        )

    def spelled(self, time: datetime) -> str | None:
        iso_seconds = time.strftime("%Y-%m-%dT%H:%M:%S")
        eastern = (time - timedelta(hours=5)).strftime("%Y-%m-%dT%H:%M:%S.%f-05:00")
        text = self.pick(
            f"{iso_seconds}.{time:%f}Z",
            f"{iso_seconds}.{time:%f}999Z",
            f"{iso_seconds}Z",
            eastern,
        )
        return self.rarely([*BAD_TIMES, text + "\n", "1969-12-31T23:59:30.5Z"], text)

    def price(self) -> float | None:
        return self.rarely(
            [None, 0.0, -5.0, 9999.0], 100 + self.random.randrange(12) / 4, 0.03
        )

    def quote(self) -> dict:
        def generate_size():
            return self.rarely([None, 0, -3, 2**31 - 1], self.random.randrange(4))

        return {
            "message_type": self.rarely([None], "q"),
            "symbol": self.pick(*SYMBOLS),
            "ask_exchange_code": self.pick("V", "N", " ", None),
            "ask_price": self.price(),
            "ask_size": generate_size(),
            "bid_exchange_code": self.pick("V", "", None),
            "bid_price": self.price(),
            "bid_size": generate_size(),
            "timestamp": self.spelled(self.moment()),
        }

    def bar(self) -> dict:
        time = self.moment()
        minute_start = time.replace(second=0, microsecond=0)
        volume = self.rarely(
            [None, 0.0, -100.0, 0.5, 3e4], float(self.pick(100, 200, 300)), 0.1
        )
        return {
            "symbol": self.pick(*SYMBOLS),
            **{
                f"{prefix}_price": self.price()
                for prefix in ("open", "high", "low", "close")
            },
            "volume": volume,
            "timestamp": self.spelled(self.rarely([time], minute_start, 0.15)),
        }

    def resent(self, make_row, count: int) -> list[dict]:
        rows = [make_row()]
        while len(rows) < count:
            rows.append(
                self.rarely(
                    [rows[0], self.pick(*rows), dict.fromkeys(rows[0])], make_row(), 0.2
                )
            )
        return rows

    def arrivals(self, rows: list[dict]) -> list[dict]:
        seq, sequenced_rows = -(2**45), []
        for row in rows:
            seq += self.rarely([2**21, 2**23, 2**42], self.pick(1, 1, 1000), 0.05)
            sequenced_rows.append({"seq": seq, **row, "received_at": self.moment(200)})
        return sequenced_rows

    def damaged(self, message: dict, numeric_keys: list[str]) -> dict:
        message = message | self.rarely(
            [{self.pick(*numeric_keys): self.pick(*WRONG_TYPE_VALUES)}], {}, 0.15
        )
        message.pop(self.rarely(list(message), None, 0.08), None)
        return message | self.rarely(
            [{"extra": {"symbol": "X", "hops": [1, None]}}], {}
        )

    def record(self, kind, fields: dict) -> dict:
        numeric_keys = [
            name for name, type_name in kind.fields.items() if type_name != "string"
        ]
        text = json.dumps(
            self.damaged(fields, numeric_keys), ensure_ascii=self.pick(True, False)
        )
        malformed = [
            *BAD_JSON,
            text[: len(text) // 2],
            text[:-1],
            f"[{text}]",
            text + text,
            f" {text}\n",
        ]
        value = self.rarely(malformed, text, 0.12).encode()
        invalid_utf8 = [None, b"\x1f\x8b\xfe", b'{"symbol": "\xff"}']
        return {
            "topic": kind.raw_topic,
            "value": self.rarely(invalid_utf8, value, 0.02),
        }

    def message(self):
        kind, fields = self.pick(
            (QUOTES, self.quote() | {"tape": "C"}), (BARS, self.bar())
        )
        wire_fields = {"T": kind.tag} | {
            key: fields[name] for key, name in kind.wire_keys.items()
        }
        numeric_keys = [
            key
            for key, name in kind.wire_keys.items()
            if kind.fields.get(name, "string") != "string"
        ]
        message = self.damaged(
            wire_fields | ({"c": ["R"]} if kind is QUOTES else {}), numeric_keys
        )
        invalid_messages = [
            None,
            7,
            [message],
            json.dumps(message),
            {},
            {"T": None},
            message | {"T": "Q"},
        ]
        return self.rarely(invalid_messages, message, 0.1)

    def frame(self) -> str | None:
        messages = [self.message() for _ in range(self.pick(1, 1, 2, 5))]
        text = json.dumps(messages, indent=self.pick(None, 1))
        malformed = [
            *BAD_JSON,
            None,
            text[:-1],
            text[:30],
            text + "]",
            json.dumps(messages[0]),
        ]
        return self.rarely(malformed, text, 0.1)

    def report(self, time: datetime) -> str:
        def generate_offsets():
            offset = self.pick(0, 10, 10, 20)
            multi_topic = {
                "symbol_topic": {"0": offset, "1": None},
                "other": {"3": 2**40},
            }
            return self.rarely(
                [None, 81, {"logOffset": 3}, multi_topic],
                {"symbol_topic": {"0": offset}},
                0.2,
            )

        def drop_random_fields(fields: dict) -> dict:
            return {
                name: value
                for name, value in fields.items()
                if self.random.random() > 0.05
            }

        rates = {
            "numInputRows": self.pick(0, 5, 40, 90),
            "inputRowsPerSecond": self.pick(0, 2.5),
        }
        rates["processedRowsPerSecond"] = 1e3 / 3
        lag = self.pick("0", "0", "7", "2.5e2", "unknown", "NaN")
        lags = {f"{stat}OffsetsBehindLatest": lag for stat in ("avg", "max", "min")}
        source = {
            "description": "Source {a}",
            **rates,
            "metrics": drop_random_fields(lags),
        }
        source |= {
            f"{prefix}Offset": generate_offsets()
            for prefix in ("start", "end", "latest")
        }
        durations = {
            "addBatch": self.pick(0, 30, None),
            "walCommit": 0,
            "newPhase": self.pick(0, 4),
        }
        durations["triggerExecution"] = self.pick(
            0, 1000, 30_000, self.random.randrange(10**6)
        )
        report = {
            "id": self.pick("a", "a", "b", None),
            "runId": self.pick("r1", "r2", None),
        }
        report |= {"batchId": self.pick(1, 2), "timestamp": self.spelled(time), **rates}
        report |= {
            "durationMs": drop_random_fields(durations),
            "note": self.rarely(["ERROR"], ""),
        }
        report["sources"] = [
            drop_random_fields(source) for _ in range(self.pick(0, 1, 1, 1, 2))
        ]
        text = json.dumps(drop_random_fields(report), indent=self.pick(None, 0))
        return self.rarely(
            ["(withheld)", text[:-1], text[:90], text + " and {more}"], text, 0.12
        )

    def log(self, num_records: int) -> list[str]:
        entries = [self.pick("\tat cut.off.Trace(ERROR)", "", "2024 is no header")]
        for _ in range(num_records):
            time = self.moment(3).replace(microsecond=self.pick(0, 0, 500_000))
            timestamp = self.rarely(
                ["2024-02-30 10:00:00,000"], f"{time:%Y-%m-%d %H:%M:%S,%f}"[:-3]
            )
            trace = "\na.b.Outer$1Exception: x\n\tat a.b\n\nCaused by: c.RootError\nNoException here"
            entry = self.pick(
                *[
                    f"INFO  Runner:57 - Streaming query made progress: {self.report(time)}"
                ]
                * 5,
                "ERROR Task:9 - failed" + self.pick("", trace, "\nc.RootError"),
                "WARN  Task:? - slow - very  ",
                "WARN Task:3 - again after ERROR",
                "INFO  Loader:1 - WARNING: Ω📉\n2023-01-01 00:00:00,000 INFO  Old:1 - stray",
                "INFO  Loader:1 - on error {retry} \x0b",
                "WARN  two words:1 - no header",
            )
            entries += [f"{timestamp} {entry}"] * self.pick(1, 1, 1, 2)
        return "\n".join(entries).split("\n")

    def numbered(self, file: str, lines: list[str]) -> list[dict]:
        line_no, rows = 0, []
        for line in lines:
            line_no += self.rarely([2**16, 2**20], 1, 0.05)
            rows.append({"file": file, "line_no": line_no, "line": line})
        return rows

    def rolled(self, lines_by_file: dict[str, list[str]]) -> list[dict]:
        newlines = ["\n", "\r\n", "\r"] * 2
        contents = [
            eol.join(lines) + self.pick("", eol, eol * 2)
            for eol, lines in zip(newlines, lines_by_file.values())
        ]
        contents += [contents[1], None, "", "\n", "WARN"]
        return [
            {
                "file": f"roll/{index}.log",
                "content": content,
                "closed_at": START + timedelta(index),
            }
            for index, content in enumerate(contents)
        ]
