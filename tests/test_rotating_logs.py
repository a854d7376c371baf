"""Tests for tailing logs across rotations. All log text is synthetic.

The reader is called directly, in the same order Spark would call it, so a rotation can occur between any two calls.
"""

import json
import os
import random
from collections import defaultdict
from dataclasses import asdict
from datetime import date, datetime
from itertools import count
from pathlib import Path
from threading import Timer

import pytest

from marketlens.sources.growing_logs import GrowingLogs, LineReader, LogDataLossError
from marketlens.streaming.job import ONCE
from marketlens.streaming.logs import LogArchive
from tests.support import collect_values


class LogWriter:
    """Simulates a job writing a log. Each write gets a later mtime, regardless of file system clock resolution."""

    ticks = count(1_700_000_000)

    def __init__(self, path: Path):
        self.path = path
        path.parent.mkdir(exist_ok=True)

    def write(self, data: bytes, mode: str = "ab") -> None:
        with self.path.open(mode) as file:
            file.write(data)
        os.utime(self.path, (next(self.ticks),) * 2)

    def rotate(self) -> None:
        rotated_files = sorted(
            self.path.parent.glob(f"{self.path.name}.*"),
            key=lambda file: -int(file.suffix[1:]),
        )
        for file in rotated_files:
            file.rename(file.with_suffix(f".{int(file.suffix[1:]) + 1}"))
        self.path.rename(f"{self.path}.1")
        self.write(b"")


class LogTailer:
    """Collects lines per log, using a new reader for each batch to simulate a restart."""

    def __init__(self, log_dir: Path, **settings):
        self.settings = asdict(GrowingLogs(str(log_dir), **settings))
        self.offset = {}
        self.lines = defaultdict(list)

    def batch(self, after_noticing=lambda: None, after_planning=lambda: None) -> bool:
        reader = LineReader(self.settings, {}, self.offset)
        end_offset = json.loads(json.dumps(reader.latestOffset()))
        if end_offset == self.offset:
            return False
        after_noticing()
        partitions = reader.partitions(self.offset, end_offset)
        after_planning()
        rows = [
            row
            for partition in partitions
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]
        assert len({(row["file"], row["place"]) for row in rows}) == len(rows)
        for row in sorted(rows, key=lambda row: row["place"]):
            self.lines[row["file"]].append(row["line"])
        self.offset = end_offset
        return True

    def drain(self) -> dict[str, list[str]]:
        while self.batch():
            pass
        return self.lines


@pytest.mark.parametrize("seed", range(25))
def test_reads_whole_lines_exactly_once_with_interleaved_appends_and_rotations(
    tmp_path, seed
):
    rng = random.Random(seed)
    tailer = LogTailer(
        tmp_path,
        bytes_per_task=rng.randint(5, 60),
        bytes_per_batch=rng.randint(20, 200),
    )
    expected, action_queues = {}, []
    for name, line_ending in {
        "a.log": "\n",
        "b.log": "\r\n",
        "deep/a.log": "\r",
    }.items():
        log, pending = LogWriter(tmp_path / name), []
        # Use few distinct lines so that many files share a prefix or are identical.
        generations = [
            rng.choices(["", "2024 é", "\tat a.b"], k=rng.randint(1, 9))
            for _ in range(12)
        ]
        for lines in generations:
            data = "".join(line + line_ending for line in lines).encode()
            split_at = rng.randint(0, len(data))
            pending += [
                (log.write, data[:split_at]),
                (log.write, data[split_at:]),
                (log.rotate,),
            ]
        expected[name] = sum(generations, [])
        action_queues.append(pending)

    def advance_writers():
        for pending in action_queues:
            for _ in range(min(rng.randint(0, 3), len(pending))):
                action, *args = pending.pop(0)
                action(*args)

    while any(action_queues):
        advance_writers()
        tailer.batch(advance_writers, advance_writers)

    assert tailer.drain() == expected


def test_backlog_is_read_in_bounded_batches_without_starvation(tmp_path):
    LogWriter(tmp_path / "busy.log").write(b"123456789\n" * 100)
    LogWriter(tmp_path / "quiet.log").write(b"123456789\n" * 2)
    tailer = LogTailer(tmp_path, bytes_per_batch=250)
    line_counts = []

    while tailer.batch():
        line_counts.append([len(lines) for lines in tailer.lines.values()])

    assert line_counts == [[23, 2], [48, 2], [73, 2], [98, 2], [100, 2]]


def test_cr_ends_line_immediately_and_split_crlf_adds_no_extra_line(tmp_path):
    log = LogWriter(tmp_path / "job.log")
    tailer = LogTailer(tmp_path)

    log.write(b"a\rb\rc\nd\r")
    assert tailer.drain()["job.log"] == ["a", "b", "c", "d"]
    log.write(b"\n\n\xffe\r\nunfinished")
    assert tailer.drain()["job.log"][4:] == ["", "�e"]


def test_tails_rotated_file_until_new_file_has_data_then_emits_unterminated_line(
    tmp_path,
):
    log = LogWriter(tmp_path / "job.log")
    tailer = LogTailer(tmp_path)
    log.write(b"a\nb")
    log.rotate()

    assert tailer.drain()["job.log"] == ["a"]
    LogWriter(tmp_path / "job.log.1").write(b"c\nd")
    log.write(b"e\n")
    assert tailer.drain()["job.log"] == ["a", "bc", "d", "e"]


def test_overwritten_file_with_same_header_is_read_from_start(tmp_path):
    log = LogWriter(tmp_path / "job.log")
    tailer = LogTailer(tmp_path)
    header = b"=" * 9_000 + b"\n"
    log.write(header + b"first run\n")
    tailer.drain()

    log.write(header + b"the second run\nand more\n", "wb")

    assert tailer.drain()["job.log"][2:] == [
        header.decode().strip(),
        "the second run",
        "and more",
    ]


def test_detects_copytruncate_and_dated_rotation_without_false_matches(tmp_path):
    log = LogWriter(tmp_path / "job.log")
    tailer = LogTailer(tmp_path)
    for name in (
        "job.2024-02-26.log",
        "job.log-20240227",
        "worker.1.log",
        "worker.2.log",
        "job.log.1.gz",
        "job.log",
    ):
        LogWriter(tmp_path / name).write(f"{name}\n".encode())
    tailer.drain()

    log.write(b"unread\n")
    LogWriter(tmp_path / "job.log.2024-02-28").write(log.path.read_bytes())
    log.write(b"anew\n", "wb")

    assert tailer.drain() == {
        "job.log": [
            "job.2024-02-26.log",
            "job.log-20240227",
            "job.log",
            "unread",
            "anew",
        ],
        "worker.1.log": ["worker.1.log"],
        "worker.2.log": ["worker.2.log"],
    }
    assert len(tailer.offset) == 3


@pytest.mark.parametrize(
    "moment", ["between_batches", "after_noticing", "after_planning"]
)
@pytest.mark.parametrize("copied_bytes", [3, 8, 12, 17])
def test_batch_during_copytruncate_reads_each_line_once(tmp_path, moment, copied_bytes):
    log_path = tmp_path / "job.log"
    copy_path = tmp_path / "job.log.1"
    tailer = LogTailer(tmp_path, bytes_per_batch=7)
    data = b"read\nunread\nmore\n"
    log_path.write_bytes(data[:5])
    tailer.drain()
    log_path.write_bytes(data)

    def finish_rotation():
        with copy_path.open("ab") as file:
            file.write(data[copied_bytes:])
        log_path.write_bytes(b"anew\n")

    def start_rotation():
        copy_path.write_bytes(data[:copied_bytes])
        finish_timer.start()

    finish_timer = Timer(0.2, finish_rotation)
    if moment == "between_batches":
        start_rotation()
    else:
        tailer.batch(**{moment: start_rotation})
    tailer.drain()
    finish_timer.join()

    assert tailer.drain() == {"job.log": ["read", "unread", "more", "anew"]}


def test_suspected_copy_is_read_after_truncation_wait_times_out(tmp_path):
    (tmp_path / "job.log.1").write_bytes(b"same\n")
    (tmp_path / "job.log").write_bytes(b"same\nother\n")

    assert LogTailer(tmp_path, copy_seconds=0.2).drain() == {
        "job.log": ["same", "same", "other"]
    }


@pytest.mark.parametrize(
    "moment", ["between_batches", "after_noticing", "after_planning"]
)
@pytest.mark.parametrize("fail_on_loss", [False, True])
def test_data_loss_is_raised_or_logged(tmp_path, caplog, moment, fail_on_loss):
    log = LogWriter(tmp_path / "job.log")
    tailer = LogTailer(tmp_path, bytes_per_batch=5, fail_on_loss=fail_on_loss)
    log.write(b"read\ngone\n")
    tailer.batch()

    def truncate_and_drain():
        if moment == "between_batches":
            log.write(b"new\n", "wb")
        else:
            tailer.batch(**{moment: lambda: log.write(b"new\n", "wb")})
        return tailer.drain()

    if fail_on_loss:
        with pytest.raises(LogDataLossError, match="bytes of job.log"):
            truncate_and_drain()
    else:
        assert (
            truncate_and_drain() == {"job.log": ["read", "new"]}
            and "5 bytes of job.log" in caplog.text
        )


def test_archives_whole_records_once_by_day_across_rotation_and_batch_retry(
    spark, tmp_path
):
    log = LogWriter(tmp_path / "logs/job.log")
    output_dir = tmp_path / "out"
    source = GrowingLogs(str(log.path.parent), bytes_per_batch=80, fail_on_loss=True)
    error = "2024-02-27 23:59:59,500 ERROR Task:7 - failed"
    info = "2024-02-28 00:00:00,000 INFO  Job:? - é"

    def run() -> LogArchive:
        archive = LogArchive(spark, str(output_dir), name="shipped_logs")
        archive.start(source, ONCE).wait()
        return archive

    log.write(f"stray\r\n{error}\r\n\tat a\r\n".encode())
    run().flush()
    for commit in output_dir.glob("checkpoint/batches/commits/*"):
        commit.unlink()
    log.rotate()
    log.write(f"\tat b\r\n{info}\r\n{info}\r\n".encode())
    archive = run()

    assert archive.table.next_batch() == 3 and archive.table.read().count() == 3
    archive.flush()
    failed_at = datetime(2024, 2, 27, 23, 59, 59, 500_000)
    assert collect_values(
        spark.table("shipped_logs"), *archive.table.fields, order="first_line"
    ) == [
        ("job.log", 1, 1, None, None, "stray", None),
        (
            "job.log",
            2,
            3,
            failed_at,
            "ERROR",
            f"{error}\n\tat a\n\tat b",
            date(2024, 2, 27),
        ),
        *[
            ("job.log", line, 1, datetime(2024, 2, 28), "INFO", info, date(2024, 2, 28))
            for line in (5, 6)
        ],
    ]
    assert (
        len(
            {partition.name for partition in output_dir.glob("archive/batches=*/day=*")}
        )
        == 3
    )
