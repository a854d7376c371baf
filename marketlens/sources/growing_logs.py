"""Streaming source that tails log files while they are being written and rotated.

Spark's file source reads each file only once, so it misses appended lines. This source's offsets hold one
cursor per log (see ``rotation``). Each micro-batch covers a bounded byte range between two offsets, packed
into evenly sized tasks to avoid both skew from one large backlog and overhead from many small files. Tasks
identify files by content at read time, so no lines are lost regardless of when a rotation happens.

Files must be UTF-8, with LF, CRLF or CR line endings. The ``file`` column is the name of the log's active
file, even for lines read from a rotated file, and ``place`` orders the lines within a log.
"""

import json
import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from marketlens.shipping import shipped
from marketlens.sources import files
from marketlens.sources.rotation import (
    COPY_TRUNCATE_SECONDS,
    Cursor,
    FileSplit,
    RotatingLogs,
)

# Below this size, task startup overhead exceeds processing time.
_MIN_TASK_BYTES = 2**20


class LogDataLossError(OSError):
    """A log file was deleted or truncated before lines known to be in it were read."""


@dataclass(frozen=True)
class GrowingLogs:
    """Tails the logs under ``path`` (a shared folder or URI) whose active file names match ``pattern``.

    Each micro-batch reads the lines that start within at most ``bytes_per_batch`` bytes. Lines lost before they
    are read fail the job if ``fail_on_loss`` is set, and are otherwise skipped with a warning. During copytruncate
    rotation, a batch waits for the active file to be truncated, up to ``copy_seconds`` after the copy's last write.
    """

    path: str
    pattern: str = "*.log"
    bytes_per_task: int = 32 * 2**20
    bytes_per_batch: int = 8 * 2**30
    fail_on_loss: bool = False
    copy_seconds: float = COPY_TRUNCATE_SECONDS

    def read_stream(
        self,
        spark: SparkSession,
        checkpoint_path: str,
        from_end: bool = False,
        once: bool = False,
    ) -> DataFrame:
        """Stream complete lines as ``(file, place, line)`` for the query that uses ``checkpoint_path``.

        ``from_end`` skips lines that already exist when the query first starts. With ``once``, the offset
        stops advancing after the first micro-batch that clears the backlog.
        """
        initial_offset_path = f"{checkpoint_path}-origin.json"
        if not files.exists(spark, initial_offset_path):
            initial_cursors = (
                RotatingLogs(self.path, self.pattern, self.copy_seconds).advance({})[0]
                if from_end
                else {}
            )
            files.create_text(spark, initial_offset_path, json.dumps(initial_cursors))
        initial_offset = files.read_text(spark, initial_offset_path)
        spark.dataSource.register(_LineSource)
        options = {
            "settings": json.dumps(asdict(self)),
            "origin": initial_offset,
            "planned": _read_last_offset(spark, checkpoint_path) or initial_offset,
            "cores": spark.sparkContext.defaultParallelism,
            "once": once,
        }
        reader = spark.readStream.format(_LineSource.name()).schema(
            "file string, place bigint, line string"
        )
        return reader.options(**options).load()


class LineReader(DataSourceStreamReader):
    """Plans micro-batches on the driver, resuming from the last ``planned`` offset, and reads them on executors.

    ``settings`` holds the fields of a ``GrowingLogs``.
    """

    def __init__(
        self,
        settings: dict,
        origin: dict,
        planned: dict,
        cores: int = 1,
        once: bool = False,
    ):
        self.logs = RotatingLogs(
            settings["path"], settings["pattern"], settings["copy_seconds"]
        )
        self.settings = settings
        self.origin = origin
        self.planned = planned
        self.cores = cores
        self.once = once
        self._final: dict | None = None

    def initialOffset(self) -> dict:
        return self.origin

    def latestOffset(self) -> dict:
        if self._final is not None:
            return self._final
        cursors, has_backlog = self.logs.advance(
            _parse_cursors(self.planned), self.settings["bytes_per_batch"]
        )
        if self.once and not has_backlog:
            self._final = cursors
        return cursors

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self.planned, start, end = end, _parse_cursors(start), _parse_cursors(end)
        splits = self.logs.pieces(start, end)
        missing_bytes = Counter(
            {
                log: end[log].offset - (start[log].offset if log in start else 0)
                for log in end
            }
        )
        task_bytes = max(math.ceil(missing_bytes.total() / self.cores), _MIN_TASK_BYTES)
        for split in splits:
            missing_bytes[split.log] -= split.end - split.start
        for log, lost_bytes in (+missing_bytes).items():
            self._report_loss(log, lost_bytes)
        return [
            InputPartition(task)
            for task in _pack_into_tasks(
                splits, min(task_bytes, self.settings["bytes_per_task"])
            )
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        splits = [
            FileSplit(log, Cursor(*cursor), start, end)
            for log, cursor, start, end in partition.value
        ]
        for split, lines in self.logs.lines(splits).items():
            if lines is None:
                self._report_loss(split.log, split.end - split.start)
            elif lines:
                decoded_lines = b"\n".join(lines).decode(errors="replace").split("\n")
                positions = split.offset + np.arange(len(lines))
                yield pa.record_batch(
                    {
                        "file": pa.repeat(split.log, len(lines)),
                        "place": positions,
                        "line": decoded_lines,
                    }
                )

    def _report_loss(self, log: str, lost_bytes: int) -> None:
        message = f"{lost_bytes} bytes of {log} were removed or overwritten before they could be read."
        if self.settings["fail_on_loss"]:
            raise LogDataLossError(message)
        logging.getLogger(__name__).warning(message)


def _parse_cursors(offset: dict) -> dict[str, Cursor]:
    return {log: Cursor(*cursor) for log, cursor in offset.items()}


def _pack_into_tasks(splits: list[FileSplit], task_bytes: int) -> list[list[tuple]]:
    """Slice and pack splits into tasks of up to ``task_bytes``, as plain tuples. Returns at least one task."""
    tasks, remaining_bytes = [[]], task_bytes
    for log, cursor, start, end in splits:
        while start < end:
            if not remaining_bytes:
                tasks.append([])
                remaining_bytes = task_bytes
            chunk_bytes = min(remaining_bytes, end - start)
            tasks[-1].append((log, tuple(cursor), start, start + chunk_bytes))
            start = start + chunk_bytes
            remaining_bytes = remaining_bytes - chunk_bytes
    return tasks


def _read_last_offset(spark: SparkSession, checkpoint_path: str) -> str | None:
    """Read the last line of the latest offset log entry, since Spark does not give a restarted source its offset."""
    batch_ids = [
        int(name)
        for name in files.list_folder(spark, f"{checkpoint_path}/offsets")
        if name.isdigit()
    ]
    return (
        files.read_text(
            spark, f"{checkpoint_path}/offsets/{max(batch_ids)}"
        ).splitlines()[-1]
        if batch_ids
        else None
    )


@shipped
class _LineSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "marketlens_growing_logs"

    def streamReader(self, schema) -> LineReader:
        option_names = ("settings", "origin", "planned", "cores", "once")
        return LineReader(*(json.loads(self.options[name]) for name in option_names))
