"""Read a log as one continuous byte stream while its files are renamed, truncated and recreated.

A *log* is a live file and its rotated files, such as ``job.log.2`` or ``job.log.2024-02-27``, ordered by
modification time. File names are only hints. A position in a log is a ``Cursor``, which identifies
its file by a content fingerprint, and that file is looked up again on every access.

Copy-truncate rotation leaves the same lines in two files until the live one is truncated. This is
indistinguishable from a new file with identical content, so readers wait for the truncation or a timeout.
"""

import hashlib
import os
import re
import time
from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import suppress
from fnmatch import fnmatch
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

from marketlens.shipping import shipped

COPY_TRUNCATE_SECONDS = 10.0
_RETRY_DELAY_SECONDS = 0.05
_FINGERPRINT_BYTES = 4096
_CHUNK_BYTES = 64 * 2**10
_MAX_ATTEMPTS = 50
_LINE_END = re.compile(rb"[\r\n]")
# The suffix added by rotation: a number or date at the end of the file name or before its extension.
_ROTATION_SUFFIX = re.compile(r"[.-]\d[\d_T.-]*$|\.\d[\d_T.-]*(?=\.[A-Za-z]+$)")


class LogFile(NamedTuple):
    """File metadata at listing time. Instances sort from the oldest file to the live one."""

    is_live: bool
    modified: int
    # Tie-breaker for equal modification times: a higher plain rotation number means an older file.
    recency: int
    name: str
    size: int


class Cursor(NamedTuple):
    """A nonzero byte ``position`` in one file of a log.

    ``fingerprint`` hashes the file's first bytes and those just before the position. ``modified`` is a lower
    bound on the file's modification time, and ``twins`` counts older files that also match. ``unread`` is the
    byte count of complete lines remaining at cursor creation, and ``offset`` is the byte offset in the whole log.
    """

    position: int
    fingerprint: str
    modified: int
    twins: int
    unread: int
    offset: int


class FileSplit(NamedTuple):
    """The lines that start within the byte range ``[start, end)`` of a cursor's file."""

    log: str
    cursor: Cursor
    start: int
    end: int

    @property
    def offset(self) -> int:
        """The byte offset of this split in the whole log."""
        return self.cursor.offset - self.cursor.position + self.start


@shipped
class RotatingLogs:
    """Reader for the logs under a folder (a shared path or URI) whose live file names match ``pattern``.

    Copy-truncate rotation is assumed to truncate the live file within ``copy_seconds`` of the copy's last write.
    """

    def __init__(
        self, folder: str, pattern: str, copy_seconds: float = COPY_TRUNCATE_SECONDS
    ):
        self._system, root = fs.FileSystem.from_uri(
            folder if ":/" in folder else os.path.abspath(folder)
        )
        self._root = root.rstrip("/")
        self._pattern = pattern
        self._copy_seconds = copy_seconds
        self._caught_up: dict[str, tuple[Cursor | None, list[LogFile]]] = {}

    def advance(
        self, cursors: dict[str, Cursor], max_bytes: int | None = None
    ) -> tuple[dict[str, Cursor], bool]:
        """Return the cursors advanced past the next lines, and whether the backlog exceeded ``max_bytes``.

        The byte budget is shared evenly across logs. Only changed logs are opened, and logs with no
        remaining files are dropped.
        """

        def count_unread_bytes(log: str, files: list[LogFile]) -> int:
            if self._caught_up.get(log) == (cursors.get(log), files):
                return 0
            if not (
                unread_bytes := sum(
                    end - start
                    for _, start, end in self._unread(files, cursors.get(log))
                )
            ):
                self._caught_up[log] = (cursors.get(log), files)
            return unread_bytes

        def advance_cursor(log: str, files: list[LogFile]) -> Cursor | None:
            old_cursor = cursors.get(log)
            consumed_bytes = 0
            new_location = None
            unread_ranges = self._unread(files, old_cursor)
            for index, start, end in unread_ranges:
                if step := min(shares[log] - consumed_bytes, end - start):
                    consumed_bytes = consumed_bytes + step
                    new_location = (index, start + step, end - start - step)
            if not new_location:
                return old_cursor
            # Count unread bytes lost with a deleted file too, so the loss shows up as a shortfall in ``pieces``.
            base_offset = (
                old_cursor.offset + (0 if unread_ranges[0][1] else old_cursor.unread)
                if old_cursor
                else 0
            )
            return self._cursor(files, *new_location, base_offset + consumed_bytes)

        backlogs = self._steadily(count_unread_bytes, cursors, every_log=True)
        self._caught_up = {
            log: state for log, state in self._caught_up.items() if log in backlogs
        }
        shares = _allocate_fair_shares(backlogs, max_bytes)
        if not shares:
            return cursors, False
        new_cursors = {
            log: cursors.get(log) for log in sorted(backlogs)
        } | self._steadily(advance_cursor, shares)
        return {log: cursor for log, cursor in new_cursors.items() if cursor}, sum(
            shares.values()
        ) < sum(backlogs.values())

    def pieces(
        self, start: dict[str, Cursor], end: dict[str, Cursor]
    ) -> list[FileSplit]:
        """Return splits for the data still available between two sets of cursors, ordered within each log."""

        def plan_splits(log: str, files: list[LogFile]) -> list[FileSplit]:
            (first, start_pos), (last, end_pos) = self._find(
                files, start.get(log)
            ), self._find(files, end[log])
            splits = []
            offset = start[log].offset if log in start else 0
            for index, file in list(enumerate(files))[first : last + 1]:
                split_start = start_pos if index == first else 0
                split_end = end_pos if index == last else file.size
                if split_start < split_end:
                    offset += split_end - split_start
                    splits.append(
                        FileSplit(
                            log,
                            self._cursor(files, index, split_end, 0, offset),
                            split_start,
                            split_end,
                        )
                    )
            return splits

        changed_logs = [log for log in end if end[log] != start.get(log)]
        return [
            split
            for _, splits in sorted(self._steadily(plan_splits, changed_logs).items())
            for split in splits
        ]

    def lines(self, splits: list[FileSplit]) -> dict[FileSplit, list[bytes] | None]:
        """Read each split's lines without terminators, following rotations. A missing file yields ``None``."""

        def read_split(split: FileSplit, files: list[LogFile]) -> list[bytes] | None:
            index, position = self._find(files, split.cursor)
            if not position:
                return None
            with self._open(files[index]) as stream:
                lines = _read_lines_in_range(stream, split.start, split.end)
                if _compute_fingerprint(stream, position) != split.cursor.fingerprint:
                    raise FileNotFoundError(
                        "The file was overwritten while it was open."
                    )
                return lines

        splits_by_log = defaultdict(list)
        for split in splits:
            splits_by_log[split.log].append(split)
        results = self._steadily(
            lambda log, files: {
                split: read_split(split, files) for split in splits_by_log[log]
            },
            splits_by_log,
        )
        return {split: results[split.log][split] for split in splits}

    def _steadily[Result](
        self,
        operation: Callable[[str, list[LogFile]], Result],
        logs: Collection[str],
        every_log: bool = False,
    ) -> dict[str, Result]:
        """Apply ``operation`` to each log's files, retrying any log that was rotated concurrently."""
        results, listing = {}, self._settled_listing(logs, every_log)
        pending = listing.keys() | set(logs)
        for _ in range(_MAX_ATTEMPTS):
            attempt_results = {}
            for log in pending:
                with suppress(FileNotFoundError):
                    attempt_results[log] = operation(log, listing.get(log, []))
            old_listing, listing = listing, self._settled_listing(pending, every_log)
            stable_logs = {
                log
                for log in attempt_results
                if _has_only_grown(old_listing.get(log, []), listing.get(log, []))
            }
            results |= {
                log: attempt_results[log]
                for log in stable_logs
                if not every_log or log in old_listing or log in listing
            }
            if not (pending := pending - stable_logs):
                return results
        raise OSError(
            f"The files of {min(pending)} do not hold still for long enough to be read."
        )

    def _settled_listing(
        self, known_logs: Collection[str], every_log: bool
    ) -> dict[str, list[LogFile]]:
        while any(
            map(
                self._may_be_copying,
                (listing := self._listing(known_logs, every_log)).values(),
            )
        ):
            time.sleep(_RETRY_DELAY_SECONDS)
        return listing

    def _may_be_copying(self, files: list[LogFile]) -> bool:
        """Return whether the newest rotated file was recently modified and matches a prefix of the live file."""
        if len(files) < 2 or not files[-1].is_live:
            return False
        rotated, live = files[-2:]
        if (
            not 0 < rotated.size <= live.size
            or abs(time.time() - rotated.modified / 1e9) >= self._copy_seconds
        ):
            return False
        try:
            with self._open(rotated) as rotated_stream, self._open(live) as live_stream:
                return _compute_fingerprint(
                    rotated_stream, rotated.size
                ) == _compute_fingerprint(live_stream, rotated.size)
        except FileNotFoundError:
            return True

    def _listing(
        self, known_logs: Collection[str], every_log: bool
    ) -> dict[str, list[LogFile]]:
        known_logs = set(known_logs)
        folders = (
            {self._root}
            if every_log
            else {f"{self._root}/{log}".rpartition("/")[0] for log in known_logs}
        )
        selectors = (
            fs.FileSelector(folder, allow_not_found=True, recursive=every_log)
            for folder in folders
        )
        file_infos = (
            info
            for selector in selectors
            for info in self._system.get_file_info(selector)
            if info.is_file
        )
        info_by_name = {
            info.path.removeprefix(f"{self._root}/"): info for info in file_infos
        }
        logs = defaultdict(list)
        for name, info in info_by_name.items():
            suffix = _ROTATION_SUFFIX.search(name)
            log = name[: suffix.start()] + name[suffix.end() :] if suffix else name
            # Treat a name such as worker.1.log as a separate log unless worker.log exists or is already tracked.
            is_standalone = (
                self._matches(name)
                and log not in info_by_name
                and log not in known_logs
            )
            if name in known_logs or is_standalone or not self._matches(log):
                log = name
            if self._matches(log) and (every_log or log in known_logs):
                rotation_number = (
                    int(suffix[0][1:])
                    if suffix and suffix[0][1:].isdigit() and len(suffix[0]) <= 4
                    else 0
                )
                logs[log].append(
                    LogFile(
                        log == name, info.mtime_ns, -rotation_number, name, info.size
                    )
                )
        return {log: sorted(files) for log, files in logs.items()}

    def _matches(self, name: str) -> bool:
        return fnmatch(name.rpartition("/")[2], self._pattern)

    def _find(self, files: list[LogFile], cursor: Cursor | None) -> tuple[int, int]:
        """Resolve a cursor to a file index and position, or to the start of the next file if its own is missing."""
        if cursor is None:
            return 0, 0
        if matching_indexes := [
            index for index, file in enumerate(files) if self._fits(file, cursor)
        ]:
            return matching_indexes[: cursor.twins + 1][-1], cursor.position
        return (
            sum(
                not file.is_live and file.modified <= cursor.modified for file in files
            ),
            0,
        )

    def _fits(self, file: LogFile, cursor: Cursor) -> bool:
        if file.modified < cursor.modified or file.size < cursor.position:
            return False
        with self._open(file) as stream:
            return _compute_fingerprint(stream, cursor.position) == cursor.fingerprint

    def _cursor(
        self,
        files: list[LogFile],
        index: int,
        position: int,
        unread_bytes: int,
        offset: int,
    ) -> Cursor:
        with self._open(files[index]) as stream:
            cursor = Cursor(
                position,
                _compute_fingerprint(stream, position),
                files[index].modified,
                0,
                unread_bytes,
                offset,
            )
        return cursor._replace(
            twins=sum(self._fits(file, cursor) for file in files[:index])
        )

    def _unread(
        self, files: list[LogFile], cursor: Cursor | None
    ) -> list[tuple[int, int, int]]:
        """Return ``(file index, start, end)`` ranges of the complete lines after a cursor.

        An unterminated last line counts as complete once a later file is non-empty.
        """
        first, position = self._find(files, cursor)
        last_nonempty = max(
            (index for index, file in enumerate(files) if file.size), default=-1
        )
        ranges = []
        for index in range(first, last_nonempty + 1):
            start = position if index == first else 0
            end = (
                files[index].size
                if index < last_nonempty
                else self._after_last_line(files[index], start)
            )
            ranges.append((index, start, end))
        return ranges

    def _after_last_line(self, file: LogFile, min_position: int) -> int:
        with self._open(file) as stream:
            for end in range(
                min(file.size, stream.size()), min_position, -_CHUNK_BYTES
            ):
                start = max(min_position, end - _CHUNK_BYTES)
                chunk = stream.read_at(end - start, start)
                if (newline_index := max(chunk.rfind(b"\n"), chunk.rfind(b"\r"))) >= 0:
                    return start + newline_index + 1
        return min_position

    def _open(self, file: LogFile) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._root}/{file.name}")


def _has_only_grown(before: list[LogFile], after: list[LogFile]) -> bool:
    """Return whether two listings refer to the same files. Only the last non-empty file and later ones may grow."""
    closed_count = max(
        (index for index, file in enumerate(before) if file.size), default=0
    )
    is_append_only = all(
        old.name == new.name and old.size <= new.size for old, new in zip(before, after)
    )
    return (
        len(before) == len(after)
        and before[:closed_count] == after[:closed_count]
        and is_append_only
    )


def _allocate_fair_shares(
    backlogs: dict[str, int], max_bytes: int | None
) -> dict[str, int]:
    """Divide the byte budget evenly across backlogs, redistributing any unused share to the larger ones."""
    remaining_bytes = max_bytes or sum(backlogs.values())
    shares = {}
    for rank, log in enumerate(sorted(backlogs, key=lambda log: (backlogs[log], log))):
        shares[log] = min(backlogs[log], remaining_bytes // (len(backlogs) - rank))
        remaining_bytes -= shares[log]
    return {log: share for log, share in shares.items() if share}


def _compute_fingerprint(stream: pa.NativeFile, position: int) -> str:
    length = min(position, _FINGERPRINT_BYTES)
    if stream.size() < position:
        raise FileNotFoundError("The file is no longer the one that was listed.")
    content = stream.read_at(length, 0) + stream.read_at(length, position - length)
    return hashlib.blake2b(content, digest_size=8).hexdigest()


def _read_lines_in_range(stream: pa.NativeFile, start: int, end: int) -> list[bytes]:
    """Read lines starting in ``[start, end)``, looking back one byte to find where the previous split's line ends."""
    read_start = max(start - 1, 0)
    chunks = [stream.read_at(end - read_start, read_start)]
    while not chunks[-1].endswith((b"\r", b"\n")) and (
        chunk := stream.read_at(_CHUNK_BYTES, end)
    ):
        line_end = _LINE_END.search(chunk)
        chunks.append(chunk[: line_end.end()] if line_end else chunk)
        end += len(chunk)
    return b"".join(chunks).splitlines()[bool(start) :]
