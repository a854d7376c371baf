"""Read stored messages by ``seq`` or time range, skipping files outside the range.

Each batch published to a folder topic is stored in a directory named after its *extent*: the message count
and the min and max ``seq`` and arrival time. The directory listing therefore acts as an index that is always
consistent with the topic. Extents of externally written files are computed by scanning those two columns.
"""

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.clock import DAY
from marketlens.operators.running import with_position

_EXTENT_NAME_TEMPLATE = "messages{}_seq{}_{}_at{}_{}"
_EXTENT_FOLDER_PATTERN = re.compile(
    ".*/" + _EXTENT_NAME_TEMPLATE.replace("{}", r"(-?\d+)")
)


class Extent(NamedTuple):
    """A message count with inclusive ``seq`` and time bounds. Times are microseconds since the Unix epoch."""

    messages: int
    first_seq: int
    last_seq: int
    first_at: int
    last_at: int

    @staticmethod
    def aggregates(predicate: Column | bool = True) -> list[Column]:
        """Return aggregates for the extent of messages matching ``predicate``. Null times count as unbounded."""
        predicate, micros = F.lit(predicate), F.unix_micros("received_at")
        seq = F.when(predicate, F.col("seq"))
        earliest, latest = (
            F.when(predicate, F.coalesce(micros, F.lit(bound)))
            for bound in (-(2**63), 2**63 - 1)
        )
        return [
            F.count(F.when(predicate, 1)),
            F.min(seq),
            F.max(seq),
            F.min(earliest),
            F.max(latest),
        ]

    def folder_name(self) -> str:
        """Return the directory name that encodes this extent."""
        return _EXTENT_NAME_TEMPLATE.format(*self)


class BacklogPart(NamedTuple):
    """A file or directory of messages, with its extent."""

    path: str
    extent: Extent


@dataclass(frozen=True)
class Stretch:
    """A half-open range of ``seq`` and arrival time. Any bound may be None, meaning unbounded.

    Times are microseconds since the Unix epoch.
    """

    from_seq: int | None = None
    until_seq: int | None = None
    since: int | None = None
    until: int | None = None

    @classmethod
    def of_day(cls, day: date) -> "Stretch":
        """Return the arrival time range for a UTC day."""
        midnight = (day - date(1970, 1, 1)).days * DAY
        return cls(since=midnight, until=midnight + DAY)

    def overlaps(self, extent: Extent) -> bool:
        """Return whether the extent overlaps this range."""
        lower_bounds = ((self.from_seq, extent.last_seq), (self.since, extent.last_at))
        upper_bounds = (
            (self.until_seq, extent.first_seq),
            (self.until, extent.first_at),
        )
        meets_lower_bounds = all(
            start is None or start <= last for start, last in lower_bounds
        )
        return meets_lower_bounds and all(
            end is None or first < end for end, first in upper_bounds
        )

    def condition(self) -> Column:
        """Return a filter for this range that supports Parquet predicate pushdown."""
        predicates = [F.lit(True)]
        for column, bounds, to_literal in (
            (F.col("seq"), (self.from_seq, self.until_seq), F.lit),
            (
                F.col("received_at"),
                (self.since, self.until),
                lambda micros: F.timestamp_micros(F.lit(micros)),
            ),
        ):
            comparisons = zip((operator.ge, operator.lt), bounds)
            predicates += [
                compare(column, to_literal(bound))
                for compare, bound in comparisons
                if bound is not None
            ]
        return reduce(operator.and_, predicates)


class BacklogSlice(NamedTuple):
    """A batch of consecutive backlog messages. ``after`` is the last ``seq`` of the previous slice, if any."""

    messages: int
    first_seq: int
    last_seq: int
    after: int | None


class Backlog:
    """Pending messages stored in ``parts`` and loaded as a DataFrame by ``read``."""

    def __init__(
        self, parts: Iterable[BacklogPart], read: Callable[[list[str]], DataFrame]
    ):
        self._parts = sorted(parts, key=lambda part: part.extent.first_seq)
        self._read = read
        self.messages = sum(part.extent.messages for part in self._parts)
        self.first_seq = min(
            (part.extent.first_seq for part in self._parts), default=None
        )
        self.last_seq = max(
            (part.extent.last_seq for part in self._parts), default=None
        )

    @classmethod
    def of_table(cls, df: DataFrame) -> "Backlog":
        """Create a backlog from a DataFrame with ``seq``. It is read once per slice, so cache it if expensive."""
        extent = Extent(*df.agg(F.count("*"), F.min("seq"), F.max("seq")).first(), 0, 0)
        return cls([BacklogPart("", extent)] if extent.messages else [], lambda _: df)

    @classmethod
    def of_files(
        cls,
        paths: Iterable[str],
        read: Callable[[list[str]], DataFrame],
        ranges: Sequence[Stretch] | None = None,
    ) -> "Backlog":
        """Create a backlog from files, optionally filtered to ``ranges``. Published batches must be complete."""
        batch_extents, external_paths = {}, []
        for path in paths:
            if match := _EXTENT_FOLDER_PATTERN.fullmatch(
                folder := path.rpartition("/")[0]
            ):
                batch_extents[folder] = Extent(*map(int, match.groups()))
            else:
                external_paths.append(path)
        if ranges is None:
            return cls(
                [
                    *map(BacklogPart._make, batch_extents.items()),
                    *_compute_extents(external_paths, read),
                ],
                read,
            )

        def read_filtered(paths: list[str]) -> DataFrame:
            return read(paths).filter(in_any_range(ranges))

        matching_folders = [
            folder
            for folder, extent in batch_extents.items()
            if any(r.overlaps(extent) for r in ranges)
        ]
        return cls(
            _compute_extents(matching_folders + external_paths, read_filtered),
            read_filtered,
        )

    def cuts(
        self, size: int, completed_slices: int = 0, after_seq: int | None = None
    ) -> Iterator[BacklogSlice]:
        """Yield slices of exactly ``size`` messages in ``seq`` order. The last slice may be smaller.

        Most boundaries come from extents. When one falls inside parts, only their ``seq`` column is read, lazily.
        To resume, pass the number of ``completed_slices`` and the last ``seq`` they covered as ``after_seq``.
        """
        boundaries = self._edges(size, completed_slices * size)
        for start in range(completed_slices * size, self.messages, size):
            message_count = min(size, self.messages - start)
            first_seq = next(boundaries)
            last_seq = next(boundaries) if message_count > 1 else first_seq
            yield BacklogSlice(message_count, first_seq, last_seq, after_seq)
            after_seq = last_seq

    def all_rows(self) -> DataFrame:
        """Read all messages as a single DataFrame."""
        return self._read([part.path for part in self._parts])

    def rows(self, backlog_slice: BacklogSlice) -> DataFrame:
        """Read the messages in a slice, scanning only the parts it overlaps."""
        df = self._read([part.path for part in self._parts_of(backlog_slice)])
        if backlog_slice.after is not None:
            df = df.filter(F.col("seq") > backlog_slice.after)
        return (
            df
            if backlog_slice.last_seq == self.last_seq
            else df.filter(F.col("seq") <= backlog_slice.last_seq)
        )

    def may_hold(self, backlog_slice: BacklogSlice, message_range: Stretch) -> bool:
        """Return whether the slice may contain messages in the given range."""
        return any(
            message_range.overlaps(part.extent)
            for part in self._parts_of(backlog_slice)
        )

    def _parts_of(self, backlog_slice: BacklogSlice) -> list[BacklogPart]:
        seq_range = Stretch(backlog_slice.first_seq, backlog_slice.last_seq + 1)
        return [part for part in self._parts if seq_range.overlaps(part.extent)]

    def _edges(self, size: int, offset: int) -> Iterator[int]:
        """Yield the ``seq`` of each message that starts or ends a slice, skipping the first ``offset`` messages."""
        start = 0
        for parts in self._overlapping():
            low = max(start, offset)
            end = start + sum(part.extent.messages for part in parts)
            first_ranks = range(low + -low % size, end, size)
            last_ranks = range(low + (-low - 1) % size, end, size)
            boundary_ranks = sorted(
                {*first_ranks, *last_ranks, *range(self.messages - 1, end)}
            )
            seq_by_rank = {
                start: parts[0].extent.first_seq,
                end - 1: max(part.extent.last_seq for part in parts),
            }
            if not seq_by_rank.keys() >= set(boundary_ranks):
                rank = F.col("position") + start
                ranked_df = with_position(
                    self._read([part.path for part in parts]).select("seq")
                )
                seq_by_rank |= dict(
                    ranked_df.filter((rank % size).isin(0, size - 1))
                    .select(rank, "seq")
                    .collect()
                )
            yield from (seq_by_rank[rank] for rank in boundary_ranks)
            start = end

    def _overlapping(self) -> list[list[BacklogPart]]:
        groups, max_seq = [], None
        for part in self._parts:
            if max_seq is None or part.extent.first_seq > max_seq:
                groups.append([])
                max_seq = part.extent.last_seq
            groups[-1].append(part)
            max_seq = max(max_seq, part.extent.last_seq)
        return groups


def in_any_range(ranges: Sequence[Stretch]) -> Column:
    """Return a filter matching any of the ranges, built as a balanced OR tree because there may be many."""
    if len(ranges) <= 1:
        return ranges[0].condition() if ranges else F.lit(False)
    return in_any_range(ranges[: len(ranges) // 2]) | in_any_range(
        ranges[len(ranges) // 2 :]
    )


def _compute_extents(
    paths: list[str], read: Callable[[list[str]], DataFrame]
) -> list[BacklogPart]:
    file_stats = (
        read(paths).groupBy("_metadata.file_path").agg(*Extent.aggregates()).collect()
        if paths
        else []
    )
    return [BacklogPart(unquote(path), Extent(*extent)) for path, *extent in file_stats]
