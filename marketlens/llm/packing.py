"""Pack documents into training sequences using best-fit decreasing bin packing with conflicts.

Only documents longer than a sequence are split, into full-length pieces and a remainder. Pieces are
hash-partitioned into shards of bounded size, regardless of source or cluster, and each shard is packed
longest piece first. Open bins are sorted by remaining capacity and track their sources and duplicate
clusters in bitmasks. The search for a piece starts at the tightest bin that fits and continues in
order until it finds a bin with no conflict.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import num_partitions_for
from marketlens.session import materialize

_BINS_PER_SHARD = 2**32
_PIECE_COLUMNS = ["doc_id", "piece", "first_token", "n_tokens", "source", "cluster"]


@dataclass(frozen=True)
class PackingConstraints:
    """Per-bin limits: ``capacity`` tokens, ``most_sources`` distinct sources, and one piece per cluster.

    ``apart`` lists pairs of sources that must not share a bin. A source paired with itself is limited to
    one piece per bin.
    """

    capacity: int = 4096
    most_sources: int = 4
    apart: tuple[tuple[str, str], ...] = ()


def pack_sequences(
    documents_df: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Pack ``(doc_id, n_tokens, source, cluster)`` rows; return one row per piece with ``bin_id`` and ``bin_offset``.

    A piece covers tokens ``first_token`` to ``first_token + n_tokens`` of its document and starts at
    ``bin_offset`` in its bin. A null or negative length is treated as 0, and the document is still assigned
    a bin. A null source is treated like any other source, but a null cluster never conflicts. Exact duplicate
    rows are packed once. Pieces of equal length are sorted by cluster and id, and ties between bins go to the
    oldest, so the result does not depend on input row order. Other columns are ignored.
    """
    if constraints.capacity < 1 or constraints.most_sources < 1:
        raise ValueError("A bin must hold at least one token and one source.")
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    deduplicated_df = documents_df.select(
        "doc_id", length, F.col("source").cast("string"), "cluster"
    ).distinct()
    piece_starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(constraints.capacity)
    )
    exploded_df = deduplicated_df.select(
        "*", F.posexplode(piece_starts).alias("piece", "first_token")
    )
    piece_size = F.least(
        F.col("length") - F.col("first_token"), F.lit(constraints.capacity)
    )
    pieces_df = materialize(
        exploded_df.withColumn("n_tokens", piece_size).select(_PIECE_COLUMNS)
    )
    shard = F.pmod(
        F.xxhash64(*_PIECE_COLUMNS),
        F.lit(num_partitions_for(pieces_df.count(), shard_pieces)),
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                ("n_tokens", "descending"),
                *((c, "ascending") for c in ("cluster", *_PIECE_COLUMNS[:5])),
            ]
        )
        assignments = list(
            pack_best_fit(
                zip(
                    *(
                        rows[name].to_pylist()
                        for name in ("n_tokens", "cluster", "source")
                    )
                ),
                constraints,
            )
        )
        first_bin_id = rows["shard"][0].as_py() * _BINS_PER_SHARD
        packed = rows.select(_PIECE_COLUMNS).append_column(
            "bin_id", pa.array(first_bin_id + n for n, _ in assignments)
        )
        return packed.append_column(
            "bin_offset", pa.array(offset for _, offset in assignments)
        )

    schema = f"{pieces_df.schema.toDDL()}, bin_id long, bin_offset long".replace(
        " NOT NULL", ""
    )
    return (
        pieces_df.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def pack_best_fit(
    pieces: Iterable[tuple[int, object, str | None]], constraints: PackingConstraints
) -> Iterator[tuple[int, int]]:
    """Yield a (bin, offset) assignment for each (size, cluster, source), in input order."""
    source_bits = _BitAllocator()
    cluster_bits = _BitAllocator()
    conflict_masks: dict[str | None, int] = {}
    for source_a, source_b in (*constraints.apart, *map(reversed, constraints.apart)):
        conflict_masks[source_a] = (
            conflict_masks.get(source_a, 0) | source_bits[source_b]
        )
    open_bins: list[tuple[int, int]] = []
    source_masks: list[int] = []
    cluster_masks: list[int] = []
    for cluster, group in groupby(pieces, key=lambda piece: piece[1]):
        cluster_bit = 0 if cluster is None else cluster_bits[cluster]
        # Exclude bins that contain this cluster until the group ends, to avoid rescanning them for every duplicate.
        excluded_bins: list[tuple[int, int]] = []
        for size, _, source in group:
            source_bit = source_bits[source]
            position = bisect_left(open_bins, (size, 0))
            while position < len(open_bins):
                bin_id = open_bins[position][1]
                if cluster_masks[bin_id] & cluster_bit:
                    excluded_bins.append(open_bins.pop(position))
                elif source_masks[bin_id] & conflict_masks.get(source, 0):
                    position += 1
                elif (
                    source_masks[bin_id] | source_bit
                ).bit_count() > constraints.most_sources:
                    position += 1
                else:
                    remaining_capacity, _ = open_bins.pop(position)
                    break
            else:
                remaining_capacity = constraints.capacity
                bin_id = len(source_masks)
                source_masks.append(0)
                cluster_masks.append(0)
            source_masks[bin_id] |= source_bit
            cluster_masks[bin_id] |= cluster_bit
            insort(open_bins, (remaining_capacity - size, bin_id))
            yield bin_id, constraints.capacity - remaining_capacity
        for entry in excluded_bins:
            insort(open_bins, entry)


class _BitAllocator(dict):
    """Mapping that assigns the next unused bit to each new key."""

    def __missing__(self, key: object) -> int:
        return self.setdefault(key, 1 << len(self))
