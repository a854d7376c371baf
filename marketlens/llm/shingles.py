"""Word shingle sets and a prefilter that excludes most documents from the similarity join."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import (
    expand_ranges,
    splitmix64,
    counts_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    to_list_array,
)
from marketlens.llm.tables import Store, num_partitions_for, scratch_tables
from marketlens.llm.texts import (
    build_byte_mask,
    release_memory,
    split_words,
    split_text_batches,
)

WHITE_SPACE = build_byte_mask(" \t\n\x0b\x0c\r")
# Shingles per prefilter bucket (tens of MB), counted before half of the hash range is dropped.
SHINGLES_PER_BUCKET = 3_000_000
# Maximum number of packets a task partitions its keys into at once. More buckets require extra shuffles.
FAN_OUT = 1024
_BYTES_PER_WORD = 6
_MULTIPLIER = 0x9E3779B97F4A7C15
_SUMMARY = "doc_id long, version long, n_shingles long, digest binary, owner long, n_alone long"
_PACKET = "bucket int, keys binary, owners binary, common binary, homes binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    has one shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts), WHITE_SPACE)
    vocab_bytes = np.asarray(words.vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Pad short texts with zeros, which represent missing words.
    lengths = np.diff(words.offsets)
    starts = counts_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[expand_ranges(starts[:-1], lengths)[1]] = word_hashes[words.codes]
    rolling_hash = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hash = (rolling_hash ^ (rolling_hash >> 29)) * _MULTIPLIER + padded[
            shift : shift + len(rolling_hash)
        ]
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    row_idx, positions = expand_ranges(starts[:-1], counts)
    hashes = splitmix64(rolling_hash[positions]).view(np.int64)
    offsets = counts_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    distinct_idx = np.flatnonzero(is_run_start(hashes, row_idx))
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def with_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Replace the last column, ``text``, with ``shingles``."""
    passthrough_cols = rows.columns[:-1]

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield batch.select(passthrough_cols).append_column(
                "shingles", to_list_array(*compute_shingle_sets(batch["text"], width))
            )

    return rows.mapInArrow(
        shingle_batches,
        f"{rows.select(passthrough_cols).schema.toDDL()}, shingles array<long>",
    )


def prefilter_documents(
    texts: DataFrame, width: int, percent: int, store_output: Store
) -> tuple[DataFrame, DataFrame]:
    """Prefilter ``(doc_id, version, text)`` rows and materialize two tables with ``store_output``.

    documents  one row per ID: ``doc_id``, ``n_shingles`` and the ``digest`` identifying its shingle set
    sets       one row per non-empty set: ``digest``, ``copies`` and ``may_link``, plus the ID
               (``set_id``), ``version`` and input row count (``rows``) of its first document

    To reach ``percent`` similarity with a different set, a set must share at least that fraction of its
    shingles, so sets with enough unique shingles can be pruned. Checking half of the hash range prunes
    most sets. Truncated keys are also safe: collisions only make shingles appear shared, which passes
    their sets on to the join. Pruning any one copy of a set is valid for all of its duplicates.

    Keys are shuffled as binary packets. If there are more buckets than a slice can fill, packets are first
    partitioned by bucket range and then repartitioned. A frequent shingle is shuffled once per slice.
    """
    spark = texts.sparkSession
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    buckets = max(
        num_partitions_for(estimated_words, SHINGLES_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    owner_buckets = math.ceil(buckets / 4)
    range_sizes = [1]
    while buckets > range_sizes[0] * FAN_OUT:
        range_sizes.insert(0, range_sizes[0] * FAN_OUT)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in split_text_batches(batches):
            tables = _summarize_slice(rows, width, buckets, range_sizes[0])
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def emit_shared_key_owners(packets: pa.Table) -> pa.Table:
        owners = _find_shared_key_owners(packets)
        release_memory()
        return _serialize_buckets(owners % owner_buckets, owner_buckets, owners=owners)

    with scratch_tables(spark, "shingle-screen") as store_temp:
        slices_df = store_temp(
            texts.mapInArrow(summarize_batches, f"{_SUMMARY}, {_PACKET}"), "slices"
        )
        packets_df = slices_df.filter(F.col("bucket").isNotNull()).select(
            "bucket", "keys", "owners", "common", "homes"
        )
        for range_size in range_sizes[1:]:
            rebalanced_df = packets_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            packets_df = rebalanced_df.mapInArrow(
                partial(_repartition_packets, buckets, range_size), _PACKET
            )
        owners_df = packets_df.groupBy("bucket").applyInArrow(
            emit_shared_key_owners, "bucket int, owners binary"
        )
        shared_counts_df = owners_df.groupBy("bucket").applyInArrow(
            _count_shared_keys_by_owner, "owner long, n_shared long"
        )
        versions_by_doc = slices_df.filter(F.col("bucket").isNull()).groupBy("doc_id")
        largest = F.max(
            F.struct("n_shingles", "version", "digest", "owner", "n_alone")
        ).alias("largest")
        summaries_df = versions_by_doc.agg(largest, F.count("*").alias("rows")).select(
            "doc_id", "rows", "largest.*"
        )
        documents_df = store_output(summaries_df, "documents")
        return documents_df, store_output(
            _prefilter_sets(documents_df, shared_counts_df, percent), "screened"
        )


def _prefilter_sets(
    documents_df: DataFrame, shared_counts_df: DataFrame, percent: int
) -> DataFrame:
    """Flag candidate sets, deduplicating before the shuffle so each set joins to its shared key count once."""
    docs_by_set = documents_df.filter("n_shingles > 0").groupBy(
        "digest", "owner", "n_shingles"
    )
    sets_df = docs_by_set.agg(
        F.min("doc_id").alias("set_id"),
        *(F.min_by(name, "doc_id").alias(name) for name in ("version", "rows")),
        F.count("*").alias("copies"),
        F.max("n_alone").alias("n_alone"),
    )
    num_unique = F.col("n_alone") - F.coalesce("n_shared", F.lit(0))
    size = F.col("n_shingles")
    may_link = (100 * (size - num_unique) >= percent * size).alias("may_link")
    return sets_df.join(shared_counts_df, "owner", "left").select(
        "digest", "copies", may_link, "set_id", "version", "rows"
    )


def _summarize_slice(
    rows: pa.RecordBatch, width: int, buckets: int, per_range: int
) -> list[pa.Table]:
    """Return a slice's document summaries and shuffle packets. A key's owner is the first half of its set's digest."""
    hashes, offsets = compute_shingle_sets(rows["text"], width)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    owners = np.frombuffer(b"".join(digests), np.int64)[::2]
    _, first_idx, inverse = np.unique(owners, return_index=True, return_inverse=True)
    row_idx = offsets_to_row_indices(offsets)
    sampled = (hashes < 0) & (first_idx[inverse] == np.arange(len(rows)))[row_idx]
    bucket_ids = (hashes[sampled] >> 32) % buckets
    keys = hashes[sampled].astype(np.uint32)
    row_idx = row_idx[sampled]
    order = np.argsort(bucket_ids << 32 | keys)
    is_start = np.append(is_run_start(bucket_ids[order], keys[order]), True)
    unique_idx = np.sort(order[is_start[:-1] & is_start[1:]])
    common_idx = order[is_start[:-1] & ~is_start[1:]]
    summaries = {
        "doc_id": rows["doc_id"],
        "version": rows["version"],
        "n_shingles": np.diff(offsets),
        "digest": pa.array(digests, pa.binary()),
        "owner": owners.copy(),
        "n_alone": np.bincount(row_idx[unique_idx], minlength=len(rows))[
            first_idx[inverse]
        ],
    }
    unique = (bucket_ids[unique_idx], keys[unique_idx], owners[row_idx[unique_idx]])
    common = (bucket_ids[common_idx], keys[common_idx])
    return [
        pa.table(summaries),
        _build_shuffle_packets(unique, common, buckets, per_range),
    ]


def _build_shuffle_packets(
    unique: tuple, common: tuple, buckets: int, per_range: int
) -> pa.Table:
    """Serialize ``unique`` (bucket IDs, keys, owners) and ``common`` (bucket IDs, keys) by bucket range.

    Bucket IDs are included, as ``homes``, only when a range spans multiple buckets.
    """
    tables = []
    for (bucket_ids, *values), names in (
        (unique, ("keys", "owners")),
        (common, ("common",)),
    ):
        columns = dict(zip(names, values)) | (
            {"homes": bucket_ids.astype(np.int32)} if per_range > 1 else {}
        )
        tables.append(
            _serialize_buckets(bucket_ids // per_range, buckets // per_range, **columns)
        )
    schema = pa.schema(
        {"bucket": pa.int32()}
        | dict.fromkeys(("keys", "owners", "common", "homes"), pa.binary())
    )
    return pa.concat_tables([schema.empty_table(), *tables], promote_options="default")


def _repartition_packets(
    buckets: int, per_range: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unique_rows, common_rows = (
            batch.filter(batch[name].is_valid()) for name in ("keys", "common")
        )
        keys = _deserialize_array(unique_rows["keys"], np.uint32)
        owners = _deserialize_array(unique_rows["owners"], np.int64)
        unique = (_deserialize_array(unique_rows["homes"], np.int32), keys, owners)
        common = (
            _deserialize_array(common_rows["homes"], np.int32),
            _deserialize_array(common_rows["common"], np.uint32),
        )
        yield from _build_shuffle_packets(
            unique, common, buckets, per_range
        ).to_batches()


def _find_shared_key_owners(packets: pa.Table) -> np.ndarray:
    """Return the owners of keys that are unique within their slice but shared across slices, once per key."""
    owners = _deserialize_array(packets["owners"], np.int64)
    common_keys = _deserialize_array(packets["common"], np.uint32)
    keys = np.append(_deserialize_array(packets["keys"], np.uint32), common_keys)
    sorted_entries = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    is_start = np.append(is_run_start(sorted_entries >> 32), True)
    duplicate_idx = sorted_entries[~(is_start[:-1] & is_start[1:])].astype(np.uint32)
    duplicate_idx = duplicate_idx[duplicate_idx < len(owners)]
    keys = keys[duplicate_idx]
    owners = owners[duplicate_idx]
    # Deduplicate (key, owner) pairs so copies of a set in different slices do not count as sharing a key.
    order = np.lexsort((owners, keys))
    order = order[is_run_start(keys[order], owners[order])]
    is_start = np.append(is_run_start(keys[order]), True)
    return np.sort(
        owners[
            order[~(is_start[:-1] & is_start[1:]) | np.isin(keys[order], common_keys)]
        ]
    )


def _count_shared_keys_by_owner(replies: pa.Table) -> pa.Table:
    owners, counts = np.unique(
        _deserialize_array(replies["owners"], np.int64), return_counts=True
    )
    return pa.table({"owner": owners, "n_shared": counts})


def _serialize_buckets(
    homes: np.ndarray, buckets: int, /, **columns: np.ndarray
) -> pa.Table:
    """Group ``columns`` by the bucket IDs in ``homes``, returning one row of binary values per non-empty bucket."""
    order = np.argsort(homes.astype(np.min_scalar_type(buckets)), kind="stable")
    starts = np.flatnonzero(is_run_start(homes[order]))
    blobs = {
        name: pa.array(
            [chunk.tobytes() for chunk in np.split(values[order], starts)[1:]],
            pa.binary(),
        )
        for name, values in columns.items()
    }
    return pa.table({"bucket": homes[order[starts]].astype(np.int32), **blobs})


def _deserialize_array(blobs: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.drop_null().to_pylist()), kind)
