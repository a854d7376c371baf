"""Exact Jaccard similarity self-join on word-shingle sets, with set-relation skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).

1. Deduplicate identical sets and filter out those that provably cannot link to another set.
2. Assign each set that is similar to a *pivot* to that pivot's *family*, delta-encoded against it.
   A family has up to two *units*: core members, which are close enough to the pivot that they are all
   guaranteed to link to each other, and non-core members. Units are split into bounded-size *blocks*.
3. Build an inverted index of each unit's prefix shingles. Probe the posting lists, skipping ranges of
   entries with the position filter, to generate candidate unit pairs.
4. Verify each candidate block pair, deriving all member overlaps from the overlap of the two pivots.

Links are reduced to counts and local components within tasks and never materialized. A group of
near-duplicates produces rows in proportion to its block count, and core pairs need no comparison.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import is_run_start
from marketlens.llm.set_relations import (
    Block,
    summarize_links,
    build_prefix_postings,
    probe_posting_lists,
)
from marketlens.llm.shingles import prefilter_documents, with_shingles
from marketlens.llm.tables import (
    Store,
    join_frequencies,
    join_salted,
    num_partitions_for,
    scratch_tables,
    stored,
    with_group_totals,
    with_bitmap_membership,
)
from marketlens.llm.texts import sanitize_text
from marketlens.models.components import connected_components
from marketlens.session import materialize

# Each set uses its ANCHORS smallest hashes as blocking keys, and the most typical set per key is the pivot
# candidate. Typicality is the mean log frequency of a set's TYPICAL_HASHES smallest hashes.
ANCHORS, TYPICAL_HASHES = 3, 32
# A pivot only approximates its group's centre, so joining a family requires just this fraction of the threshold.
# Any set left outside then overlaps the centre too little to be indexed.
CLOSE_ENOUGH = 0.85
# A block's load is its added and removed shingles plus MEMBER_LOAD per member, capping it at about 1,000 members.
BLOCK_LOAD, MEMBER_LOAD = 2**16, 64
# Longer posting lists and their probes are split into chunks of this many entries.
LIST_ENTRIES = 100_000


def similarity_classes(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)`` document.

    Two documents are linked if their sets of ``width``-word shingles, compared as 64-bit hashes,
    satisfy ``100 * intersection >= percent * union``. ``n_links`` is the number of directly linked
    documents, and ``component_id`` is the smallest id in the connected component.

    Null texts and texts without words have no shingles or links. Long texts are not truncated. Rows
    with the same id are deduplicated, keeping the text with the most shingles. Rows with a null id
    are dropped, and empty input returns an empty result. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent within (0, 100].")
    texts = (
        _with_text_version(documents)
        .select("doc_id", "version", "text")
        .filter(F.col("doc_id").isNotNull())
    )
    with scratch_tables(documents.sparkSession, "jaccard-join") as store:
        summaries, prefiltered = prefilter_documents(texts, width, percent, store)
        sets = store(
            with_shingles(_get_set_texts(prefiltered.filter("may_link"), texts), width),
            "sets",
        )
        linked_sets = _find_linked_sets(
            prefiltered, materialize(_compute_link_summaries(sets, percent, store))
        )
        classes = join_salted(
            summaries, linked_sets, "digest", "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return materialize(classes)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows with the smallest id in each similarity class, plus rows with a null id.

    All columns are preserved. Rows that the bitmap filter rules out as duplicates skip the shuffle.
    """
    classes = similarity_classes(documents, width, percent)
    drop_ids = stored(
        classes.filter("doc_id != component_id").select("doc_id"), "near-copies"
    )
    rows = with_bitmap_membership(
        documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row")),
        drop_ids,
    )
    false_positives = (
        rows.filter("maybe_listed").join(drop_ids, "doc_id", "anti").select("row")
    )
    return (
        rows.filter("not maybe_listed")
        .select("row")
        .union(false_positives)
        .select("row.*")
    )


def _with_text_version(documents: DataFrame) -> DataFrame:
    """Sanitize the texts and add a ``version`` hash to distinguish rows with the same id."""
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.withColumn("version", F.xxhash64("text"))


def _get_set_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(set_id, copies, text)`` for each of the prefiltered ``sets``."""
    set_keys = sets.select(F.col("set_id").alias("doc_id"), "version", "copies")
    matched = (
        with_bitmap_membership(texts, set_keys)
        .filter("maybe_listed")
        .join(set_keys, ["doc_id", "version"])
    )
    # The join can only produce duplicates when an id appears in multiple input rows.
    if not sets.filter("rows > 1").isEmpty():
        matched = matched.dropDuplicates(["doc_id", "version"])
    return matched.select(F.col("doc_id").alias("set_id"), "copies", "text")


def _find_linked_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(digest, component_id, n_links)`` for sets with linked documents, including exact duplicates."""
    roots = connected_components(links.select("set_id", "root")).select(
        "node", F.lit(0), "root"
    )
    partial_results = links.select(
        "set_id", "n_links", F.col("set_id").alias("root")
    ).union(roots)
    per_set = partial_results.groupBy("set_id").agg(
        F.sum("n_links").alias("other_links"), F.min("root").alias("root")
    )
    linked_sets = sets.join(per_set, "set_id", "left").select(
        "digest",
        F.coalesce("root", "set_id").alias("component_id"),
        (F.coalesce("other_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return linked_sets.filter("n_links > 0")


def _compute_link_summaries(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Return ``(set_id, n_links, root)`` rows with partial link counts and edges that preserve connectivity."""
    members = store(_members(sets, percent, store), "members")
    blocks = store(_blocks(members, sets), "blocks")
    units = blocks.select("pivot", "core", "unit", "parts").distinct()
    non_core_units = units.filter(~F.col("core")).select(
        "pivot", F.col("unit").alias("other")
    )
    family_pairs = units.join(non_core_units, "pivot").select(
        F.least("unit", "other"), F.greatest("unit", "other")
    )
    pairs = (
        _find_candidate_pairs(store(_postings(blocks, percent, store), "postings"))
        .union(family_pairs)
        .distinct()
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_pairs = zip(
                map(Block.of, batch["left"]), map(Block.of, batch["right"])
            )
            yield from _batches(
                summarize_links(left, right, percent) for left, right in block_pairs
            )

    verified_links = _expand_to_block_pairs(pairs, units, blocks).mapInArrow(
        verify_pairs, "set_id long, n_links long, root long"
    )
    core_links = members.filter("core").select(
        "set_id", F.col("unit_copies") - F.col("copies"), "unit"
    )
    return verified_links.union(core_links)


def _members(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Delta-encode each set against a pivot (possibly itself) and assign it to a unit and block."""
    deltas = join_salted(
        _find_pivot_candidates(sets, store),
        _select_pivot_shingles(sets),
        "pivot",
        "set_id",
    ).join(sets, "set_id")
    deltas = deltas.select(
        "set_id",
        "pivot",
        "typicality",
        F.size("base").cast("long").alias("n_base"),
        F.array_except("shingles", "base").alias("added"),
        F.array_except("base", "shingles").alias("removed"),
    )
    # Two members always link if their combined delta cost is at most (100 - percent) per pivot shingle.
    delta_cost = 100 * F.size("removed").cast("long") + percent * F.size("added").cast(
        "long"
    )
    max_pair_cost = (100 - percent) * F.col("n_base")
    similarity = (F.col("n_base") - F.size("removed")) / (
        F.col("n_base") + F.size("added")
    )
    eligible = deltas.filter(100 * similarity >= CLOSE_ENOUGH * percent)
    eligible = eligible.withColumn("core", 2 * delta_cost <= max_pair_cost).drop(
        "n_base"
    )
    empty_delta = F.array().cast("array<long>")
    fallback = sets.select(
        "set_id",
        F.col("set_id").alias("pivot"),
        F.lit(-1),
        empty_delta,
        empty_delta,
        F.lit(True),
    )
    best_pivot = F.max_by(
        F.struct("pivot", "core", "added", "removed"), F.struct("typicality", "pivot")
    )
    assigned = (
        eligible.union(fallback)
        .groupBy("set_id")
        .agg(best_pivot.alias("choice"))
        .select("set_id", "choice.*")
    )
    members = with_group_totals(
        store(assigned.join(sets.select("set_id", "copies"), "set_id"), "differences"),
        ["pivot", "core"],
        "set_id",
        unit=(F.min, "set_id"),
        unit_copies=(F.sum, "copies"),
        unit_load=(F.sum, MEMBER_LOAD + F.size("added") + F.size("removed")),
    )
    num_blocks = F.ceil(F.col("unit_load") / BLOCK_LOAD)
    return members.withColumns(
        {"parts": num_blocks, "part": F.pmod(F.hash("set_id"), num_blocks)}
    )


def _find_pivot_candidates(sets: DataFrame, store: Store) -> DataFrame:
    """Return ``(set_id, pivot, typicality)`` with the most typical set per anchor, excluding self-matches."""
    min_hashes = sets.select(
        "set_id",
        F.posexplode(F.slice("shingles", 1, TYPICAL_HASHES)).alias("place", "anchor"),
    )
    hash_counts = with_group_totals(
        min_hashes, ["anchor"], "set_id", holders=(F.sum, F.lit(1))
    )
    typicality = F.avg(F.floor(1_000 * F.ln("holders"))).cast("int").alias("typicality")
    anchors = F.collect_list(F.when(F.col("place") < ANCHORS, F.col("anchor")))
    scored = store(
        hash_counts.groupBy("set_id").agg(typicality, anchors.alias("anchors")), "rated"
    )
    rank = F.struct("typicality", F.col("set_id").alias("pivot"))
    scored = scored.withColumn("anchor", F.explode("anchors"))
    candidates = with_group_totals(scored, ["anchor"], "set_id", best=(F.max, rank))
    return (
        candidates.select("set_id", "best.pivot", "best.typicality")
        .filter("pivot != set_id")
        .distinct()
    )


def _select_pivot_shingles(sets: DataFrame) -> DataFrame:
    return sets.select(F.col("set_id").alias("pivot"), F.col("shingles").alias("base"))


def _blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    member_list = F.collect_list(
        F.struct("set_id", "copies", "added", "removed")
    ).alias("members")
    grouped = members.groupBy("pivot", "core", "unit", "parts", "part").agg(member_list)
    # Salt the join to avoid skew: all blocks of a large family share the same pivot.
    blocks = join_salted(grouped, _select_pivot_shingles(sets), "pivot", "part")
    return blocks.select(
        "pivot",
        "core",
        "unit",
        "parts",
        "part",
        F.struct("base", "members").alias("block"),
    )


def _postings(blocks: DataFrame, percent: int, store: Store) -> DataFrame:
    """Build ``(shingle, unit, size, reach)`` postings for prefix shingles that occur in multiple families."""
    all_shingles = F.array_union("block.base", F.flatten("block.members.added"))
    occurrences = blocks.select(
        "pivot", "unit", "part", F.explode_outer(all_shingles).alias("shingle")
    )
    spans_families = (F.min("pivot") != F.max("pivot")).alias("spread")
    shingle_counts = occurrences.groupBy("shingle").agg(
        F.count("*").alias("frequency"), spans_families
    )
    shared = store(shingle_counts.filter("spread").drop("spread"), "frequencies")
    shared_list = F.sort_array(F.collect_list(F.struct("shingle", "frequency"))).alias(
        "shared"
    )
    per_block = (
        join_frequencies(occurrences.drop("pivot"), shared, "shingle")
        .groupBy("unit", "part")
        .agg(shared_list)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_block_postings(unit, block, shingles, frequencies) -> dict:
            block_postings = build_prefix_postings(
                Block.of(block),
                *(np.asarray(x.values) for x in (shingles, frequencies)),
                percent,
            )
            return block_postings | {
                "unit": np.full(len(block_postings["shingle"]), unit.as_py())
            }

        for batch in batches:
            yield from _batches(map(build_block_postings, *batch.columns))

    inputs = per_block.join(blocks, ["unit", "part"]).select(
        "unit", "block", "shared.shingle", "shared.frequency"
    )
    postings = inputs.mapInArrow(
        emit_postings, "shingle long, size long, rest long, unit long"
    ).groupBy("shingle", "unit")
    # Sets of sizes a and b need an overlap of (a + b) * percent / (100 + percent).
    max_match_size = F.floor(F.max("rest") * (100 + percent) / percent) - F.min("size")
    return postings.agg(F.min("size").alias("size"), max_match_size.alias("reach"))


def _find_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return ``(left, right)`` unit pairs that pass the size and position filters, smaller id first."""
    # The smaller set of a pair is the indexed side, so its maximum match size (reach) must cover its own size.
    is_indexed = F.col("reach") >= F.col("size")
    entries = with_group_totals(
        postings,
        ["shingle"],
        "unit",
        n_probes=(F.sum, F.lit(1)),
        n_indexed=(F.sum, is_indexed.cast("long")),
    ).filter("n_probes > 1 and n_indexed > 0")
    grid_rows, grid_columns = (
        F.ceil(F.col(count_col) / LIST_ENTRIES)
        for count_col in ("n_indexed", "n_probes")
    )

    def replicate(
        indexed: bool,
        num_cells: Column,
        get_cell: Callable[[Column], tuple[Column, Column]],
    ) -> Column:
        def build_entry(position: Column) -> Column:
            return F.struct(
                F.xxhash64("shingle", *get_cell(position)).alias("cell"),
                F.lit(indexed).alias("indexed"),
            )

        return F.transform(F.sequence(F.lit(0), num_cells - 1), build_entry)

    probe_cells = replicate(
        False, grid_rows, lambda row: (row, F.pmod(F.hash("unit"), grid_columns))
    )
    index_cells = replicate(
        True, grid_columns, lambda column: (F.pmod(F.hash("unit"), grid_rows), column)
    )
    replicas = F.when(is_indexed, F.concat(probe_cells, index_cells)).otherwise(
        probe_cells
    )
    shuffle_partitions = int(
        postings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(
        num_partitions_for(postings.count(), LIST_ENTRIES), shuffle_partitions
    )
    cells = entries.select("unit", "size", "reach", F.inline(replicas)).withColumn(
        "bucket", F.pmod("cell", F.lit(num_buckets))
    )
    return cells.groupBy("bucket").applyInArrow(
        _iter_distinct_pairs, "left long, right long"
    )


def _iter_distinct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for left, right in probe_posting_lists(pa.Table.from_batches(list(batches))):
        order = np.lexsort((right, left))
        order = order[is_run_start(left[order], right[order])]
        yield pa.record_batch({"left": left[order], "right": right[order]})


def _expand_to_block_pairs(
    pairs: DataFrame, units: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Expand unit pairs into unique ``(left, right)`` block pairs."""
    for side in ("left", "right"):
        parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(
            f"{side}_part"
        )
        pairs = pairs.join(units.select(F.col("unit").alias(side), parts), side)
    block_pairs = pairs.filter("left != right or left_part <= right_part")
    for side in ("left", "right"):
        join_keys = [F.col("unit").alias(side), F.col("part").alias(f"{side}_part")]
        block_pairs = block_pairs.join(
            blocks.select(*join_keys, F.col("block").alias(f"{side}_block")),
            [side, f"{side}_part"],
        )
    return block_pairs.select(
        F.col("left_block").alias("left"), F.col("right_block").alias("right")
    )


def _batches(results: Iterator[dict], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Combine small dictionaries of arrays into record batches, flushing once ``rows`` rows are buffered."""
    buffer, buffered_rows = [], 0

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: np.concatenate([chunk[name] for chunk in buffer])
                for name in buffer[0]
            }
        )

    for result in results:
        buffer.append(result)
        buffered_rows += len(next(iter(result.values())))
        if buffered_rows >= rows:
            yield build_batch()
            buffer, buffered_rows = [], 0
    if buffer:
        yield build_batch()
