"""Extract the main text from web pages.

Boosted trees predict the log-odds that each DOM node contains main text, using its subtree density,
attribute words, depth and siblings (see ``dom``). Per-node predictions may be inconsistent, so they
are decoded jointly: the result is the most likely labelling in which every selected node has a
selected parent. Pages are processed independently, with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import from_list_array, counts_to_offsets, to_list_array
from marketlens.llm.boosting import BoostedTrees, fit_trees
from marketlens.llm.dom import DomForest
from marketlens.llm.layouts import annotated_page
from marketlens.llm.texts import map_text_slices, split_text_batches, sanitize_text

_SLICE_BYTES = 2**20


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each row of ``(page_id, url, html)``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines; ``<br>`` ends a block. A null or empty page, or one without main text, produces
    an empty string. Pages are parsed in full regardless of length or depth. A subtree with zero total
    log-odds is excluded. Duplicate rows and rows with a null id each produce a result, and empty input
    produces empty output. Other columns are ignored.
    """
    extracted_df = pages_df.select(
        "page_id", "url", main_text_column("html", model).alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text_column(html: Column | str, model: BoostedTrees) -> Column:
    """Return a column expression that extracts the main text of a page."""

    @F.arrow_udf("string")
    def extract_text(pages: pa.Array) -> pa.Array:
        return map_text_slices(
            lambda batch: extract_main_text_batch(batch, model),
            pages,
            most_bytes=_SLICE_BYTES,
        )

    return extract_text(sanitize_text(html))


def extract_main_text_batch(pages: pa.Array, model: BoostedTrees) -> pa.Array:
    """Extract the main text of each page in an Arrow array."""
    forest = DomForest(pages.to_pylist())
    is_selected = decode_tree(
        forest.parents, model.log_odds(forest.features()).tolist()
    )
    selected_nodes = np.flatnonzero(is_selected)
    nodes_by_page = np.split(
        selected_nodes, np.searchsorted(selected_nodes, forest.offsets[1:-1])
    )
    return pa.array(
        [forest.join(page_nodes.tolist()) for page_nodes in nodes_by_page], pa.string()
    )


def decode_tree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximises total log-odds, selecting a node only if its parent is selected.

    Nodes must come after their parents; a root's parent is -1.
    """
    subtree_scores = [*log_odds, 0.0]
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    is_selected = [False] * len(parents) + [True]
    for node, parent in enumerate(parents):
        is_selected[node] = is_selected[parent] and subtree_scores[node] > 0
    return is_selected[:-1]


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 1_000) -> DataFrame:
    """Generate an ``html`` column of annotated pages with varied layouts, as training data for ``fit_extractor``."""

    @F.arrow_udf("string")
    def generate_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(map(annotated_page, seeds.to_pylist()), pa.string())

    return spark.range(num_pages).select(generate_pages("id").alias("html"))


def fit_extractor(annotated_df: DataFrame, max_nodes: int = 40_000) -> BoostedTrees:
    """Train the extractor on pages whose ``html`` marks the main text with ``dom.ANNOTATION_ATTRIBUTE``.

    Features for all pages are computed on the executors; at most ``max_nodes`` nodes, sampled by hash, are
    collected to the driver to fit the trees. Raises ``ValueError`` if no page has annotated main text.
    """
    pages_df = annotated_df.select(sanitize_text("html").alias("text"))
    nodes_df = pages_df.mapInArrow(
        _extract_labelled_nodes, "features array<float>, is_main boolean"
    )
    sample = (
        nodes_df.orderBy(F.xxhash64("features"), "is_main").limit(max_nodes).toArrow()
    )
    if not pc.any(sample["is_main"]).as_py():
        raise ValueError("No page has annotated main text.")
    feature_columns = from_list_array(sample["features"])[0].reshape(len(sample), -1).T
    return fit_trees(
        np.ascontiguousarray(feature_columns), np.asarray(sample["is_main"])
    )


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, most_bytes=_SLICE_BYTES):
        forest = DomForest(batch["text"].to_pylist())
        features = forest.features().T
        vectors = to_list_array(
            features.ravel(),
            counts_to_offsets(np.full(len(features), features.shape[1])),
        )
        yield pa.record_batch({"features": vectors, "is_main": forest.annotations()})
