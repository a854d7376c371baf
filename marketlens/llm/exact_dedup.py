"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

1. Texts are cut where their content says, so equal passages give equal chunks wherever they stand.
2. Each task sends each of its distinct chunks once to the place of its hash, where the bytes are
   compared. That is the only time that text moves. Chunks that differ under one hash are numbered.
3. A text's recipe is its list of (hash, number). Texts are equal exactly when their recipes are.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored, with_group_totals, with_bitmap_membership
from marketlens.llm.texts import sanitize_text
from marketlens.session import materialize

# A phrase runs to the end of a sentence or line, or for 2,048 characters. Phrases cover the text.
PHRASE_PATTERN = r"[^\n.!?]{1,2048}+[\n.!?]?|[\n.!?]"
# A chunk ends after one phrase in so many, chosen by the phrase's hash: about a kilobyte of prose.
PHRASES_PER_CHUNK = 16
# Bounds the chunks of a text that repeats a few phrases, none of which happens to end a chunk.
MAX_PHRASES_PER_CHUNK = 512

ChunkHash = Callable[[Column], Column]


def find_copies(documents: DataFrame, chunk_hash: ChunkHash = F.xxhash64) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for each document of ``(doc_id, text)``.

    Of identical texts, the one with the largest id is kept. Null texts equal empty ones, and texts of
    any length are compared whole. A row repeated with its id and text is one document; rows that
    share only the id are different ones. A null id is smaller than any other. Other columns are
    ignored. The result does not depend on ``chunk_hash``, however often that collides.
    """
    return _group_duplicates(documents, chunk_hash).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row, with all its columns, for each distinct text: the one that ``find_copies`` keeps.

    Of rows with the same id and text, that stays whose other columns come first as text. An empty table
    gives an empty one. Rows whose text occurs once, which are most, pass without being shuffled.
    """
    crowded = stored(
        _group_duplicates(documents, F.xxhash64).filter("group_rows > 1"), "copies"
    )
    dropped = crowded.filter("not kept").select(_document_key(F.col("text_sha256")))
    rows = with_bitmap_membership(
        documents.select("doc_id", "text", F.struct("*").alias("row")), crowded
    )
    first = F.min_by("row", F.col("row").dropFields("text").cast("string")).alias("row")
    doubtful = (
        rows.filter("maybe_listed").groupBy(_document_key(_text_sha256())).agg(first)
    )
    kept = doubtful.join(dropped, "identity", "anti").select("row")
    return rows.filter("not maybe_listed").select("row").union(kept).select("row.*")


def _group_duplicates(documents: DataFrame, chunk_hash: ChunkHash) -> DataFrame:
    totals = {
        "keep_id": (F.max, "doc_id"),
        "group_size": (F.sum, F.lit(1)),
        "group_rows": (F.sum, "n_rows"),
    }
    groups = with_group_totals(
        materialize(build_chunk_manifests(documents, chunk_hash)),
        ["recipe"],
        "doc_id",
        **totals
    )
    return groups.drop("recipe").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )


def build_chunk_manifests(
    documents: DataFrame, chunk_hash: ChunkHash = F.xxhash64
) -> DataFrame:
    """``(doc_id, text_sha256, n_rows, recipe)``: the verified identifiers of each text's chunks, in order."""
    hashed = split_into_chunks(documents).withColumn("hash", chunk_hash(F.col("chunk")))
    contents = hashed.groupBy("hash").agg(
        F.array_sort(F.collect_set("chunk")).alias("variants")
    )
    # Usually empty. Once written it has a true size, so the join below moves no chunk unless it is large.
    collisions = stored(contents.filter(F.size("variants") > 1), "chunk-collisions")
    variant = F.coalesce(F.array_position("variants", F.col("chunk")), F.lit(1)).alias(
        "variant"
    )
    parts = F.sort_array(F.collect_set(F.struct("position", "hash", variant))).alias(
        "parts"
    )
    n_rows = F.count_if(F.col("position") == 0).alias("n_rows")
    listed = (
        hashed.join(collisions, "hash", "left")
        .groupBy("doc_id", "text_sha256")
        .agg(parts, n_rows)
    )
    recipe = F.transform("parts", lambda part: part.dropFields("position"))
    return listed.select("doc_id", "text_sha256", "n_rows", recipe.alias("recipe"))


def split_into_chunks(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_sha256, position, chunk)``. An empty text has one empty chunk."""
    phrases = F.col("phrases")
    starts = F.col("starts")

    def opens_chunk(number: Column) -> Column:
        chosen = (
            F.pmod(F.xxhash64(F.get(phrases, number - 1)), F.lit(PHRASES_PER_CHUNK))
            == 0
        )
        return (number % MAX_PHRASES_PER_CHUNK == 0) | chosen

    def chunk(start: Column, position: Column) -> Column:
        stop = F.coalesce(F.get(starts, position + 1), F.size(phrases))
        return F.array_join(F.slice(phrases, start + 1, stop - start), "")

    numbers = F.sequence(F.lit(0), F.greatest(F.size(phrases) - 1, F.lit(0)))
    return (
        documents.select(
            "doc_id",
            _text_sha256().alias("text_sha256"),
            F.regexp_extract_all(sanitize_text("text"), F.lit(PHRASE_PATTERN), 0).alias(
                "phrases"
            ),
        )
        .withColumn("starts", F.filter(numbers, opens_chunk))
        .select(
            "doc_id",
            "text_sha256",
            F.posexplode_outer(F.transform(starts, chunk)).alias("position", "chunk"),
        )
    )


def _text_sha256() -> Column:
    return F.sha2(sanitize_text("text"), 256)


def _document_key(sha256: Column) -> Column:
    return F.concat_ws(":", F.col("doc_id").cast("string"), sha256).alias("identity")
