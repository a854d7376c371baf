"""Queries that run each operator with production settings on a directory of Parquet tables.

documents   doc_id, text, lang, source
labels      doc_id, toxic (0 or 1), for a subset of documents
embeddings  vec_id, embedding
pages       page_id, url, html
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    byte_codec,
    clustering,
    exact_dedup,
    jaccard_join,
    language,
    main_text,
    packing,
    periodic_runs,
    piece_codec,
    token_counts,
    top_k,
    toxicity,
)
from marketlens.llm.arrays import from_list_array
from marketlens.llm.pieces import model_path
from marketlens.llm.texts import configure_arrow_batch_size, sanitize_text
from marketlens.sources.captures import table_path

CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3


def read(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Configure the session's Arrow batch size for long texts and read a Parquet table."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(sf_dir, table_name))


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, which also includes documents with a null ID."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    return token_counts.count_tokens(
        read(spark, sf_dir, "documents"), model_path(), CONTEXT_TOKENS
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.find_copies(read(spark, sf_dir, "documents"))


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard >= 0.75 on 5-word shingles)."""
    return jaccard_join.similarity_classes(
        read(spark, sf_dir, "documents"), width=5, percent=75
    )


def bpe_dropout_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document with 10% BPE dropout and check that the token IDs decode to the original text."""
    return piece_codec.encode(
        read(spark, sf_dir, "documents"), model_path(), dropout=0.1, seed=0
    )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Fit the toxicity lexicon and weights on the training split of the labels."""
    return toxicity.fit_toxicity_model(documents, labels.filter(~held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the toxicity probability of each document."""
    documents = read(spark, sf_dir, "documents")
    model = train_toxicity_model(documents, read(spark, sf_dir, "labels"))
    return _with_holdout_flag(
        toxicity.score_toxicity(documents, model, TOXICITY_THRESHOLD)
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector, excluding self-matches."""
    vectors = top_k.quantize_embeddings(read(spark, sf_dir, "embeddings"), scale=1024)
    return top_k.search(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    model = main_text.fit_extractor(main_text.generate_synthetic_pages(spark))
    return main_text.extract_main_text(read(spark, sf_dir, "pages"), model)


def train_language_model(documents: DataFrame) -> language.LanguageModel:
    """Fit language centroids on the training split of the documents."""
    return language.fit_language_model(documents.filter(~held_out()))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language and flag outliers that are far from every known language."""
    documents = read(spark, sf_dir, "documents")
    return _with_holdout_flag(
        language.identify_languages(documents, train_language_model(documents))
    )


def training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences, each with at most four sources and no duplicate texts."""
    items_df = documents.select(
        "doc_id",
        token_counts.token_count("text", model_path()).alias("n_tokens"),
        "source",
        F.xxhash64(sanitize_text("text")).alias("cluster"),
    )
    return packing.pack_sequences(
        items_df, packing.PackingConstraints(CONTEXT_TOKENS, most_sources=4)
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and position assigned to each document chunk."""
    return training_sequences(read(spark, sf_dir, "documents"))


def byte_level_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip documents through byte-level BPE, returning token counts and hashes of the IDs and decoded text."""
    encoded_df = byte_codec.encode(
        read(spark, sf_dir, "documents"), byte_codec.get_ranks_path()
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(
            byte_codec.decode_token_ids("ids", byte_codec.get_ranks_path()), 256
        ).alias("decoded_sha256"),
    )


def summarize_periodic_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and hashes of its runs and collapsed text."""
    runs_df = periodic_runs.find_periodic_runs(
        documents, periodic_runs.RunThresholds(least_words=6, least_repeats=4)
    )
    # Runs are sorted by (start, period), so ties for the longest run are broken in that order.
    lengths = F.col("runs.length")
    longest = F.get(
        "runs", F.array_position(lengths, F.array_max(lengths)).cast("int") - 1
    )
    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    return runs_df.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means (k=8, 10 iterations) and report cluster assignments and compactness."""
    embeddings = read(spark, sf_dir, "embeddings")
    return clustering.cluster(
        embeddings, dimensions=64, clusters=8, rounds=10, scale=1024, seed=3
    ).report()


def _hash_token_ids(ids: pa.Array) -> pa.Array:
    """Return the SHA-256 of each token ID list, serialized as little-endian uint32 values."""
    values, offsets = from_list_array(ids)
    rows = np.split(values.astype("<u4"), offsets[1:])[:-1]
    return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())


def _with_holdout_flag(df: DataFrame) -> DataFrame:
    return df.select("doc_id", held_out().alias("held_out"), *df.columns[1:])
