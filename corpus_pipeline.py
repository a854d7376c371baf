"""Five-stage pipeline that turns a raw corpus into training sequences.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output. All but the
last only filter ``docs``, preserving every column. ``run`` materializes each stage's output in the
shared directory, so losing an executor recomputes at most part of one stage. Each intermediate result
is deleted once the next has been written.

Empty input produces empty output. Every stage processes each text in full, regardless of length, so a
single text must fit in one task. Columns other than ``doc_id``, ``text``, ``lang`` and ``source`` are
passed through, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import queries
from marketlens.llm.exact_dedup import drop_exact_duplicates
from marketlens.llm.jaccard_join import drop_near_duplicates
from marketlens.llm.tables import stored, successive_tables
from marketlens.llm.texts import configure_arrow_batch_size


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages labelled in ``docs``.

    Rows with a null ``lang`` and duplicate rows are classified like any other row.
    """
    configure_arrow_batch_size(spark)
    return docs.filter(~queries.train_language_model(docs).verdict("text")["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic texts, using a model trained on ``docs`` and the ``labels`` table in ``sf_dir``.

    Null and empty texts are scored like any text with no abusive terms. Duplicate rows count separately.
    """
    model = queries.train_toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < queries.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts compare equal."""
    return drop_exact_duplicates(docs)


def keep_one_per_near_copy_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the smallest id in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 75% on 5-word shingles. Rows with no words or
    no id never match and are always kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, width=5, percent=75)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its training sequence and position in that sequence.

    A null or empty text yields one zero-token chunk. Duplicate rows are packed once.
    """
    configure_arrow_batch_size(spark)
    return queries.training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", keep_one_per_near_copy_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = queries.read(spark, sf_dir, "documents")
    *filter_stages, (name, final_stage) = STAGES
    with successive_tables(spark, "corpus") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), f"corpus-{name}")
