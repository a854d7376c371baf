"""Test data builders and assertions for the training-data operators."""

import random

import duckdb

from marketlens.llm.queries import read

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Output and intermediate column names that may collide with unrelated input columns.
CONFLICTING_COLUMNS = (
    "score",
    "n_tokens",
    "hash",
    "version",
    "chunk",
    "row",
    "identity",
    "verdict",
    "match",
    "key",
    "piece",
    "rank",
    "vector",
    "shard",
    "weight",
    "toxic",
    "kept",
    "directory",
    "component_id",
    "length",
    "_salt",
    "_place",
)


def documents(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_sorted_tuples(df, *columns):
    """Collect rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def generate_text(seed, num_words, alphabet="etaoinshrdlu"):
    """Generate a text of random words with few repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def assert_matches_sql(result_df, query, folder, table):
    """Assert that the result has the same rows and columns as a DuckDB query over one table in the folder."""
    with duckdb.connect() as connection:
        connection.register(
            table, read(result_df.sparkSession, folder, table).toArrow()
        )
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert collect_sorted_tuples(result_df) == sorted(expected.fetchall())
