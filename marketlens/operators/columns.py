"""Column and DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    The optimizer inlines a plain projection into every filter that uses it, which parses the same
    text once per tested field. Wrapping the value in a generator blocks this predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def compute_subtotals(
    aggregated_df: DataFrame,
    label_col: str,
    groupings: dict[object, Sequence[str]],
    *aggregates: Column
) -> DataFrame:
    """Re-aggregate ``aggregated_df`` for each grouping set, storing the set's name in ``label_col``.

    The grouping sets reuse the shuffle that produced the input. Unlike ``rollup``, this returns the
    grand total even if the input is empty.
    """
    return union_all(
        aggregated_df.groupBy(*keys)
        .agg(*aggregates)
        .select(F.lit(name).alias(label_col), "*")
        for name, keys in groupings.items()
    )


def summed_count(name: str) -> Column:
    """Sum a count column, keeping its name and returning 0 for empty input."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)
