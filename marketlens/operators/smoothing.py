"""Exponential moving average (EMA), computed as a weighted running sum rather than recursively."""

import math
import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.columns import union_all
from marketlens.operators.running import (
    RunningAggregator,
    running_count,
    running_max,
    running_min,
)
from marketlens.session import materialize

# Chunks are sized so that the decay factor never drops below this, which prevents underflow.
_MIN_WEIGHT = 1e-100
_MAX_CHUNK_SIZE = 2**20


def with_ema(
    df: DataFrame, value_col: str = "close_price", span: int = 20
) -> DataFrame:
    """Add ``ema`` per symbol in arrival order: ``alpha * value + (1 - alpha) * previous ema``.

    ``alpha`` is ``2 / (span + 1)``, and each symbol's first value seeds the average. The recurrence
    unrolls to a sum of values weighted by powers of ``1 - alpha``. Each symbol is split into chunks;
    within a chunk, values are weighted relative to its end, summed over a window and rescaled.
    Each chunk's total is carried into later chunks until its weight falls below the smallest
    double, so truncation does not affect the result.
    """
    if span < 1:
        raise ValueError(f"The span must be at least 1, got {span}.")
    if span == 1:
        return df.withColumn("ema", F.col(value_col))
    alpha = 2 / (span + 1)
    log_decay = math.log1p(-alpha)
    chunk_size = min(int(math.log(_MIN_WEIGHT) / log_decay), _MAX_CHUNK_SIZE)
    num_carryover_chunks = math.ceil(
        math.log(sys.float_info.min) / (chunk_size * log_decay)
    )

    aggregates = {
        "_count": running_count(),
        "_floor": running_min(F.col(value_col)),
        "_ceiling": running_max(F.col(value_col)),
    }
    offset = F.pmod(F.col("_count") - 1, F.lit(chunk_size))
    decay_to_chunk_end = F.pow(1 - alpha, chunk_size - 1 - offset)
    weight = F.when(F.col("_count") == 1, 1.0).otherwise(alpha) * decay_to_chunk_end
    weighted_df = materialize(
        RunningAggregator(["symbol"], "seq", aggregates)
        .attach(df)
        .withColumns(
            {"_chunk": F.col("_count") - offset, "_term": weight * F.col(value_col)}
        )
    )

    row_distance = F.col("_step").cast("bigint") * chunk_size
    carryover_df = (
        weighted_df.groupBy("symbol", "_chunk")
        .agg(F.sum("_term").alias("_term"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") == chunk_size)
        .withColumn(
            "_step", F.explode(F.sequence(F.lit(1), F.lit(num_carryover_chunks)))
        )
        .select(
            "symbol",
            (F.col("_chunk") + row_distance).alias("_chunk"),
            (F.col("_term") * F.pow(1 - alpha, row_distance)).alias("_term"),
        )
    )

    cumulative_window = (
        Window.partitionBy("symbol", "_chunk")
        .orderBy(F.asc_nulls_first("_count"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Clamp to the running min and max so that rounding errors cannot push the EMA out of range.
    ema = F.sum("_term").over(cumulative_window) / decay_to_chunk_end
    clamped_ema = F.least(F.greatest(ema, "_floor"), "_ceiling")
    return (
        union_all([weighted_df, carryover_df])
        .withColumn("ema", clamped_ema)
        .filter(F.col("_count").isNotNull())
        .select(*df.columns, "ema")
    )
