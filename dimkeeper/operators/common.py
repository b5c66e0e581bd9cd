"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for "before the log" where a sequence number is compared: stored
# cells that predate the log, and the preloaded rules, carry a null seq.
SEQ_MIN = -(2 ** 63)

# Largest number of rows a side may have to be broadcast in a join.  Rule
# history, table lifecycle and the list of dimension tables come from the
# configuration table and stay far below this; anything larger is joined by
# shuffle instead.
BROADCAST_MAX_ROWS = 200_000


def seq_or_min(col: Column) -> Column:
    return F.coalesce(col, F.lit(SEQ_MIN))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows``.

    Its rows are fetched for the check, one more than allowed at most, and the
    join takes them from there: nothing stays cached, and the plan of the table
    is not run again.  Above the bound the table is returned unhinted and Spark
    plans a shuffle join (with AQE splitting skewed partitions).
    """
    rows = df.limit(max_rows + 1).toArrow()
    if len(rows) <= max_rows:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    return df


def in_range(seq: Column, from_seq: Column, to_seq: Column) -> Column:
    """``from_seq < seq < to_seq`` with null bounds open."""
    return ((from_seq.isNull() | (from_seq < seq)) & (to_seq.isNull() | (seq < to_seq)))


def spread(df: DataFrame, part: bool = False) -> DataFrame:
    """Spread a batch input over all cores when its scan yields fewer
    partitions than the cluster has (a few large unsplittable files).

    Parsing JSON is CPU-bound, so one shuffle of the raw rows pays for itself
    then; inputs that already split finely are left as they are. A ``part`` of a
    table may lie in few of its files, so its rows are always dealt out.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    found = df.rdd.getNumPartitions()
    if part or found < cores:
        return df.repartition(max(found, cores))
    return df
