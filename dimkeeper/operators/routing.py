"""Routing: attach to each admitted change the rule in force when it arrived.

The rule history is tiny next to the change log, so the validity ranges are
broadcast (after a size check) and the change log is never shuffled for
routing.  Projection and row-key extraction run in the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkeeper.functions.lists import column_items
from dimkeeper.operators.common import broadcast_if_small, in_range

# A payload field of this name would collide with the change-type tag and is
# never stored.
RESERVED_FIELD = "op_type"


def route_changes(changes: DataFrame, validity: DataFrame, how: str = "inner", only: Column | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Route changes by the rule in force at their seq and project them.

    Changes whose table has no rule at that moment are dropped (a later rule
    does not recover them); with ``how="left"`` they are kept with null rule
    columns, and ``only`` restricts which rows may match a rule.  ``cols``
    keeps the payload entries named exactly by an item of ``sink_columns``
    (split on ',', no trimming, case-sensitive, empty items match nothing),
    never ``op_type``, and drops null values.  ``row_key`` is the projected
    text of ``sink_row_key``, null if missing or empty.  ``from_seq``
    identifies the rule version (null for the preload).
    """
    rules = broadcast_if_small(validity.where(F.col("has_rule")).select(
        "source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key", "from_seq", "to_seq"))
    cond = (changes["table_name"] == rules["source_table"]) & in_range(
        changes["seq"], rules["from_seq"], rules["to_seq"])
    if only is not None:
        cond = cond & only
    joined = changes.join(rules, cond, how)
    items = column_items(F.col("sink_columns"))
    cols = F.map_filter(
        F.col("data"),
        lambda k, v: v.isNotNull() & (k != F.lit(RESERVED_FIELD)) & F.array_contains(items, k))
    projected = joined.select(
        "seq", "source_table", "sink_table", "sink_family", F.col("type").alias("op_type"),
        "sink_row_key", "from_seq", cols.alias("cols"), *keep)
    key = F.try_element_at(F.col("cols"), F.col("sink_row_key"))
    return projected.withColumn("row_key", F.when(key != "", key))


def with_sink_state(routed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``sink_exists``: whether the routed record's table exists at its seq."""
    live = broadcast_if_small(ranges.where(F.col("exists")).select(
        F.col("sink_table").alias("_sink"), F.col("from_seq").alias("_from"), F.col("to_seq").alias("_to")))
    cond = (routed["sink_table"] == live["_sink"]) & in_range(routed["seq"], live["_from"], live["_to"])
    marked = routed.join(live, cond, "left")
    return marked.withColumn("sink_exists", F.col("_sink").isNotNull()).drop("_sink", "_from", "_to")
