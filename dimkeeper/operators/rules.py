"""Routing rules over time: images, validity ranges, final state, table lifecycle.

All inputs here come from the configuration table (its preload and change
stream), which holds one row per source table and a short history, so these
DataFrames are small.  Windows over them are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkeeper.functions.json import parse_object
from dimkeeper.sources.rules import RULE_FIELDS, RULE_SCHEMA

RULE_RECORD_SCHEMA = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("before", RULE_SCHEMA),
    T.StructField("after", RULE_SCHEMA),
])


def rule_images(rule_changes: DataFrame) -> DataFrame:
    """One row per distinct ``seq``: ``op`` and the rule image (``before`` for a
    delete, else ``after``).  Records that are not a JSON object with an op are
    left out."""
    rec = parse_object(F.col("value"), RULE_RECORD_SCHEMA)
    parsed = (rule_changes.dropDuplicates(["seq"])
              .select("seq", rec.alias("r"))
              .where(F.col("r").isNotNull() & F.col("r.op").isNotNull()))
    image = F.when(F.col("r.op") == "d", F.col("r.before")).otherwise(F.col("r.after"))
    return parsed.select("seq", F.col("r.op").alias("op"), *[image.getField(f).alias(f) for f in RULE_FIELDS])


def rule_validity(snapshot: DataFrame, images: DataFrame) -> DataFrame:
    """Validity ranges of rules per source table.

    The preloaded rule holds from the start (``from_seq`` null) until the first
    change for its source; each change holds from its seq until the next change
    for the same source (``to_seq`` null if none).  A range opened by a delete
    has ``has_rule`` false and null rule fields.
    """
    preload = snapshot.select(
        *RULE_FIELDS, F.lit(None).cast("bigint").alias("from_seq"), F.lit(True).alias("has_rule"),
        F.lit("r").alias("op"))
    changes = images.where(F.col("source_table").isNotNull()).select(
        "source_table",
        *[F.when(F.col("op") != "d", F.col(f)).alias(f) for f in RULE_FIELDS[1:]],
        F.col("seq").alias("from_seq"), (F.col("op") != "d").alias("has_rule"), "op")
    ranges = preload.unionByName(changes)
    w = Window.partitionBy("source_table").orderBy(F.col("from_seq").asc_nulls_first())
    return ranges.withColumn("to_seq", F.lead("from_seq").over(w)).select(
        "source_table", "from_seq", "to_seq", "has_rule", *RULE_FIELDS[1:], "op")


def rule_state_final(snapshot: DataFrame, images: DataFrame) -> DataFrame:
    """The rule in force per source table after the whole change stream."""
    last = (images.where(F.col("source_table").isNotNull())
            .groupBy("source_table")
            .agg(F.max_by(F.struct(*RULE_FIELDS[1:], "op"), "seq").alias("r"), F.max("seq").alias("last_seq")))
    from_changes = last.where(F.col("r.op") != "d").select(
        "source_table", *[F.col("r").getField(f).alias(f) for f in RULE_FIELDS[1:]],
        F.col("r.op").alias("op"), "last_seq")
    untouched = snapshot.join(last.select("source_table"), "source_table", "left_anti").select(
        *RULE_FIELDS, F.lit("r").alias("op"), F.lit(None).cast("bigint").alias("last_seq"))
    return from_changes.unionByName(untouched)


def lifecycle_action(op: Column) -> Column:
    return (F.when(op.isin("r", "c"), F.lit("create"))
            .when(op == "d", F.lit("drop"))
            .otherwise(F.lit("recreate")))


def table_lifecycle(snapshot: DataFrame, images: DataFrame) -> DataFrame:
    """Dimension-table creates, drops and empties caused by the rules, in order.

    Preloaded rules create their sinks at seq null.  ``r``/``c`` create the
    after sink (no effect if it exists), ``d`` drops the before sink, any other
    op drops and recreates the after sink, leaving it empty.  ``sink_family``
    is carried for the catalog.
    """
    pre = snapshot.select(
        F.lit(None).cast("bigint").alias("seq"), F.lit("r").alias("op"), "sink_table",
        F.lit("create").alias("action"), "sink_family")
    changes = images.where(F.col("sink_table").isNotNull()).select(
        "seq", "op", "sink_table", lifecycle_action(F.col("op")).alias("action"), "sink_family")
    return pre.unionByName(changes).dropDuplicates(["seq", "op", "sink_table", "action"])


def sink_ranges(initial_sinks: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """When each dimension table exists: ``sink_table, from_seq, to_seq, exists``.

    ``initial_sinks`` lists the tables that exist before the log (column
    ``sink_table``).  Creates and recreates make a table exist, drops remove it.
    """
    start = initial_sinks.select("sink_table").distinct().select(
        "sink_table", F.lit(None).cast("bigint").alias("from_seq"), F.lit(True).alias("exists"))
    events = lifecycle.where(F.col("seq").isNotNull()).select(
        "sink_table", F.col("seq").alias("from_seq"), (F.col("action") != "drop").alias("exists"))
    w = Window.partitionBy("sink_table").orderBy(F.col("from_seq").asc_nulls_first())
    return start.unionByName(events).withColumn("to_seq", F.lead("from_seq").over(w))


def sink_cuts(lifecycle: DataFrame) -> DataFrame:
    """Per table, the seqs at which it was dropped or emptied."""
    return (lifecycle.where(F.col("seq").isNotNull() & F.col("action").isin("drop", "recreate"))
            .groupBy("sink_table").agg(F.array_sort(F.collect_set("seq")).alias("cuts")))


def sinks_at_end(ranges: DataFrame, cuts: DataFrame) -> DataFrame:
    """Tables that exist after the whole rule history, with their last cut."""
    last = ranges.where(F.col("to_seq").isNull() & F.col("exists")).select("sink_table")
    return last.join(cuts, "sink_table", "left").select(
        "sink_table", F.array_max(F.col("cuts")).alias("last_cut"))


def initial_sinks(dim_cells: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Tables that exist before the log: those holding cells and those the
    preloaded rules name."""
    sinks = snapshot.select("sink_table").where(F.col("sink_table").isNotNull())
    if dim_cells is not None:
        sinks = sinks.unionByName(dim_cells.select("sink_table").distinct())
    return sinks.distinct()
