"""What a live run did with its two inputs, which it reads at different speeds.

A log of micro-batches tells how far each input had been read. It holds one short row per batch, so it is
broadcast to the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkeeper.operators.common import SEQ_MIN, broadcast_if_small
from dimkeeper.operators.ordered import with_position
from dimkeeper.plans.replay import DEFAULT_DATABASE, Replay
from dimkeeper.session import new_work_dir
from dimkeeper.sources.changelog import read_changelog
from dimkeeper.sources.rules import read_rule_changes, read_rule_snapshot
from dimkeeper.sources.store import read_dim_cells
from dimkeeper.sources.tables import read_table
from dimkeeper.store import DimensionStore


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the range of each input that it took: ``(changes_from, changes_upto]``, ``(rules_from, rules_upto]``."""
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("batch_id")
    out = read_table(spark, folder, "load_batches").groupBy("batch_id").agg(
        F.max("changes_to").alias("changes_to"), F.max("rules_to").alias("rules_to"))
    for name in ("changes", "rules"):
        out = out.withColumn(f"{name}_upto", F.coalesce(F.max(f"{name}_to").over(so_far), F.lit(SEQ_MIN)))
        out = out.withColumn(f"{name}_from", F.coalesce(F.lag(f"{name}_upto").over(before), F.lit(SEQ_MIN)))
    return out.drop("changes_to", "rules_to")


def _counts_up_to(seqs: DataFrame, points: DataFrame) -> DataFrame:
    """For each ``point``, how many distinct seqs are not above it. Every seq is counted once, at the next point."""
    every = F.broadcast(points.agg(F.array_sort(F.collect_set("point")).alias("points")))
    at = F.array_min(F.filter("points", lambda p: p >= F.col("seq")))
    counted = seqs.distinct().join(every).groupBy(at.alias("point")).agg(F.count(F.lit(1)).alias("n"))
    up_to = Window.orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
    return points.distinct().join(counted, "point", "left").select(
        "point", F.coalesce(F.sum("n").over(up_to), F.lit(0)).cast("bigint").alias("n"))


def stream_lag_report(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Per batch of a live run: messages taken, rule changes not read yet though older than the data, how many
    messages they lag behind, and how many were routed too early because of them."""
    r = Replay(spark, folder, database=database)
    batches = read_positions(spark, folder).cache()
    rules = read_rule_changes(spark, folder).select("seq").distinct()
    sources = r.images.select("seq", "source_table")
    pending = batches.join(broadcast_if_small(rules.join(sources, "seq", "left")),
                           (F.col("seq") <= F.col("changes_upto")) & (F.col("seq") > F.col("rules_upto"))).cache()
    oldest = pending.groupBy("batch_id").agg(F.count(F.lit(1)).alias("pending_rules"), F.min("seq").alias("oldest"))
    out = batches.join(oldest, "batch_id", "left").cache()

    points = out.select(F.explode(F.array("changes_from", "changes_upto", "oldest")).alias("point")).where("point IS NOT NULL")
    changes = _counts_up_to(read_changelog(spark, folder).select("seq"), points).cache()
    points = out.select(F.explode(F.array("rules_from", "rules_upto")).alias("point"))
    counts = {"changes_from": changes, "changes_upto": changes, "oldest": changes}
    counts |= dict.fromkeys(("rules_from", "rules_upto"), _counts_up_to(rules, points).cache())
    for name, table in counts.items():
        out = out.join(table.select(F.col("point").alias(name), F.col("n").alias(f"n_{name}")), name, "left")

    per_source = broadcast_if_small(pending.groupBy("batch_id", "changes_from", "changes_upto", "source_table")
                                    .agg(F.min("seq").alias("rule_seq")))
    early = (r.envelopes.select("seq", "table_name").join(
        per_source, (F.col("table_name") == F.col("source_table")) & (F.col("seq") > F.col("changes_from"))
        & (F.col("seq") <= F.col("changes_upto")) & (F.col("seq") > F.col("rule_seq")))
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_misordered")))
    return out.join(early, "batch_id", "left").select(
        "batch_id", (F.col("n_changes_upto") - F.col("n_changes_from")).alias("n_changes"),
        (F.col("n_rules_upto") - F.col("n_rules_from")).alias("n_rules"),
        F.coalesce("pending_rules", F.lit(0)).cast("bigint").alias("pending_rules"),
        F.coalesce(F.col("n_changes_upto") - F.col("n_oldest"), F.lit(0)).cast("bigint").alias("lag_changes"),
        F.coalesce("n_misordered", F.lit(0)).cast("bigint").alias("n_misordered"))


def dim_live_replay(spark: SparkSession, folder: str, store_root: str | None = None,
                    database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replay the load in the order in which a live run read its inputs, into a store of its own, and return every
    cell that differs from the replay in arrival order."""
    batches = broadcast_if_small(read_positions(spark, folder))
    changes, rules = read_changelog(spark, folder), read_rule_changes(spark, folder)

    def taken(df: DataFrame, name: str) -> DataFrame:
        return df.distinct().join(batches, (F.col("seq") > F.col(f"{name}_from")) & (F.col("seq") <= F.col(f"{name}_upto")))

    read = taken(changes.select("seq", "topic_partition", "topic_offset"), "changes").select(
        "batch_id", F.lit(True).alias("is_data"), "topic_partition", "topic_offset", "seq").unionByName(
        taken(rules.select("seq"), "rules").select("batch_id", F.lit(False).alias("is_data"), "seq"), True)
    order = with_position(read, ["batch_id", "is_data", "topic_partition", "topic_offset", "seq"]).select(
        "is_data", "seq", "position").checkpoint()

    def in_live_order(df: DataFrame, which: str) -> DataFrame:
        return df.join(order.where(which).drop("is_data"), "seq").withColumn("seq", F.col("position")).drop("position")

    store = DimensionStore(spark, store_root or new_work_dir(spark, "live-replay"), database=database)
    # Both replays read the same messages, so they are parsed once.
    replay = Replay(spark, folder, database=database)
    store.run_batch(0, in_live_order(replay.envelopes, "is_data"), in_live_order(rules, "NOT is_data"),
                    preload=read_rule_snapshot(spark, folder), base_cells=read_dim_cells(spark, folder))
    cell = ["sink_table", "row_key", "qualifier"]
    live = store.cells().select(*cell, F.col("value").alias("live_value"))
    ordered = replay.final_cells.select(*cell, F.col("value").alias("ordered_value"))
    return live.join(ordered, cell, "full").where(~F.col("live_value").eqNullSafe(F.col("ordered_value")))
