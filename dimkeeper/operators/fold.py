"""Fold routed changes into dimension cells.

The store is last-writer-wins by ``seq``, per cell:

* a put sets each of its non-null columns; a null or missing column keeps
  the stored cell;
* a delete removes every cell of its row written before it;
* a drop or empty of a table removes every cell of that table written before it.

So a cell survives when it is the latest write of its column and is newer than
the row's last delete and the table's last cut.  This is a commutative and
associative reduction: it gives the same cells for any split of the log into
batches, in any order, and replaying a batch changes nothing.

It runs as two aggregations.  The first, per cell, keeps ``max(struct(seq,
value))`` and is combined map-side before the shuffle, so a row receiving a
large share of the log (a hot product) is reduced to one row per column and
map task before it moves.  The second, a window per row over those reduced
cells (at most one per column plus the delete marker), finds the row's last
delete.  No step gathers a row's raw history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimkeeper.operators.common import SEQ_MIN, broadcast_if_small, seq_or_min

CELL_COLUMNS = ["sink_table", "row_key", "qualifier", "value", "seq"]


def cell_events(routed: DataFrame) -> DataFrame:
    """Long form of applied routed changes: one row per put cell, and one
    marker row (``qualifier`` null) per delete."""
    puts = (routed.where(F.col("op_type") != "delete")
            .select("sink_table", "row_key", "seq", F.explode("cols").alias("qualifier", "value")))
    deletes = routed.where(F.col("op_type") == "delete").select(
        "sink_table", "row_key", F.lit(None).cast("string").alias("qualifier"),
        F.lit(None).cast("string").alias("value"), "seq")
    return puts.select(*CELL_COLUMNS).unionByName(deletes)


def base_events(cells: DataFrame) -> DataFrame:
    """Stored cells as events that predate the log (``seq`` null), unless
    they carry their own write seq."""
    seq = F.col("seq") if "seq" in cells.columns else F.lit(None).cast("bigint")
    return cells.select("sink_table", "row_key", "qualifier", "value", seq.alias("seq"))


def latest_per_cell(events: DataFrame) -> DataFrame:
    """Per (table, row, column) the newest write; per row the newest delete
    marker.  Adds ``tomb``, the row's last delete seq (null if none), and
    ``last_change``, the seq of the row's newest event."""
    reduced = (events.groupBy("sink_table", "row_key", "qualifier")
               .agg(F.max(F.struct(seq_or_min(F.col("seq")).alias("s"), F.col("value").alias("v"))).alias("w")))
    row = Window.partitionBy("sink_table", "row_key")
    return reduced.select(
        "sink_table", "row_key", "qualifier", F.col("w.v").alias("value"), F.col("w.s").alias("s"),
        F.max(F.when(F.col("qualifier").isNull(), F.col("w.s"))).over(row).alias("tomb"),
        F.max("w.s").over(row).alias("last_change"),
    )


def fold_cells(events: DataFrame, live_sinks: DataFrame, keep_tombstones: bool = False) -> DataFrame:
    """Cells that exist after applying ``events``.

    ``live_sinks`` (``sink_table, last_cut``) lists the tables that exist at
    the end and the seq of their last drop or empty (null if none).  Events
    of other tables, and events older than their table's last cut, are
    dropped before the shuffle.  Output: ``sink_table, row_key, qualifier,
    value, seq`` (seq null for cells older than the log).  With
    ``keep_tombstones`` the row's last delete is kept as a ``qualifier``-null
    row, which an incremental store needs to discard late, older writes.
    """
    sinks = broadcast_if_small(live_sinks.select("sink_table", F.col("last_cut").alias("cut")))
    alive = (events.join(sinks, "sink_table")
             .where(F.col("cut").isNull() | (seq_or_min(F.col("seq")) > F.col("cut"))).drop("cut"))
    latest = latest_per_cell(alive)
    keep = F.col("qualifier").isNotNull() & (F.col("tomb").isNull() | (F.col("s") > F.col("tomb")))
    if keep_tombstones:
        keep = keep | (F.col("qualifier").isNull() & (F.col("s") > F.lit(SEQ_MIN)))
    return latest.where(keep).select(
        "sink_table", "row_key", "qualifier", "value",
        F.when(F.col("s") > F.lit(SEQ_MIN), F.col("s")).alias("seq"))


def upsert_deltas(events: DataFrame, cuts: DataFrame) -> DataFrame:
    """One net change per row: ``sink_table, row_key, deleted, cols``.

    The row's cut is its latest delete, or the latest drop or empty of its
    table (``cuts``: ``sink_table, cuts`` array) before its last change.
    ``deleted`` says a cut exists, so the stored row is discarded first;
    ``cols`` holds the latest non-null write per column after the cut.
    """
    latest = latest_per_cell(events)
    table_cuts = broadcast_if_small(cuts)
    with_cuts = latest.join(table_cuts, "sink_table", "left")
    table_cut = F.array_max(F.filter(F.coalesce(F.col("cuts"), F.array().cast("array<bigint>")),
                                     lambda c: c < F.col("last_change")))
    cut = F.greatest(F.coalesce(F.col("tomb"), F.lit(SEQ_MIN)), F.coalesce(table_cut, F.lit(SEQ_MIN)))
    marked = with_cuts.withColumn("cut", cut)
    entry = F.when(F.col("qualifier").isNotNull() & (F.col("s") > F.col("cut")), F.struct("qualifier", "value"))
    return (marked.groupBy("sink_table", "row_key")
            .agg(F.max("cut").alias("cut"), F.collect_list(entry).alias("entries"))
            .select("sink_table", "row_key", (F.col("cut") > F.lit(SEQ_MIN)).alias("deleted"),
                    F.map_from_entries(F.col("entries")).alias("cols")))
