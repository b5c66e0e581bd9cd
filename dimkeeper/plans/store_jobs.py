"""Jobs that write the dimension store: full replays and day-by-day merges.

Each job writes below a fresh folder of the session's shared work root (see
:func:`dimkeeper.session.new_work_dir`) unless a store root is given, and
returns what the store holds afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.functions.typed import utc_date, utc_timestamp
from dimkeeper.operators.envelopes import parse_envelopes
from dimkeeper.operators.fold import base_events, cell_events, fold_cells
from dimkeeper.operators.rules import initial_sinks
from dimkeeper.plans.dimensions import CELLS, restored_cells
from dimkeeper.plans.replay import DEFAULT_DATABASE, Replay
from dimkeeper.session import new_work_dir
from dimkeeper.sources import changelog, rules as rule_src, store as store_src
from dimkeeper.sources.changelog import decoded_messages
from dimkeeper.store import DayCopies, DimensionStore, write_tables


def _store(spark: SparkSession, root: str | None, name: str, database: str) -> DimensionStore:
    return DimensionStore(spark, root or new_work_dir(spark, name), database=database)


def replay_into_store(spark: SparkSession, folder: str, store: DimensionStore, from_empty: bool = False,
                      bounds: list[int] | None = None, on_batch=None, max_batches: int | None = None,
                      start_at: int | None = None) -> list[int]:
    """Replay the log of ``folder`` into ``store`` in batches cut at ``bounds``
    (seqs; batch i holds data and rule changes with bounds[i-1] <= seq <
    bounds[i]; ``start_at`` leaves out what is older).  Returns the batch
    ids written."""
    raw = changelog.read_changelog(spark, folder)
    rule_changes = rule_src.read_rule_changes(spark, folder)
    preload = rule_src.read_rule_snapshot(spark, folder)
    base = None if from_empty else store_src.read_dim_cells(spark, folder)
    edges = [start_at] + list(bounds or []) + [None]
    last = store.last_committed()
    start = 0 if last is None else last + 1
    n_batches = len(edges) - 1 if max_batches is None else min(max_batches, len(edges) - 1)
    ids = []
    for i in range(n_batches):
        lo, hi = edges[i], edges[i + 1]

        def window(df: DataFrame) -> DataFrame:
            if lo is not None:
                df = df.where(F.col("seq") >= F.lit(lo))
            if hi is not None:
                df = df.where(F.col("seq") < F.lit(hi))
            return df

        batch_id = start + i
        changes = window(raw)
        if lo is not None or hi is not None:
            changes = parse_envelopes(decoded_messages(changes, distinct=False, part=True), keep=())
        store.run_batch(batch_id, changes, window(rule_changes), preload=preload, base_cells=base)
        ids.append(batch_id)
        if on_batch is not None:
            on_batch(batch_id)
    return ids


def dim_sync_batch(spark: SparkSession, folder: str, store_root: str | None = None,
                   database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replay the whole log against the changing rules, starting from the
    stored dimensions; writes every table and the rejects, returns the cells."""
    store = _store(spark, store_root, "dim-sync", database)
    replay_into_store(spark, folder, store)
    return store.cells().select(*CELLS)


def dim_sync_from_empty(spark: SparkSession, folder: str, store_root: str | None = None,
                        database: str = DEFAULT_DATABASE) -> DataFrame:
    """First deployment: replay into an empty store where only the preloaded
    rules' tables exist at the start."""
    store = _store(spark, store_root, "dim-sync-empty", database)
    replay_into_store(spark, folder, store, from_empty=True)
    return store.cells().select(*CELLS)


def first_seq_at(spark: SparkSession, folder: str, timestamp: dt.datetime | str) -> int | None:
    """The first seq arriving at or after ``timestamp`` (UTC)."""
    return (changelog.read_changelog(spark, folder)
            .where(F.col("arrived_at") >= utc_timestamp(str(timestamp)))
            .agg(F.min("seq")).first()[0])


def _day_bounds(spark: SparkSession, folder: str) -> tuple[list[dt.date], list[int | None]]:
    """Days of the log and, for each day, the first seq of the next day."""
    lo, hi = (changelog.read_changelog(spark, folder)
              .agg(utc_date(F.min("arrived_at")), utc_date(F.max("arrived_at"))).first())
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    # One pass: first seq per arrival day, then the next day's first seq.
    firsts = {r["day"]: r["s"] for r in (changelog.read_changelog(spark, folder)
                                         .groupBy(utc_date(F.col("arrived_at")).alias("day"))
                                         .agg(F.min("seq").alias("s")).collect())}
    bounds = []
    for d in days:
        later = [firsts[x] for x in firsts if x > d]
        bounds.append(min(later) if later else None)
    return days, bounds


def dim_merge_day(spark: SparkSession, folder: str, day: str = "2026-03-05", store_root: str | None = None,
                  database: str = DEFAULT_DATABASE) -> DataFrame:
    """Merge one day of changes into the tables as stored at the end of the
    previous day (a daily batch); only the cells changed that day are
    written. Messages from before the day that the store lacks are merged
    first, so days can be merged one after another into one store."""
    d = dt.date.fromisoformat(day)
    start = first_seq_at(spark, folder, f"{d} 00:00:00")
    end = first_seq_at(spark, folder, f"{d + dt.timedelta(days=1)} 00:00:00")
    store = _store(spark, store_root, "dim-merge-day", database)
    newest = store.newest_seq()
    missing = changelog.read_changelog(spark, folder).where(F.col("seq") < F.lit(start))
    if newest is not None and missing.where(F.col("seq") > F.lit(newest)).isEmpty():
        ids = replay_into_store(spark, folder, store, bounds=[end] if end is not None else [], max_batches=1, start_at=start)
    else:
        bounds = [b for b in (start, end) if b is not None]
        ids = replay_into_store(spark, folder, store, bounds=bounds, max_batches=2 if start is not None else 1,
                                start_at=None if newest is None else newest + 1)
    return store.cells(ids[-1]).select(*CELLS)


def dim_size_daily(spark: SparkSession, folder: str, store_root: str | None = None,
                   database: str = DEFAULT_DATABASE) -> DataFrame:
    """Row and cell counts of every table at the end of each day, from one
    daily batch per day written into the store."""
    days, bounds = _day_bounds(spark, folder)
    store = _store(spark, store_root, "dim-size-daily", database)
    cut = [b for b in bounds if b is not None]
    ids = replay_into_store(spark, folder, store, bounds=cut)
    frames = []
    for day, batch_id in zip(days, ids):
        frames.append(store.table_sizes(batch_id).select(
            F.lit(day).cast("date").alias("day"), "sink_table", "n_rows", "n_cells"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def copies_by_day(spark: SparkSession, folder: str, keep_days: int, database: str = DEFAULT_DATABASE) -> DayCopies:
    """Merge the log day by day and keep the tables as they stood at the end of each of the last days.

    A day reads only the tables that its changes and rules touch, in the form that the day before left.
    """
    days, bounds = _day_bounds(spark, folder)
    copies = DayCopies(spark, new_work_dir(spark, "dim-days"))
    log = Replay(spark, folder, database=database)
    existing = {r[0] for r in initial_sinks(log.dim_cells, log.snapshot).collect()}
    stored = log.base_cells.groupBy("sink_table", "row_key", "qualifier").agg(F.max("value").alias("value"))
    copies.add(None, stored, existing, existing)
    start, before = None, None
    for day, end in zip(days, bounds):
        live = {r["sink_table"]: r["last_cut"] for r in Replay(spark, folder, database=database, seq_below=end).live_sinks.collect()}
        # Cuts of earlier days are in the tables already.
        cuts = {t: cut for t, cut in live.items() if cut is not None and (start is None or cut >= start)}
        changes = log.applied
        if start is not None:
            changes = changes.where(F.col("seq") >= F.lit(start))
        if end is not None:
            changes = changes.where(F.col("seq") < F.lit(end))
        touched = {r[0] for r in changes.select("sink_table").distinct().collect()} | set(cuts)
        sinks = spark.createDataFrame([(t, cuts.get(t)) for t in live if t in touched], "sink_table string, last_cut bigint")
        events = base_events(copies.cells(before, touched)).unionByName(cell_events(changes))
        copies.add(day, fold_cells(events, sinks), set(live), touched, before)
        copies.keep_last(keep_days)
        start, before = end, day
    return copies


def dim_store_retention(spark: SparkSession, folder: str, keep_days: int = 3, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Which stored copy holds each table at the end of each of the last days, after retiring the others."""
    return copies_by_day(spark, folder, keep_days, database).catalog()


def dim_backfill(spark: SparkSession, folder: str, output: str | None = None,
                 database: str = DEFAULT_DATABASE) -> DataFrame:
    """Restore what rule edits threw away or never stored: replay old store and log under the final rules.

    Writes the filled dimension tables, one folder per table, to ``output`` and the restored cells beside
    them; returns the restored cells. Cells that the tables hold are never changed.
    """
    output = output or new_work_dir(spark, "dim-backfill")
    replay = Replay(spark, folder, database=database)
    restored_cells(replay).write.parquet(f"{output}/restored")
    restored = spark.read.parquet(f"{output}/restored")
    write_tables(replay.final_cells.select(*CELLS).unionByName(restored), f"{output}/tables")
    return restored
