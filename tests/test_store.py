"""The versioned store: batch-by-batch merges equal one replay; replays are idempotent."""

import json
from pathlib import Path

import model
import pytest
from pyspark.sql import functions as F

from dimkeeper.plans import dimensions, store_jobs
from dimkeeper.plans.store_jobs import replay_into_store
from dimkeeper.session import new_work_dir
from dimkeeper.sources import changelog, rules as rule_src, store as store_src
from dimkeeper.store import DimensionStore, dimension_store
from dimkeeper.streaming.jobs import in_read_order


def _cells(df):
    return sorted((r.sink_table, r.row_key, r.qualifier, r.value) for r in df.collect())


def _bounds(spark, folder, n):
    qs = [i / n for i in range(1, n)]
    row = changelog.read_changelog(spark, folder).agg(F.percentile_approx("seq", qs, 10000).alias("b")).first()
    return sorted(set(int(b) for b in row.b))


def test_batches_equal_one_replay_and_rejects_once(spark, odd):
    want = model.replay(odd)
    store = DimensionStore(spark, new_work_dir(spark, "test-store"))
    ids = replay_into_store(spark, odd, store, bounds=_bounds(spark, odd, 4))
    assert len(ids) >= 3
    assert _cells(store.cells()) == model.cells(want)
    rejects = {r.seq: r.reason for r in store.rejects().collect()}
    assert rejects == want.rejects


def test_rerunning_a_batch_changes_nothing(spark, sf0001):
    store = DimensionStore(spark, new_work_dir(spark, "test-rerun"))
    bounds = _bounds(spark, sf0001, 3)
    replay_into_store(spark, sf0001, store, bounds=bounds)
    before = _cells(store.cells())
    raw = changelog.read_changelog(spark, sf0001)
    rules = rule_src.read_rule_changes(spark, sf0001)
    last = store.last_committed()
    lo = bounds[-1]
    store.run_batch(last, raw.where(F.col("seq") >= lo), rules.where(F.col("seq") >= lo))
    assert _cells(store.cells()) == before
    assert before == model.cells(model.replay(sf0001))


def test_from_empty_store(spark, sf0001):
    store = DimensionStore(spark, new_work_dir(spark, "test-empty"))
    replay_into_store(spark, sf0001, store, from_empty=True, bounds=_bounds(spark, sf0001, 2))
    assert _cells(store.cells()) == model.cells(model.replay(sf0001, from_empty=True))


def test_merging_a_day_equals_the_state_at_the_next_day(spark, sf0001):
    merged = _cells(store_jobs.dim_merge_day(spark, sf0001, "2026-03-05"))
    bound = store_jobs.first_seq_at(spark, sf0001, "2026-03-06 00:00:00")
    assert merged == _cells(dimensions.dim_as_of(spark, sf0001, seq_bound=bound))
    assert merged == model.cells(model.replay(sf0001, seq_below=bound))


@pytest.mark.parametrize("rules_in", [[1, 2, 3, 3], [3, 3, 3, 3], [0, 0, 0, 0]])
def test_late_or_early_rules_change_nothing(spark, sf0001, rules_in):
    """Part i of the rule changes arrives with data part ``rules_in[i]``."""
    edges = [-1, *_bounds(spark, sf0001, 4), 2 ** 62]
    raw, rules = changelog.read_changelog(spark, sf0001), rule_src.read_rule_changes(spark, sf0001)
    part = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("seq"))) - 1
    arrival = F.element_at(F.array(*map(F.lit, rules_in)), part + 1)
    store = DimensionStore(spark, new_work_dir(spark, "test-late"))
    for i in range(4):
        store.run_batch(i, raw.where(part == i), rules.where(arrival == i),
                        preload=rule_src.read_rule_snapshot(spark, sf0001) if i == 0 else None,
                        base_cells=store_src.read_dim_cells(spark, sf0001) if i == 0 else None)
    want = model.replay(sf0001)
    assert _cells(store.cells()) == model.cells(want)
    assert {r.seq: r.reason for r in store.rejects().collect()} == want.rejects


def test_days_merge_one_after_another_into_one_store(spark, sf0001, tmp_path):
    for day, following in [("2026-03-05", "2026-03-06"), ("2026-03-06", "2026-03-07")]:
        merged = _cells(store_jobs.dim_merge_day(spark, sf0001, day, str(tmp_path / "days")))
        bound = store_jobs.first_seq_at(spark, sf0001, f"{following} 00:00:00")
        assert merged == model.cells(model.replay(sf0001, seq_below=bound))


def test_topic_messages_keep_their_order_within_a_partition(spark):
    """Records made up for the test: two partitions, all in one millisecond, offsets on both sides of 1024."""
    records = spark.createDataFrame(
        [(p, o, 0, f"{p}/{o}".encode()) for p in (0, 1) for o in range(1000, 1050)],
        "partition int, offset bigint, t long, value binary").withColumn("timestamp", F.timestamp_millis("t"))
    changes = changelog.changelog_columns(records)
    assert changes.select("seq").distinct().count() == 100
    batch = changes.withColumn("is_data", F.lit(True)).unionByName(
        rule_src.rule_change_columns(records.limit(1)).select("seq", F.lit(False).alias("is_data")), True)
    first, second = (in_read_order(batch, i).orderBy("seq").collect() for i in (0, 1))
    assert [r.is_data for r in first] == [False] + [True] * 100
    assert [(r.topic_partition, r.topic_offset) for r in first[1:]] == [(p, o) for p in (0, 1) for o in range(1000, 1050)]
    assert first[-1].seq < second[0].seq


def _folders(root, pattern):
    return sorted(Path(root.removeprefix("file:")).glob(pattern))


def test_small_batches_write_little_and_old_ones_go(spark, sf0001, monkeypatch):
    """Layers are merged on reading and now and then on writing; messages and layers that no kept batch needs are removed."""
    monkeypatch.setattr(dimension_store, "MOST_LAYERS", 2)
    raw, rules = changelog.read_changelog(spark, sf0001), rule_src.read_rule_changes(spark, sf0001)
    bounds = _bounds(spark, sf0001, 3)
    store = DimensionStore(spark, new_work_dir(spark, "test-layers"), keep_batches=1)
    replay_into_store(spark, sf0001, store, bounds=bounds)
    assert _cells(store.cells()) == model.cells(model.replay(sf0001))

    # One more change of one user, made up for the test.
    old = store.cells().where("sink_table = 'dim_user_info'").orderBy("row_key").first()
    record = json.dumps({"database": "shop", "table": "user_info", "type": "update", "data": {"id": old.row_key, "name": "New name"}})
    last = store.newest_seq()
    change = spark.createDataFrame([(last + 10, 0, 1, None, record.encode())], changelog.CHANGELOG_SCHEMA)
    before = _cells(store.cells())
    result = store.run_batch(3, change, rules.limit(0))
    assert result.touched == ["dim_user_info"]
    written = spark.read.parquet(store._part(3, "cells"))
    assert written.select("bucket").distinct().count() == 1 and {r.row_key for r in written.collect()} >= {old.row_key}
    assert written.count() < store.cells().where("sink_table = 'dim_user_info'").count() / 4
    changed = {(t, k, q): v for t, k, q, v in before} | {("dim_user_info", old.row_key, q): v for q, v in (("id", old.row_key), ("name", "New name"))
                                                         if q in {r.qualifier for r in written.collect()}}
    assert {(t, k, q): v for t, k, q, v in _cells(store.cells())} == changed
    assert _cells(store.cells(2)) == before  # the batch before can still be read, and run again

    assert len(_folders(store.root, "batches/*/staged")) == 2 and not _folders(store.root, "base")
    needed = {b for t in [*store.catalog(2).collect(), *store.catalog(3).collect()] for layers in t.layers.values() for b in layers}
    assert {int(f.parent.parent.name) for f in _folders(store.root, "batches/*/cells/sink_table=*")} == needed

    # A store that is opened again goes on; a rule older than all messages kept is reported.
    image = {"source_table": "user_info", "sink_table": "dim_late", "sink_columns": "id,name", "sink_family": "info", "sink_row_key": "id"}
    late = spark.createDataFrame([(5, json.dumps({"before": None, "after": image, "op": "c"}))], "seq bigint, value string")
    again = DimensionStore(spark, store.root, keep_batches=1)
    again.run_batch(4, change.withColumn("seq", F.col("seq") + 10), late)
    reported = again.rejects().where(F.col("reason") == dimension_store.LATE_RULE).collect()
    assert [(r.seq, r.value) for r in reported] == [(5, "c user_info dim_late")]
