"""Physical plan checks: routing never shuffles the log, the fold stays in the JVM
and pre-aggregates, and scans read only what they need."""

import shutil

from pyspark.sql import functions as F

from dimkeeper.operators.envelopes import parse_envelopes
from dimkeeper.operators.fold import base_events, cell_events, fold_cells
from dimkeeper.operators.routing import route_changes
from dimkeeper.plans import replay
from dimkeeper.plans.replay import Replay
from dimkeeper.sources.changelog import decoded_messages, read_changelog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_routing_is_a_broadcast_join(spark, sf0001):
    r = Replay(spark, sf0001)
    plan = _plan(route_changes(r.admitted, r.validity))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_fold_has_no_python_and_pre_aggregates(spark, sf0001):
    r = Replay(spark, sf0001)
    plan = _plan(fold_cells(base_events(r.base_cells).unionByName(cell_events(r.applied)), r.live_sinks))
    assert "Python" not in plan and "ArrowEval" not in plan
    # The per-cell reduction runs map-side before its shuffle.
    assert "partial_max" in plan


def test_change_log_scan_is_pruned_and_filtered(spark, sf0001):
    raw = read_changelog(spark, sf0001).where(F.col("seq") < F.lit(10 ** 18))
    env = parse_envelopes(decoded_messages(raw, distinct=False), keep=())
    plan = _plan(env.select("seq", "table_name"))
    scans = [line for line in plan.splitlines() if "db_changes" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        read = line[line.index("ReadSchema"):]
        assert "value" in read and "topic_offset" not in read
        assert "LessThan(seq," in line


def test_many_repeated_messages_do_not_shuffle_the_log(spark):
    log = spark.range(210_000).selectExpr("id AS seq", "0 AS topic_partition", "id AS topic_offset", "timestamp_seconds(id) AS arrived_at",
                                          "CAST('{}' AS binary) AS value")
    plan = _plan(decoded_messages(log.unionByName(log)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
