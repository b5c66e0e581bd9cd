"""Operators on small rows built here, checked against brute force."""

import random
from pyspark.sql import functions as F

from dimkeeper.operators.common import spread
from dimkeeper.operators.fold import cell_events, fold_cells, upsert_deltas
from dimkeeper.operators.sketches import heavy_hitters


def _random_history(rnd, n):
    """Made-up routed changes on two tables and a few keys, one of them hot."""
    out = []
    for seq in range(1, n + 1):
        t = rnd.choice(["d1", "d2"])
        k = "1" if rnd.random() < 0.4 else str(rnd.randint(2, 5))
        op = rnd.choice(["insert", "update", "update", "delete", "bootstrap-insert"])
        cols = {"id": k}
        for q in ["a", "b", "c"]:
            if rnd.random() < 0.5:
                cols[q] = rnd.choice(["", "x", "y", "1.50"])
        out.append((seq * 10, t, k, op, cols))
    return out


def _brute(history, cuts, live):
    tables = {t: {} for t in live}
    events = [(s, "row", (t, k, op, cols)) for s, t, k, op, cols in history]
    events += [(c, "cut", t) for t, cs in cuts.items() for c in cs]
    for s, kind, ev in sorted(events):
        if kind == "cut":
            tables[ev] = {}
            continue
        t, k, op, cols = ev
        if op == "delete":
            tables[t].pop(k, None)
        else:
            tables[t].setdefault(k, {}).update(cols)
    return sorted((t, k, q, v) for t, rows in tables.items() for k, row in rows.items() for q, v in row.items())


def test_fold_matches_sequential_application(spark):
    rnd = random.Random(3)
    for _ in range(3):
        history = _random_history(rnd, 80)
        cuts = {"d1": [255], "d2": []}
        routed = spark.createDataFrame(history, "seq bigint, sink_table string, row_key string, op_type string, "
                                                "cols map<string,string>")
        live = spark.createDataFrame([("d1", 255), ("d2", None)], "sink_table string, last_cut bigint")
        got = sorted((r.sink_table, r.row_key, r.qualifier, r.value)
                     for r in fold_cells(cell_events(routed), live).collect())
        assert got == _brute(history, cuts, ["d1", "d2"])


def test_deltas_of_consecutive_ranges_compose(spark):
    rnd = random.Random(5)
    history = _random_history(rnd, 120)
    cuts = spark.createDataFrame([("d1", [455])], "sink_table string, cuts array<bigint>")

    def deltas(rows):
        df = spark.createDataFrame(rows, "seq bigint, sink_table string, row_key string, op_type string, "
                                         "cols map<string,string>")
        return {(r.sink_table, r.row_key): (r.deleted, dict(r.cols)) for r in upsert_deltas(cell_events(df), cuts).collect()}

    def apply(state, ds):
        state = {k: dict(v) for k, v in state.items()}
        for key, (deleted, cols) in ds.items():
            if deleted:
                if cols:
                    state[key] = dict(cols)
                else:
                    state.pop(key, None)
            else:
                state.setdefault(key, {}).update(cols)
        return state

    start = {("d1", "9"): {"id": "9", "a": "old"}, ("d2", "1"): {"id": "1", "c": "old"}}
    first, second = history[:50], history[50:]
    stepwise = apply(apply(start, deltas(first)), deltas(second))
    at_once = apply(start, deltas(history))
    assert stepwise == at_once


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    rows = [("t", "1")] * 3000 + [("t", "2")] * 800 + [("u", str(rnd.randint(3, 5000))) for _ in range(20000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "table_name string, id string").repartition(6)
    cands, n, err = heavy_hitters(df, ["table_name", "id"], capacity=200)
    assert n == len(rows) and err <= n / 201
    est = {(r.table_name, r.id): r.est_count for r in cands.collect()}
    assert 3000 - err <= est[("t", "1")] <= 3000
    assert 800 - err <= est[("t", "2")] <= 800


def test_a_part_of_a_table_is_dealt_out_evenly(spark):
    rows = spark.range(0, 8000, numPartitions=8).where("id < 1000")
    sizes = [r[0] for r in spread(rows, part=True).groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 1000 and max(sizes) < 300
