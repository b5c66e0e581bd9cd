"""Report queries against plain counts over the row-at-a-time model."""

from collections import Counter, defaultdict
from datetime import datetime

import model
import pytest

from dimkeeper.plans import dimensions, rules


class Log:
    """The tables of a folder as the model reads them."""

    def __init__(self, folder):
        self.folder = folder
        self.envelopes = model.envelopes(folder)
        self.by_seq = {e.seq: e for e in self.envelopes}
        self.admitted = [e for e in self.envelopes if model.admitted(e)]
        self.images = model.rule_images(folder)
        self.snapshot = [{f: r[f] for f in model.RULE_FIELDS} for r in model.read_rows(folder, "rule_snapshot")]
        self.result = model.replay(folder)
        self.keyed = [r for r in self.result.routed if r[5] is not None]
        self.cells = {c[:3]: c[3] for c in model.cells(self.result)}
        self.stored = {(c["sink_table"], c["row_key"], c["qualifier"]): c["value"] for c in model.read_rows(folder, "dim_cells")}
        self.versions = []  # (source, from, to, rule or None)
        for source in {r["source_table"] for r in self.snapshot} | {i["source_table"] for _, _, i in self.images}:
            own = [(None, r) for r in self.snapshot if r["source_table"] == source]
            own += [(s, None if op == "d" else i) for s, op, i in self.images if i["source_table"] == source]
            ends = [s for s, _ in own[1:]] + [None]
            self.versions += [(source, s, end, rule) for (s, rule), end in zip(own, ends)]

    def rule_at(self, source, seq):
        return next((s, r) for t, s, end, r in self.versions
                    if t == source and (s is None or s < seq) and (end is None or seq < end))


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def log(request):
    return Log(request.getfixturevalue(request.param))


def plain(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items(), key=lambda x: x[0]))
    return tuple(value) if isinstance(value, list) else value


def check(df, want):
    assert Counter(tuple(map(plain, row)) for row in df.collect()) == Counter(tuple(map(plain, row)) for row in want)


def day_of(e):
    return e.arrived_at.date()


def test_rule_history(spark, log):
    fields, folder = model.RULE_FIELDS, log.folder
    check(rules.rule_stream_ingest(spark, folder), [(s, op, *(i[f] for f in fields)) for s, op, i in log.images])
    check(rules.rule_validity(spark, folder), [(t, a, b, r is not None, *((r or {}).get(f) for f in fields[1:]))
                                               for t, a, b, r in log.versions])
    ops = {s: op for s, op, _ in log.images}
    check(rules.rule_state_final(spark, folder), [(t, *(r[f] for f in fields[1:]), ops.get(a, "r"), a)
                                                  for t, a, b, r in log.versions if b is None and r])
    check(rules.table_lifecycle(spark, folder), [(None, "r", s, "create") for s in {r["sink_table"] for r in log.snapshot}]
          + [x[:4] for x in log.result.lifecycle])


def test_rule_edits(spark, log):
    records = {r["seq"]: model.parse_object(r["value"]) for r in model.read_rows(log.folder, "rule_changes")}
    want = []
    for seq, record in records.items():
        if record and record["op"] == "u":
            for f in model.RULE_FIELDS:
                old, new = record["before"][f], record["after"][f]
                if old != new:
                    lists = [set(x.split(",")) if f == "sink_columns" else set() for x in (old, new)]
                    want.append((seq, record["after"]["source_table"], f, old, new, sorted(lists[1] - lists[0]), sorted(lists[0] - lists[1])))
    check(rules.rule_change_diffs(spark, log.folder), want)

    first_other = min((s for s, op, _ in log.images if op != "r"), default=float("inf"))
    stream = {i["source_table"]: i for s, op, i in log.images if s < first_other}
    preload = {r["source_table"]: r for r in log.snapshot}
    want = []
    for t in stream.keys() | preload.keys():
        differs = [f for f in model.RULE_FIELDS if t in stream and t in preload and stream[t][f] != preload[t][f]]
        status = "only_preload" if t not in stream else "only_stream" if t not in preload else "different" if differs else "same"
        want.append((t, status, differs))
    check(rules.preload_snapshot_drift(spark, log.folder), want)


def test_rule_problems(spark, log):
    low, high = float("-inf"), float("inf")
    want = []
    for t, a, b, r in log.versions:
        if r is None:
            continue
        items = r["sink_columns"].split(",")
        others = [u for u, c, d, s in log.versions if s and u != t and s["sink_table"] == r["sink_table"]
                  and (low if a is None else a) < (high if d is None else d) and (low if c is None else c) < (high if b is None else b)]
        found = {"blank_in_columns": [i for i in items if i != i.strip()], "empty_column": [i for i in items if not i],
                 "key_not_listed": [r["sink_row_key"]] if r["sink_row_key"] not in items else [],
                 "duplicate_column": [i for i in items if items.count(i) > 1], "shared_sink": others}
        want += [(t, a, problem, min(details)) for problem, details in found.items() if details]
    check(rules.rule_lint(spark, log.folder), want)


def test_stored_cells_against_the_log(spark, log):
    rows = defaultdict(dict)
    for (table, key, column), value in log.stored.items():
        rows[table, key][column] = value
    check(dimensions.dim_store_rows(spark, log.folder), [(*k, "info", cols, len(cols)) for k, cols in rows.items()])
    want = []
    for cell in log.stored.keys() | log.cells.keys():
        old, new = log.stored.get(cell), log.cells.get(cell)
        if old != new:
            want.append((*cell, "added" if old is None else "removed" if new is None else "changed", old, new))
    check(dimensions.dim_cell_diff(spark, log.folder), want)

    sent = {(r[2], r[5]): r[6] for r in log.keyed if r[4] == "bootstrap-insert"}
    want = []
    for (table, key), cols in sent.items():
        for column in cols.keys() | rows[table, key].keys():
            old, new = rows[table, key].get(column), cols.get(column)
            if old != new:
                status = "missing_in_store" if old is None else "missing_in_bootstrap" if new is None else "different"
                want.append((table, key, column, status, old, new))
    check(dimensions.bootstrap_reconciliation(spark, log.folder), want)


def test_dimension_reports(spark, log):
    res = log.result
    reasons = defaultdict(list)
    for seq, reason in res.rejects.items():
        reasons[reason, log.by_seq[seq].table_name].append(seq)
    check(dimensions.reject_summary(spark, log.folder), [(*k, len(s), min(s), max(s)) for k, s in reasons.items()])
    check(dimensions.dim_table_catalog(spark, log.folder), [(t, res.families[t], len(rows)) for t, rows in res.tables.items()])
    check(dimensions.emptied_by_rules(spark, log.folder), [(s, op, t, n) for s, op, t, action, n in res.lifecycle if action != "create"])
    want = []
    for sink in {s for s, _, _ in res.met}:
        met = {(op, had): n for (s, op, had), n in res.met.items() if s == sink}
        want.append((sink, sum(met.values()), met.get(("insert", False), 0) + met.get(("bootstrap-insert", False), 0),
                     met.get(("update", False), 0), met.get(("delete", False), 0)))
    check(dimensions.upserts_without_insert(spark, log.folder), want)


def test_cells_that_kept_an_old_value(spark, log):
    puts = defaultdict(list)
    for r in log.keyed:
        if r[4] != "delete":
            puts[r[2], r[5]].append(r[0])
    want = []
    for (table, key, column), value in log.cells.items():
        at = log.result.set_seq[table, key, column]
        later = [log.by_seq[s].data for s in puts[table, key] if at is None or s > at]
        if later:
            want.append((table, key, column, value, at, sum(column in d and d[column] is None for d in later)))
    check(dimensions.stale_cells(spark, log.folder), want)
