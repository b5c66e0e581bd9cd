"""A row-at-a-time statement of the load's semantics, for tests only.

It reads the same Parquet tables with pyarrow, walks rule changes and data
changes in seq order with plain dictionaries, and returns what the Spark jobs
must return.  It is deliberately simple and slow; use it on small tables.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass, field

import pyarrow.parquet as pq

ADMITTED = {"insert", "update", "delete", "bootstrap-insert"}
RULE_FIELDS = ["source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key"]


class Literal(str):
    """A number kept exactly as written."""


def _reject_constant(name):
    raise ValueError(name)


def _pairs_last_wins(pairs):
    out = {}
    for k, v in pairs:
        out.pop(k, None)
        out[k] = v
    return out


def loads(text):
    return json.loads(text, object_pairs_hook=_pairs_last_wins, parse_float=Literal, parse_int=Literal,
                      parse_constant=_reject_constant)


def compact(v) -> str:
    if isinstance(v, Literal):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    return json.dumps(v, ensure_ascii=False)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, Literal):
        return str(v)
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return compact(v)


def parse_object(text):
    try:
        obj = loads(text)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


@dataclass
class Envelope:
    seq: int
    text: str
    arrived_at: object
    is_object: bool
    database: str | None = None
    table_name: str | None = None
    type: str | None = None
    ts: object = None
    data: dict | None = None
    data_ok: bool = True
    old: dict | None = None


def _payload(v):
    """(map, ok) of a payload value."""
    if v is None:
        return None, True
    if isinstance(v, str) and not isinstance(v, Literal):
        inner = parse_object(v)
        if inner is None:
            return None, False
        return {k: as_text(x) for k, x in inner.items()}, True
    if isinstance(v, dict):
        return {k: as_text(x) for k, x in v.items()}, True
    return None, False


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def envelopes(folder, seq_below=None):
    seen = {}
    for r in read_rows(folder, "db_changes"):
        if r["value"] is None or r["seq"] in seen:
            continue
        if seq_below is not None and r["seq"] >= seq_below:
            continue
        text = r["value"].decode("utf-8", "replace")
        obj = parse_object(text)
        if obj is None:
            seen[r["seq"]] = Envelope(r["seq"], text, r["arrived_at"], False)
            continue
        data, ok = _payload(obj.get("data"))
        old, _ = _payload(obj.get("old"))
        seen[r["seq"]] = Envelope(
            r["seq"], text, r["arrived_at"], True, as_text(obj.get("database")), as_text(obj.get("table")),
            as_text(obj.get("type")), obj.get("ts"), data, ok, old)
    return [seen[s] for s in sorted(seen)]


def admitted(e: Envelope, database="shop") -> bool:
    return (e.is_object and e.database == database and e.type in ADMITTED and e.data_ok and e.data is not None
            and any(v is not None for v in e.data.values()))


def rule_images(folder, seq_below=None):
    out = {}
    for r in read_rows(folder, "rule_changes"):
        if seq_below is not None and r["seq"] >= seq_below:
            continue
        obj = parse_object(r["value"])
        if obj is None or obj.get("op") is None:
            continue
        op = as_text(obj["op"])
        img = obj.get("before") if op == "d" else obj.get("after")
        img = img if isinstance(img, dict) else {}
        out[r["seq"]] = (op, {f: as_text(img.get(f)) for f in RULE_FIELDS})
    return [(s, *out[s]) for s in sorted(out)]


def project(data, rule):
    items = [x for x in (rule["sink_columns"] or "").split(",") if x != ""]
    cols = {k: v for k, v in data.items() if v is not None and k != "op_type" and k in items}
    key = cols.get(rule["sink_row_key"])
    return cols, (key if key not in (None, "") else None)


@dataclass
class Result:
    tables: dict = field(default_factory=dict)      # sink -> {row_key: {q: v}}
    families: dict = field(default_factory=dict)
    rejects: dict = field(default_factory=dict)     # seq -> reason
    outcomes: dict = field(default_factory=dict)    # seq -> outcome
    routed: list = field(default_factory=list)      # (seq, source, sink, family, op_type, row_key, cols)
    set_seq: dict = field(default_factory=dict)     # (sink, key, q) -> seq
    lifecycle: list = field(default_factory=list)   # (seq, op, sink, action, rows held before)
    sinkless: set = field(default_factory=set)      # seqs routed to a table that does not exist
    met: Counter = field(default_factory=Counter)   # (sink, op_type, whether the row existed) -> applied changes
    versions: list = field(default_factory=list)    # [sink, row_key, valid_from, valid_to, cols]
    open_versions: dict = field(default_factory=dict)
    line_lookups: dict = field(default_factory=dict)  # order line seq -> (order_id, sku_id, sku_name, price)

    def note_version(self, sink, key, seq, cols):
        """The row has new content from ``seq`` on; empty content means that it is gone."""
        last = self.open_versions.get((sink, key))
        if last is not None and last[4] == cols:
            return
        if last is not None:
            last[3] = seq
            del self.open_versions[(sink, key)]
        if cols:
            version = [sink, key, seq, None, dict(cols)]
            self.open_versions[(sink, key)] = version
            self.versions.append(version)

    def note_emptied(self, sink, seq):
        for table, key in list(self.open_versions):
            if table == sink:
                self.note_version(sink, key, seq, {})


def replay(folder, database="shop", seq_below=None, from_empty=False) -> Result:
    res = Result()
    snapshot = read_rows(folder, "rule_snapshot")
    rules = {r["source_table"]: {f: r[f] for f in RULE_FIELDS} for r in snapshot}
    if not from_empty:
        for c in read_rows(folder, "dim_cells"):
            res.tables.setdefault(c["sink_table"], {}).setdefault(c["row_key"], {})[c["qualifier"]] = c["value"]
            res.families.setdefault(c["sink_table"], c["family"])
            res.set_seq[(c["sink_table"], c["row_key"], c["qualifier"])] = None
    for r in snapshot:
        res.tables.setdefault(r["sink_table"], {})
        res.families[r["sink_table"]] = r["sink_family"]
    for sink, rows in res.tables.items():
        for key, row in rows.items():
            res.note_version(sink, key, None, row)
    events = [(s, 0, (op, img)) for s, op, img in rule_images(folder, seq_below)]
    events += [(e.seq, 1, e) for e in envelopes(folder, seq_below)]
    events.sort(key=lambda x: x[0])
    for seq, kind, ev in events:
        if kind == 0:
            op, img = ev
            src, sink = img["source_table"], img["sink_table"]
            action = {"r": "create", "c": "create", "d": "drop"}.get(op, "recreate")
            res.lifecycle.append((seq, op, sink, action, len(res.tables.get(sink, {}))))
            if op not in ("r", "c"):
                res.note_emptied(sink, seq)
            if op == "d":
                rules.pop(src, None)
                res.tables.pop(sink, None)
            elif op in ("r", "c"):
                rules[src] = img
                if sink not in res.tables:
                    res.tables[sink] = {}
                res.families[sink] = img["sink_family"]
            else:
                rules[src] = img
                res.tables[sink] = {}
                res.families[sink] = img["sink_family"]
            continue
        e = ev
        if not e.is_object:
            res.outcomes[seq] = res.rejects[seq] = "malformed"
            continue
        if not e.data_ok:
            res.outcomes[seq] = res.rejects[seq] = "bad_payload"
            continue
        if (e.database, e.table_name, e.type) == (database, "order_detail", "insert"):
            line = e.data or {}
            sku = res.tables.get("dim_sku_info", {}).get(line.get("sku_id"), {})
            res.line_lookups[seq] = (line.get("order_id"), line.get("sku_id"), sku.get("sku_name"), sku.get("price"))
        if not admitted(e, database):
            res.outcomes[seq] = "filtered"
            continue
        rule = rules.get(e.table_name)
        if rule is None:
            res.outcomes[seq] = "unrouted"
            continue
        cols, key = project(e.data, rule)
        res.routed.append((seq, rule["source_table"], rule["sink_table"], rule["sink_family"], e.type, key, cols))
        if rule["sink_table"] not in res.tables:
            res.sinkless.add(seq)
        if key is None:
            res.outcomes[seq] = res.rejects[seq] = "missing_row_key"
            continue
        table = res.tables.get(rule["sink_table"])
        if table is None:
            res.outcomes[seq] = res.rejects[seq] = "no_sink"
            continue
        res.outcomes[seq] = "applied"
        res.met[rule["sink_table"], e.type, key in table] += 1
        if e.type == "delete":
            table.pop(key, None)
            res.note_version(rule["sink_table"], key, seq, {})
        else:
            row = table.setdefault(key, {})
            for q, v in cols.items():
                row[q] = v
                res.set_seq[(rule["sink_table"], key, q)] = seq
            res.note_version(rule["sink_table"], key, seq, row)
    return res


def cells(res: Result):
    return sorted((t, k, q, v) for t, rows in res.tables.items() for k, row in rows.items() for q, v in row.items())
