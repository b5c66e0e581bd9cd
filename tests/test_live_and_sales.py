"""The live run's reports and the sales summary against plain Python over the same tables."""

from collections import defaultdict
from decimal import Decimal
import re

import model
import pytest
from dimkeeper.operators import envelopes
from dimkeeper.plans import live, replay, sales


def _ranges(folder):
    """Per batch the (from, up to] range of changes and rules that it took."""
    seen = defaultdict(lambda: (-1, -1))
    for b in model.read_rows(folder, "load_batches"):
        seen[b["batch_id"]] = tuple(max(s, -1 if n is None else n) for s, n in zip(
            seen[b["batch_id"]], (b["changes_to"], b["rules_to"])))
    at, out = (-1, -1), []
    for batch in sorted(seen):
        upto = tuple(map(max, at, seen[batch]))
        out.append((batch, at, upto))
        at = upto
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_lag_report_matches_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    tables = {r["seq"]: None for r in model.read_rows(folder, "db_changes")}
    tables |= {e.seq: e.table_name for e in model.envelopes(folder)}
    rules = {r["seq"]: None for r in model.read_rows(folder, "rule_changes")}
    rules |= {s: image["source_table"] for s, _, image in model.rule_images(folder)}
    want = []
    for batch, (c0, r0), (c1, r1) in _ranges(folder):
        pending = {s: t for s, t in rules.items() if r1 < s <= c1}
        taken = [s for s in tables if c0 < s <= c1]
        lag = sum(min(pending) < s <= c1 for s in tables) if pending else 0
        early = sum(any(t is not None and t == tables[s] and p < s for p, t in pending.items()) for s in taken)
        want.append((batch, len(taken), sum(r0 < s <= r1 for s in rules), len(pending), lag, early))
    assert sorted(map(tuple, live.stream_lag_report(spark, folder).collect())) == want


def test_live_replay_matches_the_model_in_live_order(spark, sf0001, monkeypatch):
    changes, rules = model.read_rows(sf0001, "db_changes"), model.read_rows(sf0001, "rule_changes")
    place = {}
    for batch, (c0, r0), (c1, r1) in _ranges(sf0001):
        place |= {r["seq"]: (batch, 0, 0, 0, r["seq"]) for r in rules if r0 < r["seq"] <= r1}
        place |= {c["seq"]: (batch, 1, c["topic_partition"], c["topic_offset"], c["seq"])
                  for c in changes if c0 < c["seq"] <= c1}
    number = {s: i for i, s in enumerate(sorted(place, key=place.get))}
    ordered = {c[:3]: c[3] for c in model.cells(model.replay(sf0001))}
    read = model.read_rows
    monkeypatch.setattr(model, "read_rows", lambda folder, name: read(folder, name) if name not in (
        "db_changes", "rule_changes") else [{**r, "seq": number[r["seq"]]} for r in read(folder, name) if r["seq"] in number])
    now = {c[:3]: c[3] for c in model.cells(model.replay(sf0001))}
    want = {(*k, now.get(k), ordered.get(k)) for k in now.keys() | ordered.keys() if now.get(k) != ordered.get(k)}
    got = live.dim_live_replay(spark, sf0001).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_sales_match_plain_sums(spark, request, which):
    folder = request.getfixturevalue(which)
    images = {}
    for e in filter(model.admitted, model.envelopes(folder)):
        if e.data.get("id") is not None:
            images[e.table_name, e.data["id"]] = None if e.type == "delete" else e.data
    tables = model.replay(folder).tables

    def cell(table, key, name):
        return tables.get(table, {}).get(key, {}).get(name)

    want = defaultdict(lambda: [set(), 0, 0, Decimal(0)])
    for (table, _), line in images.items():
        if table == "order_detail" and line:
            order = images.get(("order_info", line.get("order_id"))) or {}
            group = want[(line.get("create_time") or "")[:10], cell("dim_sku_info", line.get("sku_id"), "tm_id"),
                         order.get("province_id")]
            group[0] |= {line.get("order_id")} - {None}
            group[1] += 1
            group[2] += int(line["sku_num"]) if re.fullmatch(r"-?\d+", line.get("sku_num") or "") else 0
            amount = line.get("split_total_amount") or ""
            group[3] += Decimal(amount) if re.fullmatch(r"-?\d+(\.\d{1,2})?", amount) else 0
    got = {("" if r.day is None else str(r.day), r.tm_id, r.province_id): tuple(r)[3:]
           for r in sales.sales_by_brand_daily(spark, folder).collect()}
    assert got == {(d, t, p): (cell("dim_base_trademark", t, "tm_name"), cell("dim_base_province", p, "name"),
                               len(o), n, q, a) for (d, t, p), (o, n, q, a) in want.items()}
