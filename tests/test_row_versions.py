"""Row versions, point-in-time look-ups and the backfill against the row-at-a-time model."""

import random

import model
import pytest
from dimkeeper.operators.versions import row_versions
from dimkeeper.plans import dimensions, store_jobs


def _versions(rows):
    return sorted(((r[0], r[1], r[2] or -1, r[3], tuple(sorted(dict(r[4]).items()))) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_versions_and_line_lookups_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    want = model.replay(folder)
    assert _versions(dimensions.dim_row_versions(spark, folder).collect()) == _versions(want.versions)
    lines = dimensions.order_lines_with_sku_as_of(spark, folder).collect()
    assert {r.seq: tuple(r)[1:] for r in lines} == want.line_lookups and len(lines) == len(want.line_lookups)


def test_versions_of_a_row_that_fills_many_chunks(spark):
    rnd = random.Random(4)
    events, result, cuts = [], model.Result(), [333, 700]
    row = {}
    for seq in range(1, 1000):
        if seq in cuts:
            row = {}
            result.note_emptied("d", seq)
            continue
        op = rnd.choice(["insert", "update", "update", "update", "delete"]) if rnd.random() < 0.3 else "update"
        cols = {} if op == "delete" else {"id": "1", rnd.choice("ab"): rnd.choice("xyz")}
        row = {} if op == "delete" else {**row, **cols}
        result.note_version("d", "1", seq, row)
        events.append(("d", "1", seq, op, cols, None))
    df = spark.createDataFrame(events, "sink_table string, row_key string, seq bigint, op_type string, "
                                       "cols map<string,string>, note string")
    cut_rows = spark.createDataFrame([("d", cuts)], "sink_table string, cuts array<bigint>")
    assert _versions(row_versions(df, cut_rows, partitions=7).collect()) == _versions(result.versions)


def _restored(folder):
    """Stored cells and all admitted changes, replayed under the rules in force at the end."""
    rules = {r["source_table"]: r for r in model.read_rows(folder, "rule_snapshot")}
    for _, op, image in model.rule_images(folder):
        rules.pop(image["source_table"], None)
        if op != "d":
            rules[image["source_table"]] = image
    listed = {(r["sink_table"], q) for r in rules.values() for q in r["sink_columns"].split(",") if q}
    rows = {}
    for c in model.read_rows(folder, "dim_cells"):
        if (c["sink_table"], c["qualifier"]) in listed:
            rows.setdefault((c["sink_table"], c["row_key"]), {})[c["qualifier"]] = c["value"]
    for e in filter(model.admitted, model.envelopes(folder)):
        if e.table_name in rules:
            cols, key = model.project(e.data, rules[e.table_name])
            place = (rules[e.table_name]["sink_table"], key)
            if key is not None and e.type == "delete":
                rows.pop(place, None)
            elif key is not None:
                rows.setdefault(place, {}).update(cols)
    return {(t, k, q, v) for (t, k), row in rows.items() for q, v in row.items()}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_backfill_restores_only_missing_cells(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    final = model.cells(model.replay(folder))
    held = {c[:3] for c in final}
    got = [tuple(r) for r in store_jobs.dim_backfill(spark, folder, str(tmp_path / "filled")).collect()]
    assert sorted(got) == sorted(c for c in _restored(folder) if c[:3] not in held) and got
    assert spark.read.parquet(str(tmp_path / "filled" / "tables")).count() == len(final) + len(got)
