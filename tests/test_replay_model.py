"""The Spark replay against the row-at-a-time model, on the real small tables."""

import pytest

import model
from dimkeeper.plans.replay import Replay


def _cells(df):
    return sorted((r.sink_table, r.row_key, r.qualifier, r.value) for r in df.collect())


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_final_cells_rejects_and_outcomes_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    r = Replay(spark, folder)
    want = model.replay(folder)
    assert _cells(r.final_cells) == model.cells(want)
    assert {x.seq: x.reason for x in r.rejects.collect()} == want.rejects
    assert {x.seq: x.outcome for x in r.outcomes.collect()} == want.outcomes


def test_set_seq_matches_model(spark, odd):
    r = Replay(spark, odd)
    want = model.replay(odd)
    got = {(x.sink_table, x.row_key, x.qualifier): x.seq for x in r.final_cells.collect()}
    assert got
    for key, seq in got.items():
        assert want.set_seq[key] == seq


def test_from_empty_matches_model(spark, sf0001):
    r = Replay(spark, sf0001, from_empty=True)
    assert _cells(r.final_cells) == model.cells(model.replay(sf0001, from_empty=True))


def test_state_at_a_point_matches_model(spark, odd):
    bound = Replay(spark, odd).seq_at("2026-03-05 12:00:00")
    r = Replay(spark, odd, seq_below=bound)
    assert _cells(r.final_cells) == model.cells(model.replay(odd, seq_below=bound))


def test_routed_changes_match_model(spark, odd):
    r = Replay(spark, odd)
    got = sorted((x.seq, x.source_table, x.sink_table, x.sink_family, x.op_type, x.row_key, tuple(sorted(x.cols.items())))
                 for x in r.routed.collect())
    want = sorted((s, src, sink, fam, op, key, tuple(sorted(cols.items())))
                  for s, src, sink, fam, op, key, cols in model.replay(odd).routed)
    assert got == want
