"""Copies of the tables by day against the model's state at the end of each day."""

import os
from datetime import timedelta

import model
import pytest

from dimkeeper.plans import store_jobs


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_kept_days_read_back_and_other_copies_go(spark, request, which):
    folder = request.getfixturevalue(which)
    copies = store_jobs.copies_by_day(spark, folder, 3)
    arrivals = [(r["arrived_at"].date(), r["seq"]) for r in model.read_rows(folder, "db_changes") if r["arrived_at"]]
    first, last = min(arrivals)[0], max(arrivals)[0]
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]

    def tables_after(day):
        bound = min((s for d, s in arrivals if d > day), default=None)
        return {t: dict(rows) for t, rows in model.replay(folder, seq_below=bound).tables.items()}

    ends = [(None, {t: rows for t, rows in model.replay(folder, seq_below=-1).tables.items()})] + [(d, tables_after(d)) for d in days]
    want = set()
    for i in range(len(ends) - 3, len(ends)):
        for table, rows in ends[i][1].items():
            at = i
            while at and ends[at - 1][1].get(table) == rows:
                at -= 1
            want.add((ends[i][0], table, ends[at][0], len(rows), sum(map(len, rows.values()))))
    got = copies.catalog().collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    for day, tables in ends[-3:]:
        cells = {(r.sink_table, r.row_key, r.qualifier): r.value for r in copies.cells(day).collect()}
        assert cells == {(t, k, q): v for t, rows in tables.items() for k, row in rows.items() for q, v in row.items()}
    left = {(name, table) for name in os.listdir(copies.root.removeprefix("file:")) for table in os.listdir(f"{copies.root.removeprefix('file:')}/{name}")
            if table.startswith("sink_table=")}
    assert left == {(str(since or "before"), f"sink_table={t}") for _, t, since, _, n in want if n}
