"""Queries compared with their DuckDB statements at sf0.01 and on the odd tables."""

import duckdb
import pytest

from dimkeeper.plans import reference_sql, rules

QUERIES = {
    "rule_preload": rules.rule_preload,
}


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("db_changes", "rule_changes", "rule_snapshot", "dim_cells"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted(tuple(r) for r in cur.fetchall())


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, which):
    folder = f"{data_root}/{which}"
    cols, want = _duck(folder, reference_sql.QUERIES[name])
    df = QUERIES[name](spark, folder)
    got = sorted(tuple(r[c] for c in cols) for r in df.collect())
    assert got == want
