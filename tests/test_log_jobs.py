"""Rewritten change logs: nothing else changes, and a second run finds nothing to do."""

import shutil

import model
import pytest
from dimkeeper.functions.members import erase_fields
from dimkeeper.plans import log_jobs
from dimkeeper.plans.replay import Replay

FOLDERS = pytest.mark.parametrize("which", ["sf0001", "odd"])


def _messages(folder):
    """Sorted rows of a log; Spark writes times without their zone, which is UTC."""
    rows = model.read_rows(folder, "db_changes")
    return sorted((r["seq"], r["topic_partition"], r["topic_offset"], r["arrived_at"].replace(tzinfo=None), r["value"] or b"") for r in rows)


def _with_other_tables(folder, log_folder):
    for name in ("rule_changes", "rule_snapshot", "dim_cells"):
        shutil.copy(f"{folder}/{name}.parquet", f"{log_folder}/{name}.parquet")


def test_erased_fields_leave_all_other_bytes():
    # Made-up records; the third has a broken byte.
    fields = {"name", "email"}
    for before, after in [
        (b'{"type":"x", "name":"db", "data": {"id":1.50,"name" : "A \\"b\\", {", "email":null}}', b'{"type":"x", "name":"db", "data": {"id":1.50,"name" : null, "email":null}}'),
        (b'{"data":{"x":{"name":"in"},"na\\u006de":{"a":[1,2]}},"old":{"email":"e"}}', b'{"data":{"x":{"name":"in"},"na\\u006de":null},"old":{"email":null}}'),
        (b' { "data" : { "name":"\xff", "y":"\xff\xc3\xa9" } , "old" : { } } ', b' { "data" : { "name":null, "y":"\xff\xc3\xa9" } , "old" : { } } '),
        (b'{"data":"{\\"name\\":\\"n\\",\\"id\\":1}","old":null}', b'{"data":"{\\"name\\": null,\\"id\\":1}","old":null}'.replace(b": null", b":null")),
        (b"{}", b"{}"),
    ]:
        assert erase_fields(before, fields) == after


@FOLDERS
def test_personal_data_of_deleted_users_goes(spark, request, which, tmp_path):
    folder, personal = request.getfixturevalue(which), log_jobs.PERSONAL_FIELDS
    envelopes = model.envelopes(folder)
    last = {e.data.get("id"): e.type for e in filter(model.admitted, envelopes) if e.table_name == "user_info"}
    want = {}
    for e in envelopes:
        if e.is_object and e.database == "shop" and e.data is not None:
            user = e.data.get("id" if e.table_name == "user_info" else "user_id")
            known = any((part or {}).get(f) is not None for part in (e.data, e.old) for f in personal)
            if user is not None and last.get(user) == "delete" and known:
                want[e.seq] = (e.table_name, user, {k: None if k in personal else v for k, v in e.data.items()})
    got = log_jobs.erase_deleted_users(spark, folder, str(tmp_path)).collect()
    assert len(got) == len(want) and {r.seq: tuple(r)[1:] for r in got} == want and (want or which != "odd")
    _with_other_tables(folder, tmp_path)
    before, after = _messages(folder), _messages(tmp_path)
    assert [r for r in before if r[0] not in want] == [r for r in after if r[0] not in want]
    assert [r[:4] for r in before] == [r[:4] for r in after]
    assert {e.seq: e.data for e in model.envelopes(tmp_path) if e.seq in want} == {s: w[2] for s, w in want.items()}
    assert log_jobs.erase_deleted_users(spark, str(tmp_path), str(tmp_path / "again")).count() == 0


@FOLDERS
def test_compacted_log_ends_in_the_same_tables(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    kept = log_jobs.changelog_compact(spark, folder, str(tmp_path)).collect()
    assert len({r.seq for r in kept}) == len(kept) < len(model.envelopes(folder))
    _with_other_tables(folder, tmp_path)
    seqs = {r.seq for r in kept}
    assert _messages(tmp_path) == sorted({m for m in _messages(folder) if m[0] in seqs})
    assert sorted(model.cells(model.replay(folder))) == sorted(model.cells(model.replay(tmp_path)))
    again = log_jobs.changelog_compact(spark, str(tmp_path), str(tmp_path / "again")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, kept))
    assert Replay(spark, str(tmp_path)).final_cells.count() == Replay(spark, folder).final_cells.count()
