"""The content of a dimension row after each of its events, safe against hot rows.

A running state per row would normally gather the whole history of a row in one task. Here the events are
cut into ordered chunks of bounded size, which split a hot row. A first pass finds what each chunk leaves of its
last row; only that one row per chunk is handed on to the next chunk, where the second pass starts from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkeeper.operators.common import broadcast_if_small
from dimkeeper.operators.ordered import ordered_chunks, with_neighbour

# Type of an event that only reads the row.
LOOK_UP = "look_up"

ROW = ["sink_table", "row_key"]
_OUTPUT_ROWS = 500
_STATE_SCHEMA = ("sink_table string, row_key string, seq bigint, op_type string, note string, "
                 "cols map<string,string>")
_ARROW_STATE = pa.schema([("sink_table", pa.string()), ("row_key", pa.string()), ("seq", pa.int64()),
                          ("op_type", pa.string()), ("note", pa.string()),
                          ("cols", pa.map_(pa.string(), pa.string()))])


class _Row:
    """The row being read: its cells, and whether anything before this chunk still shows through."""

    def __init__(self, key=None, epoch=0, cols=None, fresh=False):
        self.key, self.epoch, self.cols, self.fresh = key, epoch, cols or {}, fresh

    def apply(self, event: dict) -> bool:
        """Apply one event; tells whether the stored cells changed."""
        if event["epoch"] != self.epoch:
            self.epoch, self.cols, self.fresh = event["epoch"], {}, True
        if event["op_type"] == LOOK_UP:
            return False
        if event["op_type"] == "delete":
            changed, self.cols, self.fresh = bool(self.cols), {}, True
            return changed
        merged = {**self.cols, **dict(event["cols"] or ())}
        changed, self.cols = merged != self.cols, merged
        return changed


def _read(batches: Iterator[pa.RecordBatch], before: dict[int, _Row]) -> Iterator[tuple[dict, _Row, bool]]:
    row, chunk = _Row(), None
    for batch in batches:
        for event in batch.to_pylist():
            key = (event["sink_table"], event["row_key"])
            if event["_chunk"] != chunk:
                chunk, left = event["_chunk"], before.get(event["_chunk"])
                same = left is not None and left.key == key
                row = _Row(key, left.epoch, left.cols) if same else _Row(key, event["epoch"])
            elif key != row.key:
                row = _Row(key, event["epoch"])
            yield event, row, row.apply(event)


def _last_rows(chunks: DataFrame) -> dict[int, _Row]:
    """For each chunk, the row that the chunk before it ends in. One row per chunk passes through the driver."""
    def ends(batches):
        last = {}
        for event, row, _ in _read(batches, {}):
            last[event["_chunk"]] = row
        if last:
            yield pa.RecordBatch.from_pylist(
                [{"chunk": c, "sink_table": r.key[0], "row_key": r.key[1], "epoch": r.epoch, "fresh": r.fresh,
                  "cols": list(r.cols.items())} for c, r in last.items()],
                pa.schema([("chunk", pa.int32()), ("sink_table", pa.string()), ("row_key", pa.string()),
                           ("epoch", pa.int32()), ("fresh", pa.bool_()), ("cols", pa.map_(pa.string(), pa.string()))]))

    found = chunks.mapInArrow(ends, "chunk int, sink_table string, row_key string, epoch int, fresh boolean, "
                                    "cols map<string,string>").collect()
    before, previous = {}, None
    for end in sorted(found, key=lambda r: r["chunk"]):
        if previous is not None:
            before[end["chunk"]] = previous
        row = _Row((end["sink_table"], end["row_key"]), end["epoch"], end["cols"], end["fresh"])
        if previous is not None and previous.key == row.key and previous.epoch == row.epoch and not row.fresh:
            row.cols = {**previous.cols, **row.cols}
        previous = row
    return before


def row_states(events: DataFrame, cuts: DataFrame, partitions: int | None = None) -> DataFrame:
    """The full row after each event that changed it, and at each look-up.

    ``events``: ``sink_table, row_key, seq, op_type, cols, note``, each seq once per row. A ``delete`` empties the
    row, a ``look_up`` only reads it, anything else sets ``cols``. ``cuts`` (``sink_table, cuts``) lists when
    tables were dropped or emptied. ``note`` is handed through. ``cols`` is null where no row exists.
    """
    epoch = F.when(F.col("cuts").isNull(), 0).otherwise(F.size(F.filter("cuts", lambda c: c < F.col("seq"))))
    numbered = (events.join(broadcast_if_small(cuts), "sink_table", "left")
                .select(*ROW, "seq", "op_type", "cols", "note", epoch.alias("epoch")))
    chunks = ordered_chunks(numbered, [*ROW, "seq"], partitions)
    before = _last_rows(chunks)

    def states(batches):
        out = []
        for event, row, changed in _read(batches, before):
            if changed or event["op_type"] == LOOK_UP:
                out.append({"sink_table": event["sink_table"], "row_key": event["row_key"], "seq": event["seq"],
                            "op_type": event["op_type"], "note": event["note"],
                            "cols": list(row.cols.items()) if row.cols else None})
            if len(out) == _OUTPUT_ROWS:
                yield pa.RecordBatch.from_pylist(out, _ARROW_STATE)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, _ARROW_STATE)

    return chunks.mapInArrow(states, _STATE_SCHEMA)


def row_versions(events: DataFrame, cuts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every version of each row: ``sink_table, row_key, valid_from, valid_to, cols``.

    A version ends at the next change of its row, or when its table is dropped or emptied.
    """
    changes = with_neighbour(row_states(events, cuts, partitions), ROW, "seq", ["seq"], partitions=partitions)
    next_cut = F.array_min(F.filter("cuts", lambda c: c > F.col("seq")))
    return (changes.where(F.col("cols").isNotNull()).join(broadcast_if_small(cuts), "sink_table", "left")
            .select(*ROW, F.col("seq").alias("valid_from"), F.least("next_seq", next_cut).alias("valid_to"), "cols"))
