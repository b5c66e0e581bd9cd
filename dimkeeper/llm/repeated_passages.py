"""Remove every passage of 400 bytes or more that occurs anywhere else in the corpus.

A suffix of each text starts at every byte, far too many to sort. Any two equal 400-byte strings
hold the same local minimum of a rolling hash, so only the suffixes at these minima are sorted:
sampled splitters deal them out over the partitions by their leading bytes, and each partition
sorts its own and compares neighbours. Where the neighbours of a suffix agree with it in part,
at the ends of a passage, the 400-byte strings around it are sorted in the same way.
Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from .components import keep
from .text_arrays import Texts, mix, texts_of

LENGTH = 400
#: Hashed strings of GRAM bytes compete for the minimum among REACH neighbours.
GRAM, REACH = 16, 128
#: Slots of the table that tells which documents have repeats; a fuller table lets more texts move.
SLOTS = 1 << 22

_LOW32 = np.uint64((1 << 32) - 1)


def _anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings that share a minimum within a text, and its place."""
    size, n = len(texts.data), len(texts.data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(size - GRAM + 1)
    least = (texts.hashes(at, at + GRAM) & ~_LOW32) | at.astype(np.uint64)
    width = 1
    while width < REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    lengths = texts.ends - texts.starts
    starts = np.flatnonzero(np.arange(n) + LENGTH <= np.repeat(texts.ends, lengths)[:n])
    place = (least[starts] & _LOW32).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)])[: len(starts)])
    last = np.concatenate([new[1:], [len(starts)]])[: len(new)] - 1
    return starts[new], starts[last], place[new]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per minimum: hashes of the bytes after it that all strings share, and of all bytes of the strings."""
    for batch in batches:
        done = 0
        for texts in texts_of(batch["text"]):
            low, high, place = _anchors(texts)
            row = np.searchsorted(texts.ends, low, side="right")
            lead = texts.hashes(place, place + LENGTH - REACH + 1)
            around = mix(texts.hashes(low, high + LENGTH) + (place - low).astype(np.uint64))
            around = (around & ~np.uint64(REACH - 1)) | (high - low).astype(np.uint64)
            rows = pa.array(row + done)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lead.view(np.int64)), pa.array(around.view(np.int64)), batch["doc_id"].take(rows),
                 batch["text_hash"].take(rows), pa.array((low - texts.starts[row]).astype(np.int64))],
                ["lead", "around", "doc_id", "text_hash", "start"])
            done += len(texts)


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    own = [batch for batch in batches if len(batch)]
    return pa.Table.from_batches(own).combine_chunks() if own else None


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that are repeated, and those still open, from the sorted suffixes of a partition.

    A run is open if a neighbour shares the leading bytes but not all. So is the first or last
    run of a partition, whose neighbour may be elsewhere, and one of each group of equal
    runs that an open one may agree with.
    """
    table = _table(batches)
    if table is None:
        return
    lead, around = (table[c].to_numpy() for c in ("lead", "around"))
    order = np.lexsort((around, lead))
    lead, around = lead[order], around[order]
    same_lead = np.concatenate([[True], lead[1:] == lead[:-1], [True]])  # open at both ends
    same = np.concatenate([[False], same_lead[1:-1] & (around[1:] == around[:-1]), [False]])
    repeated = same[:-1] | same[1:]
    group = np.cumsum(~same_lead[:-1])
    first = ~same[:-1]
    several = np.bincount(group, weights=first) > 1
    several[group[0]] = several[group[-1]] = True
    is_open = first & several[group]
    used = np.flatnonzero(repeated | is_open)
    rows = table.take(pa.array(order[used]))
    yield pa.RecordBatch.from_arrays(
        [rows[c].combine_chunks() for c in ("doc_id", "text_hash", "start")]
        + [pa.array((around[used] & (REACH - 1)) + 1), pa.array(repeated[used]), pa.array(is_open[used])],
        ["doc_id", "text_hash", "start", "n", "repeated", "open"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of each string of the open runs. Of equal strings in a batch one moves on; the others are settled."""
    for batch in batches:
        done, hashes, rows, starts = 0, [], [], []
        runs = batch["runs"]
        offsets, values = runs.offsets.to_numpy(), runs.values.to_numpy()
        for texts in texts_of(batch["text"]):
            own = values[offsets[done] : offsets[done + len(texts)]]
            row = np.repeat(np.arange(len(texts)), np.diff(offsets[done : done + len(texts) + 1]))
            n = own % (2 * REACH)
            start = np.repeat(own // (2 * REACH), n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            row = np.repeat(row, n)
            at = texts.starts[row] + start
            hashes.append(texts.hashes(at, at + LENGTH))
            rows.append(row + done)
            starts.append(start)
            done += len(texts)
        if not hashes:
            continue
        hashed, row, start = (np.concatenate(x) for x in (hashes, rows, starts))
        _, first, counts = np.unique(hashed, return_index=True, return_counts=True)
        settled = np.zeros(len(hashed), bool)
        twice = np.sort(hashed[first[counts > 1]])
        if len(twice):
            settled = twice[np.minimum(np.searchsorted(twice, hashed), len(twice) - 1)] == hashed
        moves = np.zeros(len(hashed), bool)
        moves[first] = True
        # Settled strings next to each other travel as one run, dealt out evenly.
        joined = settled & np.concatenate([[False], settled[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + 1)])[: len(hashed)]
        heads = np.flatnonzero(settled & ~joined)
        lengths = np.add.reduceat(settled.astype(np.int64), heads) if len(heads) else heads
        out = np.concatenate([np.flatnonzero(moves), heads])
        known = np.concatenate([np.zeros(moves.sum(), np.int64), lengths])
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashed[out].view(np.int64)), batch["doc_id"].take(pa.array(row[out])),
             batch["text_hash"].take(pa.array(row[out])), pa.array(start[out]), pa.array(known)],
            ["string", "doc_id", "text_hash", "start", "settled"])


def _equal_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings found twice in a partition, and the runs settled before."""
    table = _table(batches)
    if table is None:
        return
    string, settled = table["string"].to_numpy(), table["settled"].to_numpy()
    order = np.argsort(string)
    order = order[settled[order] == 0]
    same = np.concatenate([[False], string[order][1:] == string[order][:-1], [False]])
    found = np.concatenate([order[same[:-1] | same[1:]][: len(order)], np.flatnonzero(settled)])
    rows = table.take(pa.array(found))
    yield pa.RecordBatch.from_arrays(
        [rows[c].combine_chunks() for c in ("doc_id", "text_hash", "start")] + [pa.array(np.maximum(settled[found], 1))],
        ["doc_id", "text_hash", "start", "n"])


def _has(rows: DataFrame) -> Column:
    """Test on ``text_hash``: false only for documents without any of ``rows``.

    The slots in use are gathered, at most SLOTS numbers however large the corpus.
    """
    used = rows.select(F.pmod("text_hash", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toArrow()["slot"].to_numpy()
    slots = np.zeros(SLOTS, bool)
    slots[used] = True
    shared = rows.sparkSession.sparkContext.broadcast(np.packbits(slots))

    @arrow_udf(T.BooleanType())
    def has(column: pa.Array) -> pa.Array:
        slot = column.to_numpy().astype(np.int64) % SLOTS
        return pa.array((shared.value[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool))

    return has(F.col("text_hash"))


def _by_document(runs: DataFrame) -> DataFrame:
    """Runs of each document, as ``start * 2 * REACH + n``; longer runs come in parts."""
    return runs.groupBy("doc_id", "text_hash").agg(F.collect_list(F.col("start") * (2 * REACH) + F.col("n")).alias("runs"))


def _joined(documents: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    runs = runs.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    return documents.join(runs, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), how).drop("_id", "_hash")


@arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]))
def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts, runs, strict=True):
        data, removed, spans = (text.as_py() or "").encode(), 0, 0
        if own.is_valid:
            own = np.sort(own.values.to_numpy())
            start, end = own // (2 * REACH), own // (2 * REACH) + own % (2 * REACH) - 1 + LENGTH
            reach = np.maximum.accumulate(end)
            new = np.concatenate([[True], start[1:] > reach[:-1]])
            first, last = start[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(own) - 1]])]
            kept = np.concatenate([[0], last]), np.concatenate([first, [len(data)]])
            data = b"".join(data[a:b] for a, b in zip(*kept))
            removed, spans = int((last - first).sum()), len(first)
        out.append((data, removed, spans))
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, kept, n_removed, n_spans)``: the bytes left of each text, and what went.

    ``kept`` is binary, as a passage may start or end within a character. A null text counts as
    empty. Repeated rows repeat each other, so both lose what is long enough.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.hash("text"))
    kind = dict(texts.dtypes)["doc_id"]
    n = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = f"doc_id {kind}, text_hash int, start long"
    suffixes = texts.mapInArrow(_suffixes, f"lead long, around long, {key}")
    found = keep(suffixes.repartitionByRange(n, "lead", "around", "doc_id", "start").mapInArrow(
        _neighbours, f"{key}, n long, repeated boolean, open boolean"))
    opened = found.where("open")
    strings = _joined(texts.where(_has(opened)), _by_document(opened), "inner").mapInArrow(_strings, f"string long, {key}, settled long")
    equal = strings.repartitionByRange(n, "string").mapInArrow(_equal_strings, f"{key}, n long")
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / REACH))).alias("part")
    equal = equal.select("doc_id", "text_hash", "start", "n", parts).select(
        "doc_id", "text_hash", (F.col("start") + F.col("part") * REACH).alias("start"),
        F.least(F.col("n") - F.col("part") * REACH, F.lit(REACH)).alias("n"))
    runs = _by_document(found.where("repeated").select(equal.columns).unionByName(equal))
    marked = texts.withColumn("has", _has(found))
    cut = _joined(marked.where("has"), runs, "left").unionByName(
        marked.where("not has").withColumn("runs", F.lit(None).cast("array<long>")))
    return cut.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), _cut("text", "runs").alias("cut")).select(
        "doc_id", "n_bytes", "cut.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages: counts, a digest, and the text.

    Where a passage starts or ends within a character, ``text`` has U+FFFD for the rest of it.
    """
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
