"""Near-duplicate documents by SimHash: fingerprints that differ in at most three bits are linked.

Two fingerprints meet in the middle: each one emits every variant within half the distance,
and fingerprints that share a variant are candidates. Half of three bits is one bit only after
one differing bit is set aside, so variants are made in three views. Each view sets aside 22
bits, and together the views set aside all 64. That makes 129 variants per fingerprint, where
variants of two bits in a single view would be 2,081.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from .components import connected_components, keep

SEED = 42
MAX_BITS = 3

_ASIDE = 22  # bits that a view sets aside, moved to the low end
_VIEWS = (0, 21, 42)  # where these bits start
_FLIPS = np.concatenate([[0], 1 << np.arange(64 - _ASIDE, dtype=np.uint64)]).astype(np.uint64)
_MASKS = {n: np.array([sum(1 << b for b in bits) for bits in combinations(range(_ASIDE), n)], np.uint64) for n in (1, 2, 3)}
_PROBES = 1 << 20


def _hashes(text: bytes, words: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    parts = text.lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[words - 1 :].tolist() or [len(joined)]
    return np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of the word shingles of a text, ``A-Z`` lower-cased.

    A bit is set if more than half of the shingle hashes have it. A shorter text is one shingle;
    a null text or one without words has fingerprint 0.
    """

    @arrow_udf(T.LongType())
    def fingerprint_of(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column), np.uint64)
        weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
        for i, value in enumerate(column):
            hashes = _hashes((value.as_py() or "").encode(), shingle_words)
            counts = np.zeros(64, np.int64)
            for at in range(0, len(hashes), 1 << 16):
                part = hashes[at : at + (1 << 16)]
                counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
            out[i] = weights[2 * counts > len(hashes)].sum(dtype=np.uint64)
        return pa.array(out.view(np.int64))

    return fingerprint_of(text)


def _turned(prints: np.ndarray, view: int) -> np.ndarray:
    """Fingerprints turned right, so that the bits the view sets aside are the lowest."""
    if not view:
        return prints
    return (prints >> np.uint64(view)) | (prints << np.uint64(64 - view))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for view, start in enumerate(_VIEWS):
            kept = _turned(prints, start) >> np.uint64(_ASIDE)
            variants = (kept[:, None] ^ _FLIPS[None, :]) | np.uint64(view << 60)
            yield pa.RecordBatch.from_arrays(
                [pa.array(variants.ravel().view(np.int64)), pa.array(np.repeat(prints, len(_FLIPS)).view(np.int64))],
                ["variant", "print"])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest linked number for each of ``0 .. n - 1``."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _find(among: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the wanted values that occur in a sorted array, and where they do."""
    at = np.minimum(np.searchsorted(among, wanted), len(among) - 1)
    hit = np.flatnonzero(among[at] == wanted)
    return hit, at[hit]


def links_of(variant: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant and differ in at most three bits.

    Those that share a variant differ in at most two kept bits. They are therefore within
    distance if the bits set aside are equal or differ in one; if these differ in two, one
    fingerprint must equal the variant itself; if in three, both must. Looking up these cases
    takes a fixed number of steps per fingerprint, however many share a variant. The links
    returned tie each fingerprint to the smallest one of its group.
    """
    prints, own = np.unique(prints, return_inverse=True)
    pairs = []
    for view, start in enumerate(_VIEWS):
        here = variant >> np.uint64(60) == view
        turned = _turned(prints, start)[own[here]]
        kept = variant[here] & np.uint64((1 << (64 - _ASIDE)) - 1)
        code = (kept << np.uint64(_ASIDE)) | (turned & np.uint64((1 << _ASIDE) - 1))
        order = np.argsort(code)
        code, who, exact = code[order], own[here][order], (code == turned)[order]
        group = code >> np.uint64(_ASIDE)
        same = group[1:] == group[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        code, who, exact = code[shared], who[shared], exact[shared]
        if not len(code):
            continue
        equal = np.flatnonzero(code[1:] == code[:-1])
        pairs.append((who[equal], who[equal + 1]))
        for bits, probes, among in ((1, np.ones(len(code), bool), np.ones(len(code), bool)), (2, exact, np.ones(len(code), bool)), (3, exact, exact)):
            probe, probe_who, table, table_who = code[probes], who[probes], code[among], who[among]
            step = max(1, _PROBES // len(_MASKS[bits]))
            for at in range(0, len(probe) if len(table) else 0, step):
                wanted = (probe[at : at + step, None] ^ _MASKS[bits][None, :]).ravel()
                hit, found = _find(table, wanted)
                pairs.append((probe_who[at + hit // len(_MASKS[bits])], table_who[found]))
    if not pairs:
        return prints[:0], prints[:0]
    root = _roots(len(prints), *(np.concatenate(side) for side in zip(*pairs)))
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if parts:
        variant, prints = (np.concatenate(side).view(np.uint64) for side in zip(*parts))
        a, b = links_of(variant, prints)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["node", "other"])


def _hex(print_: Column) -> Column:
    return F.lower(F.lpad(F.hex(print_), 16, "0"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id among the documents reached over links of at most three
    bits, the document itself included; null if none of them has an id. Equal fingerprints are
    handled once, however many documents share one. Repeated rows stay.
    """
    prints = keep(documents.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("print")))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = (distinct.select("print").mapInArrow(_variants, "variant long, print long")
             .repartition("variant").mapInArrow(_links, "node long, other long"))
    roots = connected_components(links).withColumnRenamed("node", "print")
    linked = keep(distinct.join(roots, "print"))
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    own = distinct.join(linked.join(firsts, "root").select("print", "component_id"), "print", "left")
    own = own.select("print", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(own, "print").select(
        "doc_id", _hex(F.col("print")).alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without an id come last, and of rows equal in id the one with the smallest hash of its text stays.
    """
    def mark() -> Column:
        return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))

    groups = near_duplicate_groups(documents.select(mark().alias("doc_id"), "text"), shingle_words)
    firsts = groups.select(F.col("component_id").alias("mark")).distinct()
    rows = documents.select(F.struct("*").alias("row"), mark().alias("mark"))
    return rows.join(firsts, "mark", "left_semi").dropDuplicates(["mark"]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
