"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Components are whole numbers, so scores are exact. Several candidates are scored by one multiplication
(Kronecker packing): their components, raised to be non-negative, lie in separate fields of one wide
integer, and each field of the sum of products is the score of one candidate. A double holds integers of
53 bits exactly, so the products are an ordinary matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkeeper.operators.common import spread
from dimkeeper.session import new_work_dir

#: Anchors sent to all tasks at once; more take more passes over the rows.
PASS_ANCHORS = 32_768
#: Anchors and candidates in one matrix product.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 1024, 4096
#: Larger components could give scores beyond 64 bits.
LARGEST_COMPONENT = 2 ** 25

_EXACT_BITS = 53


@dataclass(frozen=True)
class Packing:
    """Range of all components and the most components of a vector, which give the width of a field."""

    low: int
    high: int
    size: int

    @cached_property
    def width(self) -> int:
        return max(1, (self.size * (self.high - self.low) ** 2).bit_length())

    def matrix(self, column: pa.Array) -> np.ndarray:
        """One row per vector, with zeros after the end of a shorter one."""
        lengths = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(column), self.size), np.int64)
        out[np.arange(self.size) < lengths[:, None]] = column.flatten().to_numpy()
        return out

    def scores(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Inner products of all rows of one matrix with all of the other."""
        fields = _EXACT_BITS // self.width
        if not fields:
            return anchors @ candidates.T  # slower, exact in 64 bits
        n = -(-len(candidates) // fields)
        packed = np.zeros((self.size, n))
        for field in range(fields):
            own = candidates[field * n : (field + 1) * n]
            packed[:, : len(own)] += (own - self.low).T * float(1 << field * self.width)
        products = ((anchors - self.low).astype(float) @ packed).astype(np.int64)
        mask = (1 << self.width) - 1
        raised = np.hstack([products >> field * self.width & mask for field in range(fields)])[:, : len(candidates)]
        sums = anchors.sum(1)[:, None] + candidates.sum(1) - self.size * self.low
        return raised + self.low * sums


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` entries of each group, higher scores first and ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    return order[np.arange(len(group)) - np.searchsorted(group, group) < n]


@dataclass
class Search:
    """For some anchors, the best rows within ranges of scores; an anchor may have several ranges."""

    packing: Packing
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray  # one row per anchor, one column per range
    most: np.ndarray
    same_label: bool
    n: int

    def __post_init__(self):
        self.found = [np.zeros(0, np.int64)] * 3  # range, score and id of the best so far
        self.floor = self.least.min(1)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.packing.scores(self.vectors, vectors)
        fits = (scores >= self.floor[:, None]) & ((labels == self.labels[:, None]) == self.same_label)
        anchor, row = np.nonzero(fits & (ids != self.ids[:, None]))
        score = scores[anchor, row]
        hit, slot = np.nonzero((score[:, None] >= self.least[anchor]) & (score[:, None] <= self.most[anchor]))
        new = anchor[hit] * self.least.shape[1] + slot, score[hit], ids[row[hit]]
        every = [np.concatenate(both) for both in zip(self.found, new, strict=True)]
        self.found = [values[_first(*every, self.n)] for values in every]
        # A range that is full takes nothing below its last score from now on.
        last = self.least.ravel().copy()
        slots, starts, counts = np.unique(self.found[0], return_index=True, return_counts=True)
        full = counts == self.n
        last[slots[full]] = self.found[1][(starts + counts - 1)[full]]
        self.floor = last.reshape(self.least.shape).min(1)


def _search(rows: DataFrame, packing: Packing, anchors: pa.Table, least: np.ndarray, most: np.ndarray, same_label: bool,
            n: int) -> DataFrame:
    """``(anchor_id, slot, rank, row_id, score)``: the first ``n`` rows in each range of scores of each anchor."""
    vectors = packing.matrix(anchors["vector"].combine_chunks())
    shared = rows.sparkSession.sparkContext.broadcast(
        (anchors["id"].to_numpy(), anchors["label"].to_numpy(), vectors, least, most))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = shared.value
        searches = [Search(packing, *[part[at : at + ANCHOR_BLOCK] for part in every], same_label, n)
                    for at in range(0, len(every[0]), ANCHOR_BLOCK)]
        for whole in batches:
            for at in range(0, len(whole), CANDIDATE_BLOCK):
                batch = whole.slice(at, CANDIDATE_BLOCK)
                own = batch["id"].to_numpy(), batch["label"].to_numpy(), packing.matrix(batch["vector"])
                for search in searches:
                    search.add(*own)
        for search in searches:
            slot, score, ids = search.found
            anchor, slot = np.divmod(slot, search.least.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (search.ids[anchor], slot, ids, score)],
                                             ["anchor_id", "slot", "row_id", "score"])

    found = rows.select("id", "label", "vector").mapInArrow(best, "anchor_id long, slot long, row_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def whole_components(vectors: DataFrame, scale: int) -> DataFrame:
    """``(id, label, vector)`` with every component ``x`` as ``floor(scale * x)``.

    Rows with a null id, label or vector are left out, and so are vectors with a component that is null, not
    finite or larger than LARGEST_COMPONENT once scaled. Of several rows with one id the smallest stays.
    """
    fits = F.forall("vector", lambda x: F.abs(x) * scale < LARGEST_COMPONENT)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")
    known = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & fits)
    one = known.select(F.col("id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole).alias("row"))
    return one.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``id``, ``label`` and ``vector``; see :func:`whole_components` for the rows that take part.
    An anchor's positives are its best other rows of the same label. For each of them, the best rows of other
    labels follow whose score is within ``percent`` of the positive's. Shorter vectors count as ending in zeros.

    Anchors go through the driver and to the tasks in parts of PASS_ANCHORS, each with two passes over all rows.
    A task hands on only the best rows it has seen for each anchor.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "hard-negatives")
    whole_components(vectors, scale).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    low, high, size = stored.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).first()
    packing = Packing(min(low or 0, 0), max(high or 0, 0), size or 0)
    rows, last, number = spread(stored), None, 0
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(f"{folder}/found/part=-1")
    while True:
        left = stored.where(is_anchor) if last is None else stored.where(is_anchor & (F.col("id") > last))
        anchors = left.orderBy("id").limit(PASS_ANCHORS).toArrow()
        if not len(anchors):
            break
        ids, last = anchors["id"].to_numpy(), anchors["id"][-1].as_py()
        lowest, highest = np.iinfo(np.int64).min, np.iinfo(np.int64).max
        ends = [np.full((len(ids), 1), x) for x in (lowest, highest)]
        best = _search(rows, packing, anchors, *ends, True, positives).toArrow()  # a few rows for each anchor of this part
        anchor, slot = np.searchsorted(ids, best["anchor_id"].to_numpy()), best["rank"].to_numpy() - 1
        scores = best["score"].to_numpy()
        least, most = np.full((len(ids), positives), highest), np.full((len(ids), positives), lowest)
        least[anchor, slot], most[anchor, slot] = -(-scores * percent[0] // 100), scores * percent[1] // 100
        known = spark.createDataFrame(best).select(
            "anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = _search(rows, packing, anchors, least, most, False, negatives)
        (found.join(F.broadcast(known), ["anchor_id", "slot"])
         .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{folder}/found/part={number}"))
        number += 1
    return spark.read.parquet(f"{folder}/found").drop("part")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with a seventh of the labels moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(vectors, F.col("id") % 100 == 0)
