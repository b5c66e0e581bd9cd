"""Quality scores of documents from labelled examples.

Shares and lengths measured on the text are lifted into random Fourier features, which stand for a
Gaussian kernel. Ridge regression on these needs only sums over the labelled rows, added up
per partition. Isotonic regression on rows set aside then turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from .components import keep
from .text_statistics import text_statistics

#: Random features, kernel width in standard deviations, ridge penalty per row, and score bins of the calibration.
N_FEATURES = 192
WIDTH = 3.0
PENALTY = 1e-4
BINS = 2000
#: Documents with a lower score are rejected.
LEAST_SCORE = 0.7

#: What the scores see of a text; every share is bounded and defined for empty texts.
MEASURES = (
    "ln(1 + n_words)",
    "word_chars / (n_words + 1)",
    "ln(1 + 20 * n_symbols / (n_words + 1))",
    "n_dup_lines / (n_lines + 1)",
    "n_repeat_words / (n_words + 1)",
    "n_upper / (n_upper + n_lower + 1)",
    "least(n_marks / (n_words + 1), 2)",
    "n_digits / (word_chars + 1)",
    "n_distinct_words / (n_words + 1)",
    "n_stutters / (n_words + 1)",
)


@dataclass(frozen=True)
class Model:
    """Scale of the measures, random directions, ridge weights, and the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features, with a constant one first."""
        random = np.random.default_rng(7)
        directions = random.normal(size=(x.shape[1], N_FEATURES)) / WIDTH
        turns = random.uniform(0, 2 * np.pi, N_FEATURES)
        waves = np.cos(np.clip((x - self.mean) / self.scale, -4, 4) @ directions + turns) * np.sqrt(2 / N_FEATURES)
        return np.hstack([np.ones((len(x), 1)), waves])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.lift(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.steps), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Closest non-decreasing values, weighted by counts (pooling of adjacent violators)."""
    blocks: list[list[float]] = []  # mean, weight, bins
    for value, count in zip(values, counts, strict=True):
        blocks.append([value, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, weight, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * weight) / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _fit_ridge(rows: DataFrame, model: Model) -> np.ndarray:
    """Weights from the normal equations: each partition gives one sum per pair of features."""
    n = N_FEATURES + 1
    upper = np.triu_indices(n + 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n + 1, n + 1))
        for batch in batches:
            if len(batch):
                own = np.hstack([model.lift(_matrix(batch["x"])), batch["y"].to_numpy()[:, None]])
                total += own.T @ own
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    cells = rows.select("x", "y").mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((n + 1, n + 1))
    at = cells["cell"].to_numpy()
    total[upper[0][at], upper[1][at]] = cells["value"].to_numpy()
    total = np.triu(total) + np.triu(total, 1).T
    penalty = np.eye(n) * PENALTY * max(1.0, total[0, 0])
    penalty[0, 0] = 1e-9
    return np.linalg.solve(total[:n, :n] + penalty, total[:n, n])


def fit(rows: DataFrame) -> Model:
    """Model from ``x`` (measures), ``y`` (0 or 1) and ``calibrates``, rows only used to calibrate.

    Without rows every document scores one half.
    """
    size = len(MEASURES)
    moments = rows.agg(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    values = np.array([m or 0.0 for m in moments], float)
    model = Model(values[:size], np.maximum(values[size:], 1e-3), np.zeros(N_FEATURES + 1), (np.array([0.0]), np.array([0.5])))
    if moments[0] is None:
        return model
    model = Model(model.mean, model.scale, _fit_ridge(rows.where("not calibrates"), model), model.steps)

    @arrow_udf(T.DoubleType())
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(x)))

    own = rows.where("calibrates").select(raw("x").alias("raw"), "y")
    bins = own.groupBy(F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), "raw")) * BINS / 2).alias("bin")).agg(
        F.avg("raw").alias("raw"), F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("raw").toArrow()
    if not len(bins):
        return Model(model.mean, model.scale, model.weights, (np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    raws, fitted = bins["raw"].to_numpy(), isotonic(bins["y"].to_numpy(), bins["n"].to_numpy())
    # A slight slope within each step keeps the order of the raw scores.
    return Model(model.mean, model.scale, model.weights, (raws, 0.999 * fitted + 0.001 * np.linspace(0, 1, len(fitted))))


def measured(documents: DataFrame) -> DataFrame:
    """``(row, doc_id, x)``: each row whole, its id, and the measures of its text. A null text counts as empty."""
    one = documents.select(F.struct("*").alias("row"), text_statistics(F.col("text")).alias("s")).select("row", "s.*")
    return one.select("row", "row.doc_id", F.array(*[F.expr(m).cast("double") for m in MEASURES]).alias("x"))


def fold(doc_id: Column) -> Column:
    """Number from 0 to 3 that deals labelled documents out for fitting, calibration (3) and tests (2)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4, F.lit(0))


def fit_documents(rows: DataFrame, labels: DataFrame) -> Model:
    """Model from measured documents and ``labels`` ``(doc_id, quality)``, leaving out those of fold 2."""
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("y"))
    known = rows.join(labels.where(fold(F.col("doc_id")) != 2), "doc_id")
    return fit(keep(known.select("x", "y", (fold(F.col("doc_id")) == 3).alias("calibrates"))))


def score(x: Column, model: Model) -> Column:
    """Probability from 0 to 1 that a document with these measures is good."""

    @arrow_udf(T.DoubleType())
    def score_of(column: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(column)))

    return score_of(x)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` that score LEAST_SCORE or more under a model fitted to those with a label."""
    rows = measured(documents)
    model = fit_documents(rows.select("doc_id", "x"), labels)
    return rows.where(score(F.col("x"), model) >= LEAST_SCORE).select("row.*")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    rows = keep(measured(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "x"))
    model = fit_documents(rows, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = rows.select("doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), score(F.col("x"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
