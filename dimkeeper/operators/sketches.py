"""Bounded-memory summaries for very long logs."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heavy_hitters(df: DataFrame, keys: list[str], capacity: int = 5000) -> tuple[DataFrame, int, int]:
    """Candidate heavy keys with ``est_count``, a lower bound of their count.

    Returns ``(candidates, n, max_error)``: ``n`` rows were seen and for every
    key ``est_count <= exact <= est_count + max_error``, with ``max_error`` at
    most ``n / (capacity + 1)``.  One pass over ``df``: each partition keeps at
    most ``capacity`` counters, and the summaries (at most ``capacity`` rows
    per partition) are merged by key.
    """
    schema = T.StructType([df.schema[k] for k in keys] + [
        T.StructField("cnt", T.LongType()), T.StructField("kind", T.StringType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per partition, a Misra-Gries summary of at most ``capacity``
        counters; each underestimates its key by at most the total amount
        subtracted, itself at most ``n / (capacity + 1)`` for ``n`` rows.
        Defined here so that it ships to the workers by value."""
        counts = None
        n = 0
        subtracted = 0
        for pdf in batches:
            if pdf.empty:
                continue
            n += len(pdf)
            batch = pdf.groupby(keys, dropna=False).size()
            counts = batch if counts is None else counts.add(batch, fill_value=0)
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                subtracted += int(cut)
                counts = counts[counts > cut] - cut
        rows = []
        if counts is not None and len(counts):
            frame = counts.rename("cnt").reset_index()
            frame["kind"] = "key"
            rows.append(frame)
        rows.append(pd.DataFrame({**{k: [None] for k in keys}, "cnt": [n], "kind": ["total"]}))
        rows.append(pd.DataFrame({**{k: [None] for k in keys}, "cnt": [subtracted], "kind": ["error"]}))
        out = pd.concat(rows, ignore_index=True)
        out["cnt"] = out["cnt"].astype("int64")
        yield out[keys + ["cnt", "kind"]]

    summaries = df.select(*keys).mapInPandas(summarize, schema)
    merged = summaries.groupBy("kind", *keys).agg(F.sum("cnt").alias("cnt")).cache()
    totals = {r["kind"]: r["cnt"] for r in merged.where(F.col("kind") != "key").select("kind", "cnt").collect()}
    candidates = merged.where(F.col("kind") == "key").select(*keys, F.col("cnt").alias("est_count"))
    return candidates, int(totals.get("total") or 0), int(totals.get("error") or 0)
