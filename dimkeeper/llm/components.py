"""Connected components of links between 64-bit ids, and the tables kept between the rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkeeper.session import work_root


def keep(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no work done before."""
    work_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked id, with the smallest id of its component as root.

    ``links`` has the columns ``node`` and ``other``; links to itself and repeats are allowed.
    Each round ties the larger neighbours of a node to its smallest neighbour, then the smaller
    ones (alternating star contraction). That takes a logarithmic number of rounds, never more
    links than there were, and no list of the neighbours of a node.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("node").agg(F.min("other").alias("root"))

    def tidy(pairs: DataFrame) -> DataFrame:
        return (pairs.where("node != other")
                .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())

    now = keep(tidy(links))
    before, after = None, state(now)
    while before != after:
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        roots = smallest(both).withColumn("root", F.least("node", "root"))
        large = tidy(both.where("other > node").join(roots, "node").select(F.col("other").alias("node"), F.col("root").alias("other")))
        roots = smallest(large)
        small = large.join(roots, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        now = keep(tidy(small.unionByName(roots.withColumnRenamed("root", "other"))))
        before, after = after, state(now)
    return now.select("node", F.col("other").alias("root")).unionByName(
        now.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
