"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the stage before kept, and returns them as a table with the
columns of ``documents``; the last one adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.llm.byte_bpe import encode_documents, tokenizer_path
from dimkeeper.llm.decontamination import without_leaks
from dimkeeper.llm.line_dedup import drop_repeated_lines
from dimkeeper.llm.quality_model import good_documents
from dimkeeper.llm.simhash import first_of_each_group
from dimkeeper.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that earlier documents hold, and count the characters left."""
    left = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return first_of_each_group(docs, shingle_words=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, their number, and whether they decode to the text again."""
    encoded = encode_documents(docs, tokenizer_path())
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(*docs.columns, "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), exact.alias("decodes"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet to the shared working folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
