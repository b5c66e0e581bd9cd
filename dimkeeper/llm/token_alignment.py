"""Line up the tokens that two tokenizers make of the same texts, and count which tokens meet.

Equal texts are aligned once, however many documents hold them. Where both tokenizers end a token,
a group ends; two tokens are linked if they share a byte. Counts over the corpus then show which
token of the second vocabulary mostly stands for one of the first.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.session import new_work_dir

#: How texts are cut before byte-level BPE.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded together.
GROUP_CHARS = 1 << 19
#: Pairs of tokens whose counts are sent to every executor; rarer ones are joined by shuffle.
SHARED_PAIRS = 500_000

_ALIGNED = ("digest string, copies long, groups string, n_a long, n_b long, n_groups long, n_links long, "
            "pairs array<struct<a: int, b: int, n: int>>")


class Side:
    """One vocabulary: the bytes of each token, their number, and its id as written within and at the end of a group."""

    def __init__(self, token_bytes: list[bytes], end: str):
        self.bytes = token_bytes
        self.lengths = np.array([len(b) for b in token_bytes], np.int64)
        self.names = np.array([f"{i}{mark}" for mark in (",", end) for i in range(len(token_bytes))], object)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.bytes.__getitem__, ids)) == text


class Aligner:
    """A byte-level BPE vocabulary, given by its ranks, and a sentencepiece model."""

    def __init__(self, rank_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranked = Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.model = SentencePieceProcessor(model_file=piece_file)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.a = Side(sorted(ranks, key=ranks.get), "|")
        self.b = Side([bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)], ";")

    def align(self, text: str) -> tuple[str, int, int, int, np.ndarray]:
        """Groups of a blank and ``text`` as ``a1,a2|b1;a3|b2``, numbers of ``a``, ``b`` and groups, and all links.

        A link is a 64-bit integer, ``a`` above ``b``.
        """
        spelt, a, b = f" {text}".encode(), self.ranked.encode_ordinary(f" {text}"), self.model.encode(text)  # adds the blank
        if not text or not self.a.spells(a, spelt) or not self.b.spells(b, spelt):
            return "", 0, 0, 0, np.zeros(0, np.int64)
        a, b = np.array(a), np.array(b)
        end_a, end_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        ends = np.zeros((2, len(spelt) + 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        # Between two neighbouring ends of either side lies one piece of text, which one token of each side covers.
        at = np.flatnonzero(ends[0] | ends[1])
        before = np.cumsum(ends, axis=1) - ends
        links = a[before[0, at]] << 32 | b[before[1, at]]
        closes = ends[1, end_a], ends[0, end_b]
        order = np.argsort(np.concatenate([2 * (np.cumsum(c) - c) + side for side, c in enumerate(closes)]), kind="stable")
        names = np.concatenate([side.names[ids + len(side.bytes) * c] for side, ids, c in zip((self.a, self.b), (a, b), closes)])
        return "".join(names[order].tolist())[:-1], len(a), len(b), int(closes[0].sum()), links


@lru_cache(maxsize=1)
def aligner(rank_file: str, piece_file: str) -> Aligner:
    return Aligner(rank_file, piece_file)


def _grouped(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of some hundred thousand characters."""
    start = size = 0
    for i, text in enumerate(batch["text"]):
        size += len(text.as_py())
        if size >= GROUP_CHARS or i == len(batch) - 1:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0


def aligned_texts(texts: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """``digest`` and ``copies`` of each text with its groups, numbers of tokens, groups and links, and linked pairs.

    A pair ``(a, b, n)`` occurs ``n`` times in the text. Empty texts, and texts that a tokenizer does not
    spell byte by byte, have no tokens.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(rank_file, piece_file)
        for whole in batches:
            for batch in _grouped(whole):
                found = [own.align(text) for text in batch["text"].to_pylist()]
                groups, n_a, n_b, n_groups, links = zip(*found, strict=True)
                pairs, times = zip(*[np.unique(x, return_counts=True) for x in links], strict=True)
                ends = np.cumsum([0, *map(len, pairs)])
                packed = np.concatenate(pairs)
                cells = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (
                    packed >> 32, packed & 0xFFFFFFFF, np.concatenate(times))], ["a", "b", "n"])
                yield pa.RecordBatch.from_arrays(
                    [batch["digest"], batch["copies"], pa.array(groups, pa.string()),
                     *[pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, [len(x) for x in links])],
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), cells)],
                    ["digest", "copies", "groups", "n_a", "n_b", "n_groups", "n_links", "pairs"])

    return texts.select("digest", "copies", "text").mapInArrow(rows, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, count, is_best)``: documents that link the pair, and whether no other ``b`` is linked to ``a`` in more."""
    pairs = aligned.select("copies", F.inline("pairs")).groupBy("a", "b").agg(F.sum("copies").alias("count"))
    pairs = _stored(pairs, "token-pairs")
    best = pairs.groupBy("a").agg(F.max("count").alias("most"))
    return pairs.join(best, "a").select("a", "b", "count", (F.col("count") == F.col("most")).cast("long").alias("is_best"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _least_shared(counts: DataFrame) -> int:
    """The least count, a power of two, that at most SHARED_PAIRS pairs reach."""
    sizes = counts.groupBy(F.floor(F.log2("count")).alias("power")).count().collect()  # 64 rows at most
    left, least = SHARED_PAIRS, 2 ** 63 - 1
    for power, n in sorted(sizes, reverse=True):
        left -= n
        if left < 0:
            break
        least = 2 ** power
    return least


def link_sums(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``(digest, n_best, count_sum)`` of each text with links.

    A few common pairs make up most links. They are broadcast, SHARED_PAIRS at most, so that neither
    the links nor a very common pair is shuffled; only links of rarer pairs are joined by shuffle.
    """
    links = aligned.select("digest", F.inline("pairs"))
    least = _least_shared(counts)
    joined = links.join(F.broadcast(counts.where(F.col("count") >= least)), ["a", "b"])
    if counts.where(F.col("count") < least).take(1):
        rare = counts.where(F.col("count") < least)
        common = F.broadcast(counts.where(F.col("count") >= least).select("a", "b"))
        joined = joined.unionByName(links.join(common, ["a", "b"], "left_anti").join(rare.hint("merge"), ["a", "b"]))
    return joined.groupBy("digest").agg(F.sum(F.col("n") * F.col("is_best")).alias("n_best"),
                                        F.sum(F.col("n") * F.col("count")).alias("count_sum"))


def align_documents(documents: DataFrame, rank_file: str, piece_file: str, digest_groups: bool = False) -> DataFrame:
    """``doc_id`` of every row with ``n_a, n_b, n_groups, n_links, n_best, count_sum`` and ``groups``.

    ``n_best`` counts the links whose pair is in most documents of all with the same ``a``, and ``count_sum`` adds up
    the number of documents of each link's pair. With ``digest_groups``, ``groups`` holds the SHA-256 of the
    groups, which are several times as long as the texts. A text without tokens has zeros and no groups.
    Other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    distinct = texts.groupBy("text").agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    aligned = aligned_texts(distinct, rank_file, piece_file)
    if digest_groups:
        aligned = aligned.withColumn("groups", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(""))
    aligned = _stored(aligned, "aligned-texts")
    measures = aligned.drop("pairs", "copies").join(link_sums(aligned, pair_counts(aligned)), "digest", "left")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    measures = measures.select("digest", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups")
    return texts.select("doc_id", F.sha2("text", 256).alias("digest")).join(measures, "digest").drop("digest")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of its groups."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    aligned = align_documents(spark.read.parquet(f"{folder}/documents.parquet"), *files, digest_groups=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
