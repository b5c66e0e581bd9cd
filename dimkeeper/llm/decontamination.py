"""Find documents that hold passages of benchmark items, word substitutions included.

Spaced seeds select some positions of a short stretch of words and ignore the others. Hashes of
the selected words are looked up among those of the benchmark; the item is then laid over the text
at each hit, and counts if four in five words of the whole item, or of a long enough stretch, are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.operators.common import broadcast_if_small

from .components import keep
from .text_arrays import Texts, mix, texts_of

#: Positions that count (1) and that may differ (0). One of these fits any stretch of MIN_WORDS
#: or more with at most one substitution in five words.
SEEDS = ("11111", "111101", "111011", "110111", "101111")
#: Equal words per compared words, and the least length of a stretch. A shorter item is compared as a whole.
SIMILARITY = 0.8
MIN_WORDS = 13
#: Benchmark characters compared in one pass over the documents. More take more passes.
PASS_CHARS = 4_000_000

_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def whole_item_seeds(n: int) -> tuple[str, ...]:
    """Seeds for an item of ``n`` words; one of them fits whichever words the allowed substitutions change.

    The item is cut into two parts more than it may have substitutions, and each seed ignores
    all but two of them.
    """
    changes = int(n * (1 - SIMILARITY) + 1e-9)
    if not changes:
        return ("1" * n,)
    parts = [len(part) for part in np.array_split(np.arange(n), changes + 2)]
    return tuple("".join("01"[i in used] * size for i, size in enumerate(parts)) for used in combinations(range(len(parts)), 2))


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, which ASCII characters other than letters and digits end."""
    starts, ends, text = texts.split(_GAP[texts.data])
    return texts.hashes(starts, ends), text


def _seed_hashes(words: np.ndarray, text: np.ndarray, seeds: tuple[str, ...]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Each seed with the positions where it fits into a text, their hashes, and those one word earlier (0 at the start of a text)."""
    for seed in seeds:
        n = len(words) - len(seed) + 1
        if n <= 0:
            continue
        total = np.full(n, int("1" + seed, 2), np.uint64)
        for i, mark in enumerate(seed):
            if mark == "1":
                total = (total + words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15 + 2 * i)
        total = mix(total)
        inside = np.flatnonzero(text[:n] == text[len(seed) - 1 :])
        before = np.where((inside > 0) & (text[inside - 1] == text[inside]), total[inside - 1], np.uint64(0))
        yield seed, inside, total[inside], before


@dataclass
class Benchmark:
    """Words of the items in one array, and the sorted hashes of their seeds."""

    words: np.ndarray
    item: np.ndarray  # item number of each word

    @cached_property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.item, np.arange(self.item[-1] + 2 if len(self.item) else 1))

    @cached_property
    def used(self) -> dict[str, int]:
        """The seeds in use, each with the length of the items it is for; 0 stands for MIN_WORDS or more."""
        sizes = sorted({int(n) if n < MIN_WORDS else 0 for n in np.diff(self.bounds) if n})
        return {seed: n for n in sizes for seed in (whole_item_seeds(n) if n else SEEDS)}

    @cached_property
    def seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes, then for each seed of an item its key (see ``key``) and its position, sorted by key."""
        sizes, found = np.diff(self.bounds), []
        for seed, at, hashes, before in _seed_hashes(self.words, self.item, tuple(self.used)):
            n = self.used[seed]
            fits = sizes[self.item[at]] == n if n else sizes[self.item[at]] >= MIN_WORDS
            found.append((at[fits], hashes[fits], before[fits] if not n else np.zeros(fits.sum(), np.uint64)))
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, hashes, before = (np.concatenate(side) for side in zip(*found))
        distinct, rank = np.unique(hashes, return_inverse=True)
        keys = self.key(distinct, rank, before)
        order = np.argsort(keys, kind="stable")
        return distinct, keys[order], at[order]

    @staticmethod
    def key(distinct: np.ndarray, rank: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Number of a hash together with that of the hash one word earlier, 0 if that is none of the benchmark's."""
        earlier = np.searchsorted(distinct, before)
        known = distinct[np.minimum(earlier, len(distinct) - 1)] == before
        return rank * (len(distinct) + 1) + np.where(known, earlier + 1, 0)

    @cached_property
    def may_hold(self) -> tuple[np.ndarray, np.uint64]:
        """One bit for each value of the leading bits of a hash, to pass over most words quickly, and the shift to those bits."""
        bits = max(16, int(16 * len(self.seeds[0])).bit_length())
        flags = np.zeros(1 << bits, bool)
        flags[self.seeds[0] >> np.uint64(64 - bits)] = True
        return np.packbits(flags, bitorder="little"), np.uint64(64 - bits)

    def hits(self, words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in the texts and in the benchmark that share a seed.

        Where the same seed also fits one word earlier on both sides, that earlier hit stands for
        this one. So texts of one repeated word have as many hits as words, not as pairs of words.
        """
        distinct, keys, places = self.seeds
        flags, shift = self.may_hold
        for _, at, own, before in _seed_hashes(words, text, tuple(self.used)):
            slot = own >> shift
            likely = np.flatnonzero(flags[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
            rank = np.searchsorted(distinct, own[likely])
            same = distinct[np.minimum(rank, len(distinct) - 1)] == own[likely]
            at, rank, before = at[likely][same], rank[same], before[likely][same]
            group, key = rank * (len(distinct) + 1), self.key(distinct, rank, before)
            first, last = np.searchsorted(keys, group), np.searchsorted(keys, group + len(distinct) + 1)
            # Seeds without an earlier one never stand for others.
            skip, on = np.searchsorted(keys, key), np.searchsorted(keys, key, "right")
            on = np.where(key == group, skip, on)
            for low, high in ((first, skip), (on, last)):
                n = high - low
                yield np.repeat(at, n), places[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]


def _stretch(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch with enough equal words, both ends equal. Of several, the one with most equal words, then the first."""
    hits = np.flatnonzero(equal)
    if not len(hits):
        return 0, 0
    # Hits i to j have enough equal words if level[i] <= level[j] + 1 - SIMILARITY.
    level = np.arange(len(hits)) - SIMILARITY * hits
    first = np.searchsorted(-np.minimum.accumulate(level), -(level + 1 - SIMILARITY + 1e-6))
    best = np.argmax((hits - hits[first]) * (len(hits) + 1) + np.arange(len(hits)) - first)
    return int(hits[first[best]]), int(hits[best]) + 1


def leaks_of(texts: Texts, benchmark: Benchmark) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text, item, first word in the text, words, equal words)`` for the best match of each item in each text.

    The best match has the most words, then the most equal ones, then comes first.
    """
    words, text = _words(texts)
    if not len(benchmark.seeds[0]):
        return
    found = [np.stack([text[at], benchmark.item[place], at - place]) for at, place in benchmark.hits(words, text) if len(at)]
    if not found:
        return
    number, item, offset = np.concatenate(found, axis=1)
    ends, bounds = np.searchsorted(text, np.arange(len(texts) + 1)), benchmark.bounds
    low, high = np.maximum(bounds[item], ends[number] - offset), np.minimum(bounds[item + 1], ends[number + 1] - offset)
    order = np.lexsort((offset, low + offset, low - high, item, number))
    rows = np.stack([number, item, offset, low, high])[:, order]
    rows = rows[:, np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0))]
    pair, best = None, None
    for number, item, offset, a, b in zip(*rows.tolist()):
        if pair != (number, item):
            if best:
                yield *pair, -best[2], *best[:2]
            pair, best = (number, item), None
        # Longer overlaps come first, so a match as long as this one with all words equal can't be beaten.
        if best and (b - a, b - a) <= best[:2]:
            continue
        size = int(bounds[item + 1] - bounds[item])
        equal = benchmark.words[a:b] == words[a + offset : b + offset]
        if b - a == size and equal.sum() >= SIMILARITY * size - 1e-9:
            start, end = 0, size
        elif size >= MIN_WORDS:
            start, end = _stretch(equal)
        else:
            continue
        if end - start >= min(MIN_WORDS, size):
            match = (end - start, int(equal[start:end].sum()), int(ends[number] - a - offset - start))
            best = max(best or match, match)
    if best:
        yield *pair, -best[2], *best[:2]


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, n_equal)`` for each benchmark item found in each document.

    A document without a leak has no row; a repeated document has its rows again. Null texts hold
    and leak nothing. The benchmark is looked up in parts of bounded size, each in its own pass
    over the documents, so neither table has to fit into a task.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    found = None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").toArrow()
        lowered = pc.utf8_lower(rows["text"])
        parts = [_words(texts) for texts in texts_of(lowered)]
        firsts = np.cumsum([0, *(len(t) for t in texts_of(lowered))])
        own = Benchmark(np.concatenate([w for w, _ in parts]), np.concatenate([t + f for (_, t), f in zip(parts, firsts)])) \
            if parts else Benchmark(np.zeros(0, np.uint64), np.zeros(0, np.int64))
        shared = spark.sparkContext.broadcast((own, rows["item_id"].combine_chunks()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            benchmark, item_ids = shared.value
            for batch in batches:
                first, hits = 0, []
                for texts in texts_of(pc.utf8_lower(batch["text"])):
                    hits += [(first + text, *hit) for text, *hit in leaks_of(texts, benchmark)]
                    first += len(texts)
                if hits:
                    row, item, *counts = (pa.array(c, pa.int64()) for c in zip(*hits))
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), item_ids.take(item), *counts],
                                                     ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        kinds = dict(documents.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
        leaks = documents.select("doc_id", "text").mapInArrow(
            search, f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, n_words long, n_equal long")
        found = leaks if found is None else found.unionByName(leaks)
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item. Equal texts share their fate; null texts stay."""
    rows = documents.select(F.struct("*").alias("row"), F.sha2("text", 256).alias("digest"))
    texts = documents.select(F.sha2("text", 256).alias("doc_id"), "text")
    leaked = keep(benchmark_leaks(texts, benchmark).select(F.col("doc_id").alias("digest")).distinct())
    return rows.join(broadcast_if_small(leaked), "digest", "left_anti").select("row.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return benchmark_leaks(read("documents"), read("benchmark"))
