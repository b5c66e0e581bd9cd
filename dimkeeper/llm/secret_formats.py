"""Find credentials in texts: by their known shapes, and by formats learned from those.

Values found by a pattern are labelled credentials. Their prefix trees are turned into probabilistic
automata by merging states whose continuations don't differ significantly (grammar inference by state
merging, "ALERGIA"). Another automaton is learned from ordinary strings of the same characters. A string
anywhere in a text then counts as a credential if its format is far likelier under one of the first.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

#: Kinds of credentials in the order in which spans at one place are listed. ``ORDINARY`` labels all other strings.
KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"
#: A value set under a telling name (12 characters or more), an access key, and hexadecimal digits.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
#: Strings whose format is scored: 12 characters or more that no letter or digit adjoins.
CANDIDATE = re.compile(r"(?<!\w)[A-Za-z0-9][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9=](?!\w)")

#: Different strings of each label that automata are learned from, and the longest of them.
SAMPLE, LONGEST_LEARNED = 2000, 200
#: Confidence of the test that keeps two states apart.
DOUBT = 0.01
#: Weight of a character that a state has never seen.
UNSEEN = 0.05
#: Bits of evidence that a string must give: one credential is expected among a million strings.
LEAST_BITS = 20.0
#: A string must also fit its format as well as all but this share of the credentials that it was learned from.
OUTLIERS = 0.01

SPAN = "struct<kind: string, start: int, end: int, bits: double>"


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind number, end and value of everything with a known shape, in order."""
    found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    found += [(m.start(), kind, m.end(), m[0]) for kind, shape in ((1, ACCESS), (2, HEX)) for m in shape.finditer(text)]
    return sorted(found)


def other_strings(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, str]]:
    """Start and value of the strings that no span of ``known`` touches."""
    out, at, covered = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            covered, at = max(covered, known[at][2]), at + 1
        if covered <= m.start():
            out.append((m.start(), m[0]))
    return out


@dataclass(frozen=True)
class Automaton:
    """Bits of each ASCII character in each state, the state that follows, the bits of ending there, and the least
    bits per character of a string of this format."""

    bits: np.ndarray
    next: np.ndarray
    end: np.ndarray
    least: float = -np.inf

    def score(self, strings: list[str]) -> np.ndarray:
        """Logarithm (base 2) of the likelihood of each string."""
        lengths = np.array([len(s) for s in strings], np.int64)
        order = np.argsort(-lengths)
        text = np.frombuffer("".join(strings).encode("ascii"), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))  # strings longer than each position
        total, state = np.zeros(len(strings)), np.zeros(len(strings), np.int64)
        for at, n in enumerate(longer):
            character = text[starts[:n] + at]
            total[:n] += self.bits[state[:n], character]
            state[:n] = self.next[state[:n], character]
        out = np.empty(len(strings))
        out[order] = total + self.end[state]
        return out


class _States:
    """A prefix tree of strings whose states are merged. Edges map a character to ``[state, strings]``."""

    def __init__(self, strings: list[str]):
        self.arrived, self.ended, self.edges = [0], [0], [{}]
        for string in strings:
            state = 0
            self.arrived[0] += 1
            for character in string:
                edge = self.edges[state].get(character)
                if edge is None:
                    edge = self.edges[state][character] = [len(self.edges), 0]
                    self.arrived.append(0)
                    self.ended.append(0)
                    self.edges.append({})
                edge[1] += 1
                state = edge[0]
                self.arrived[state] += 1
            self.ended[state] += 1

    def alike(self, one: int, other: int) -> bool:
        """Whether ends and continuations of both differ no more than chance allows, here and further on."""
        factor, todo = np.sqrt(0.5 * np.log(2 / DOUBT)), [(one, other)]
        while todo:
            a, b = todo.pop()
            n, m = self.arrived[a], self.arrived[b]
            most = factor * (n ** -0.5 + m ** -0.5)
            if abs(self.ended[a] / n - self.ended[b] / m) > most:
                return False
            for character in self.edges[a].keys() | self.edges[b].keys():
                to, count = self.edges[a].get(character, (None, 0))
                too, counted = self.edges[b].get(character, (None, 0))
                if abs(count / n - counted / m) > most:
                    return False
                if count and counted:
                    todo.append((to, too))
        return True

    def merge(self, one: int, other: int) -> None:
        """Add ``other`` and the tree below it to ``one`` and what follows there."""
        todo = [(one, other)]
        while todo:
            a, b = todo.pop()
            self.arrived[a] += self.arrived[b]
            self.ended[a] += self.ended[b]
            for character, (to, count) in self.edges[b].items():
                edge = self.edges[a].get(character)
                if edge is None:
                    self.edges[a][character] = [to, count]
                else:
                    edge[1] += count
                    todo.append((edge[0], to))


def learn(strings: list[str]) -> Automaton:
    """Probabilistic automaton of ``strings``; without any, all characters are equally likely."""
    states, kept = _States(strings), {0: 0}
    while True:
        ahead = [(-edge[1], state, character) for state in kept for character, edge in states.edges[state].items()
                 if edge[0] not in kept]
        if not ahead:
            break
        _, state, character = min(ahead)  # the state with most evidence
        new = states.edges[state][character][0]
        same = next((old for old in kept if states.alike(old, new)), None)
        if same is None:
            kept[new] = len(kept)
        else:
            states.edges[state][character][0] = same
            states.merge(same, new)
    counts, following = np.zeros((len(kept), 129)), np.zeros((len(kept), 128), np.int64)
    for state, row in kept.items():
        counts[row, 128] = states.ended[state]
        for character, (to, count) in states.edges[state].items():
            counts[row, ord(character)], following[row, ord(character)] = count, kept[to]
    bits = np.log2((counts + UNSEEN) / (counts.sum(1, keepdims=True) + 129 * UNSEEN))
    automaton = Automaton(bits[:, :128], following, bits[:, 128])
    if not strings:
        return automaton
    return replace(automaton, least=float(np.quantile(automaton.score(strings) / list(map(len, strings)), OUTLIERS)))


def labelled_strings(texts: DataFrame) -> DataFrame:
    """``(label, value)``: up to SAMPLE different credentials of each kind and as many ordinary strings.

    Those with the smallest hashes are taken, so the choice depends neither on the order of rows nor on copies.
    """
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {label: set() for label in (*KINDS, ORDINARY)}
        for batch in batches:
            for scalar in batch["text"]:
                text = scalar.as_py() or ""
                known = base_spans(text)
                every = [(KINDS[kind], value) for _, kind, _, value in known]
                every += [(ORDINARY, value) for _, value in other_strings(text, known)]
                for label, value in every:
                    if len(value) <= LONGEST_LEARNED:
                        found[label].add((xxh64_intdigest(value), value))
            for label, values in found.items():
                if len(values) > SAMPLE:
                    found[label] = set(heapq.nsmallest(SAMPLE, values))
        rows = [(label, value) for label, values in found.items() for _, value in values]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in (0, 1)], ["label", "value"])

    order = Window.partitionBy("label").orderBy(F.xxhash64("value"), "value")
    return (texts.select("text").mapInArrow(smallest, "label string, value string").distinct()
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE).select("label", "value"))


def learn_formats(texts: DataFrame) -> dict[str, Automaton]:
    """An automaton for each kind of credential in ``texts`` and one for ordinary strings."""
    strings: dict[str, list[str]] = {ORDINARY: []}
    for row in labelled_strings(texts).orderBy("label", "value").collect():  # SAMPLE rows a label
        strings.setdefault(row["label"], []).append(row["value"])
    return {label: learn(values) for label, values in strings.items()}


def secret_spans(text: Column, formats: dict[str, Automaton]) -> Column:
    """Spans of credentials in order: kind, first character, end (exclusive), and bits of evidence.

    Spans of a known shape have no bits. Others have the kind whose format fits best.
    """
    kinds = [kind for kind in KINDS if kind in formats]

    @arrow_udf(f"array<{SPAN}>")
    def spans_of(column: pa.Array) -> pa.Array:
        rows, strings, places = [], [], []
        for number, scalar in enumerate(column):
            value = scalar.as_py() or ""
            known = base_spans(value)
            rows.append([(start, kind, end, None) for start, kind, end, _ in known])
            for start, string in other_strings(value, known):
                strings.append(string)
                places.append((number, start))
        if strings and kinds:
            scores, lengths = np.stack([formats[kind].score(strings) for kind in kinds]), list(map(len, strings))
            fits = scores / lengths >= np.array([[formats[kind].least] for kind in kinds])
            scores = np.where(fits, scores - formats[ORDINARY].score(strings), -np.inf)
            for i in np.flatnonzero(scores.max(0) >= LEAST_BITS).tolist():
                (number, start), best = places[i], int(scores[:, i].argmax())
                rows[number].append((start, KINDS.index(kinds[best]), start + len(strings[i]), float(scores[best, i])))
        return pa.array([[{"kind": KINDS[kind], "start": start, "end": end, "bits": bits}
                          for start, kind, end, bits in sorted(row, key=lambda span: span[:3])] for row in rows],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("bits", pa.float64())])))

    return spans_of(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each known shape, a digest of these, and all spans."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = documents.select("doc_id", secret_spans(F.col("text"), learn_formats(documents)).alias("spans"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["bits"].isNull())
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
