"""Byte-level BPE: encode whole texts to token ids, and ids back to bytes.

Texts are cut at single blanks between other characters. No match of the split pattern
crosses such a blank, so each piece is encoded on its own, and a piece met before is looked up
instead. Token ids therefore equal those of encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

#: Pieces whose ids a Python worker remembers; further pieces are encoded each time.
REMEMBERED_PIECES = 150_000
#: Pieces encoded in one call.
CALL_PIECES = 4_000

#: A blank between two characters that aren't white space.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Codec:
    """A tokenizer file, the pieces already encoded with it, and the bytes of each token."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte_of = byte_characters()
        self.token_bytes = [b""] * self.tokenizer.get_vocab_size(with_added_tokens=True)
        for token, i in content["model"]["vocab"].items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
        for added in content.get("added_tokens", []):
            self.token_bytes[added["id"]] = added["content"].encode()
        self.token_lengths = np.array([len(b) for b in self.token_bytes], np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of 32-bit integers."""
        cut = [self._pieces(text) for text in texts]
        new = list({piece for pieces in cut for piece in pieces if piece not in self.known})
        own = {}
        for at in range(0, len(new), CALL_PIECES):
            pieces = new[at : at + CALL_PIECES]
            encoded = self.tokenizer.encode_batch(pieces, add_special_tokens=False)
            own |= zip(pieces, (np.array(e.ids, np.int32).tobytes() for e in encoded), strict=True)
        if own:
            for piece in new[: max(0, REMEMBERED_PIECES - len(self.known))]:
                if len(piece) <= 40:
                    self.known[piece] = own[piece]
            known = self.known
            return [b"".join([own[p] if p in own else known[p] for p in pieces]) for pieces in cut]
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if not text:
            return []
        pieces = text.split(" ")
        if any(not p or p[0].isspace() or p[-1].isspace() for p in pieces):
            pieces = _CUT.split(text)
        return [pieces[0], *[" " + p for p in pieces[1:]]]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def _lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(values, pa.int32()))


def _groups(column: pa.Array, most: int = 1 << 19):
    """Texts of a column in groups of some hundred thousand characters."""
    group, size = [], 0
    for value in column:
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of a text, without special tokens; a null or empty text has none."""

    @arrow_udf("array<int>")
    def ids_of(column: pa.Array) -> pa.Array:
        parts = [part for group in _groups(column) for part in codec(tokenizer_file).encode(group)]
        return _lists(np.frombuffer(b"".join(parts), np.int32), [len(part) // 4 for part in parts])

    return ids_of(text)


def token_offsets(text: Column, ids: Column, tokenizer_file: str) -> Column:
    """For each token, the number of the character in ``text`` that holds its first byte."""

    @arrow_udf("array<int>")
    def offsets_of(texts: pa.Array, tokens: pa.Array) -> pa.Array:
        lengths, out = codec(tokenizer_file).token_lengths, []
        for value, own in zip(texts, tokens, strict=True):
            data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
            character = np.cumsum((data & 0xC0) != 0x80) - 1
            sizes = lengths[np.array(own.as_py() or [], np.int64)]
            out.append(character[np.cumsum(sizes) - sizes].astype(np.int32))
        return _lists(np.concatenate(out) if out else np.zeros(0, np.int32), [len(o) for o in out])

    return offsets_of(text, ids)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The bytes that token ids stand for.

    Bytes rather than text: a list cut between two tokens of one character ends in half of it.
    ``decode_text`` shows such a half as U+FFFD.
    """

    @arrow_udf("binary")
    def bytes_of(column: pa.Array) -> pa.Array:
        own = codec(tokenizer_file)
        offsets, values = column.offsets.to_numpy(), column.values
        rows = zip(offsets[:-1], offsets[1:], strict=True)
        return pa.array([own.decode(values[a:b].to_numpy()) for a, b in rows], pa.binary())

    return bytes_of(F.coalesce(ids, F.array().cast("array<int>")))


def decode_text(ids: Column, tokenizer_file: str) -> Column:
    """The text that token ids stand for, with U+FFFD for bytes that are no whole character."""

    @arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return pa.array([(value.as_py() or b"").decode("utf-8", "replace") for value in column], pa.string())

    return text_of(decode(ids, tokenizer_file))


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _slices(batch: pa.RecordBatch, column: int, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of some hundred thousand bytes of text; a longer text comes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy())
    cuts = [0, *(np.flatnonzero(np.diff(sizes // most)) + 1), len(batch)]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def encode_documents(documents: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the bytes that these ids give back.

    Columns of these names are replaced; null texts have no tokens and decode to no bytes. Rows go out in
    small parts, since ids and bytes take several times the room of the texts.
    """
    at = documents.columns.index(text)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_file)
        for batch in (part for whole in batches for part in _slices(whole, at)):
            ids = [np.frombuffer(part, np.int32) for part in own.encode([value or "" for value in batch[at].to_pylist()])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _lists(np.concatenate(ids), [len(own_ids) for own_ids in ids]), pa.array(map(own.decode, ids), pa.binary())],
                [*batch.schema.names, "token_ids", "decoded"])
            pa.default_memory_pool().release_unused()

    # Numbered columns can't clash with the new ones.
    numbered = documents.toDF(*[f"c{i}" for i in range(len(documents.columns))])
    kind = T.StructType([*numbered.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])
    kept = [F.col(f"c{i}").alias(name) for i, name in enumerate(documents.columns) if name not in ("token_ids", "decoded")]
    return numbered.mapInArrow(rows, kind).select(*kept, "token_ids", "decoded")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded bytes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(documents, tokenizer_path())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
