"""Licence notices in documents, found by digests of whole texts.

Texts that differ only in case, punctuation, copyright lines or equivalent spellings get one
canonical form. The digests of whole documents, paragraphs and lines in that form are joined
with those of known licence texts, and so are those of passages that begin like a known text and
are as long.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from dimkeeper.operators.common import broadcast_if_small

#: Words that licence texts use for one another.
EQUIVALENT_WORDS = (("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sub license", "sublicense"),
                    ("non commercial", "noncommercial"), ("noninfringement", "non infringement"), ("copyright holders", "copyright owners"),
                    ("copyright holder", "copyright owner"), ("whilst", "while"), ("gnu gpl", "gnu general public license"))

_REPLACED = {word.split()[0] for word, _ in EQUIVALENT_WORDS}
_WORD = re.compile(r"[^\W_]+")
_PARAGRAPH = re.compile(r"\n\s*\n")
#: The clause of BSD licences that names the holder.
_NAMED_HOLDER = re.compile(r"\bneither the names? of .{1,200}? nor the names of (?:its|their|any) contributors\b")
#: Known texts of this many words or more are also found inside of paragraphs or across them, by their first words.
OPENING_WORDS = 8
#: A line that states who holds the copyright since when.
_COPYRIGHT = re.compile(r"[\W_]*(?:copyright\s*(?:\(c\)|©|\d)|\(c\)\s*\d)|\s*©")

#: Licences by SPDX id, with the names that notices give them and whether they restrict use or sharing.
LICENSES = (
    ("MIT", False, ("the MIT License", "MIT", "the MIT licence (MIT)")),
    ("Apache-2.0", False, ("the Apache License, Version 2.0", "Apache 2.0", "the Apache License 2.0")),
    ("BSD-2-Clause", False, ("the BSD 2-Clause License", "the Simplified BSD License")),
    ("BSD-3-Clause", False, ("the BSD 3-Clause License", "the New BSD License")),
    ("ISC", False, ("the ISC License",)),
    ("MPL-2.0", True, ("the Mozilla Public License, version 2.0", "MPL 2.0")),
    ("GPL-2.0", True, ("the GNU General Public License, version 2", "GPLv2")),
    ("GPL-3.0", True, ("the GNU General Public License, version 3", "GPLv3")),
    ("LGPL-3.0", True, ("the GNU Lesser General Public License, version 3", "LGPLv3")),
    ("AGPL-3.0", True, ("the GNU Affero General Public License, version 3", "AGPLv3")),
    ("CC0-1.0", False, ("CC0 1.0", "CC0")),
    ("CC-BY-4.0", False, ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License")),
    ("CC-BY-SA-4.0", True, ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License")),
    ("CC-BY-NC-4.0", True, ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License")),
    ("CC-BY-ND-4.0", True, ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License")),
)
#: How one-line notices lead up to the name.
LEADS = tuple(f"{what}{how} under" for what in ("", "This work is ", "This file is ", "This project is ", "This software is ")
              for how in ("licensed", "released", "distributed", "available"))

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and \
associated documentation files (the "Software"), to deal in the Software without restriction, including without \
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, \
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the \
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE \
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR \
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR \
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


#: Where the terms begin and end in a full text that has a title before them or advice on their use after them.
TERMS = {"Apache-2.0": ("1. Definitions.", "\n   END OF TERMS"), "GPL-2.0": ("The licenses for most", "END OF TERMS"),
         "GPL-3.0": ("The GNU General Public License is a free", "END OF TERMS"), "LGPL-3.0": ("This version of the GNU Lesser", None),
         "MPL-2.0": ("1. Definitions", "Exhibit A - "), "CC0-1.0": ("The laws of most", None), "CC-BY-SA-4.0": ("By exercising the", None)}


def full_texts() -> list[tuple[str, str]]:
    """Licences and their full texts, with and without what stands around the terms, and lists with and without numbers."""
    found = [("MIT", MIT_TEXT), ("MIT", "MIT License\n\n" + MIT_TEXT)]
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        name, text = path.stem, path.read_text("utf-8")
        found.append((name, text))
        if name in TERMS:
            start, end = TERMS[name]
            found.append((name, text[text.index(start) : text.index(end) if end else None]))
        elif name.startswith("BSD"):
            found.append((name, re.sub(r"(?m)^\d\. ", "", text)))
        elif name == "ISC":
            found.append((name, text.replace("and/or", "and")))
    return found


def known_texts(spark: SparkSession) -> DataFrame:
    """``(license, restricted, text)``: one-line notices of common licences, and full texts of most."""
    rows = [(name, restricted, f"{lead} {called}") for name, restricted, names in LICENSES for called in names for lead in LEADS]
    limits = {name: restricted for name, restricted, _ in LICENSES}
    rows += [(name, limits[name], text) for name, text in full_texts()]
    rows += [(name, restricted, f"SPDX-License-Identifier: {name}") for name, restricted, _ in LICENSES]
    return spark.createDataFrame(rows, "license string, restricted boolean, text string")


def canonical(text: str) -> str:
    """Words of a text in lower case between single blanks, without copyright lines, spelled one way."""
    words = [word for line in text.lower().split("\n") if not _COPYRIGHT.match(line) for word in _WORD.findall(line)]
    form = " ".join(words)
    if " nor the names of " in form:
        form = _NAMED_HOLDER.sub("neither the name of the copyright owner nor the names of its contributors", form)
    if _REPLACED.isdisjoint(words):
        return form
    form = f" {form} "
    for word, same in EQUIVALENT_WORDS:
        form = form.replace(f" {word} ", f" {same} ")
    return form.strip()


def openings_of(texts: Iterable[str]) -> dict[str, set[int]]:
    """First words of long texts in canonical form, and the lengths of the texts that begin with them."""
    found: dict[str, set[int]] = {}
    for form in map(canonical, texts):
        words = form.split(" ", OPENING_WORDS)
        if len(words) > OPENING_WORDS:
            found.setdefault(" ".join(words[:OPENING_WORDS]), set()).add(len(form))
    return found


def parts_of(text: str, openings: dict[str, set[int]]) -> dict[str, bool]:
    """Canonical forms of a text, its paragraphs, its lines and what may be a long known text in it, and whether each is the whole text."""
    forms = dict.fromkeys(map(canonical, text.split("\n")), False)
    paragraphs = _PARAGRAPH.split(text)
    if len(paragraphs) > 1:
        forms |= dict.fromkeys(map(canonical, paragraphs), False)
    whole = canonical(text)
    padded = f" {whole} "
    for opening, lengths in openings.items():
        at = padded.find(f" {opening} ") + 1
        while at:
            forms |= {padded[at : at + n]: False for n in lengths if padded[at + n : at + n + 1] == " "}
            at = padded.find(f" {opening} ", at) + 1
    forms[whole] = True
    forms.pop("", None)
    return forms


def digests(text: str, openings: dict[str, set[int]] | None = None) -> Column:
    """SHA-256 digests of the canonical forms in each text of a column."""
    @arrow_udf(T.ArrayType(T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("whole", T.BooleanType())])))
    def of(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("digest", pa.binary()), ("whole", pa.bool_())]))
        return pa.array([[(sha256(form.encode()).digest(), whole) for form, whole in parts_of(value.as_py() or "", openings or {}).items()]
                         for value in column], kind)

    return of(text)


def license_scan(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, licenses, restricted, whole_text)`` for every document.

    ``licenses`` lists the licences whose known text is the document, a paragraph or a line of it, or
    a longer passage anywhere in it,
    ``restricted`` tells whether one of them is, and ``whole_text`` whether the document is nothing
    else. A text that is null, or empty in canonical form, has none. Rows equal in id and text
    get the same answer each.
    """
    whole = F.element_at(F.filter(digests("text"), lambda part: part["whole"]), 1)["digest"]
    openings = openings_of(row.text for row in known.select("text").where("text is not null").toLocalIterator())
    known = known.select("license", "restricted", whole.alias("digest")).where("digest is not null").distinct()
    key = F.struct(F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id", F.lit(1))).alias("key")
    parts = documents.select(key, F.explode(digests("text", openings)).alias("part")).select("key", "part.*")
    found = parts.join(broadcast_if_small(known), "digest").groupBy("key").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"), F.max("restricted").alias("restricted"), F.max("whole").alias("whole_text"))
    rows = documents.select("doc_id", key)
    return rows.select("doc_id", "key").join(found, "key", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("restricted", F.lit(False)).alias("restricted"), F.coalesce("whole_text", F.lit(False)).alias("whole_text"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return license_scan(spark.read.parquet(f"{folder}/documents.parquet"), known_texts(spark))
