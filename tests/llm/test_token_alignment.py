"""Alignment of two tokenizers against a plain version that compares all tokens of each text."""

import os
from collections import Counter

from pyspark.sql import functions as F

from dimkeeper.llm import token_alignment as alignment
from dimkeeper.llm.byte_bpe import byte_characters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
TEXTS = ["", None, " ", "  two  blanks", "plain words, plain words.", "Größe ﬁne é é 数据 🙂\tend\r\n", "a▁b", "▁", "<s> and <|endoftext|> <0x0A>",
         "\x00 null", "plain words, plain words.", "internationalisation", "ab" * 30_000, "don't they've", "　wide"]


def plain(texts):
    """Token ranges of both sides from the vocabulary file of another library, and every overlap of two ranges."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0].replace(".tiktoken", ".json")), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    of = byte_characters()
    ranges = []
    for text in texts:
        sides = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            sides.append([(i, bytes(of[c] for c in a.id_to_token(i))) for i in ids])
            sides.append([(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                          for i in b.encode(text)])
        if not sides or any(b"".join(x for _, x in side) != f" {text}".encode() for side in sides):
            sides = [[], []]
        for k, side in enumerate(sides):
            end, own = 0, []
            for i, token in side:
                own.append((i, end, end + len(token)))
                end += len(token)
            sides[k] = own
        ranges.append(sides)
    links = [[(i, j) for i, s, e in own for j, t, f in (other if len(own) < 5000 else []) if s < f and t < e] for own, other in ranges]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    out = []
    for (own, other), pairs in zip(ranges, links):
        groups, at_own, at_other = [], [], []
        ends = {e for *_, e in own} & {e for *_, e in other}
        for end in sorted(ends):
            start = max((e for e in ends if e < end), default=0)
            at_own = [str(i) for i, s, e in own if start <= s and e <= end]
            at_other = [str(i) for i, s, e in other if start <= s and e <= end]
            groups.append(",".join(at_own) + "|" + ",".join(at_other))
        out.append((len(own), len(other), len(groups), len(pairs), sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs), ";".join(groups)))
    return out


def aligned(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("groups", F.lit("a clashing name"))
    return [tuple(row)[1:] for row in alignment.align_documents(frame.repartition(3), *FILES).orderBy("doc_id").collect()]


def test_equals_plain_version(spark, sf0001, monkeypatch):
    texts = [t for t in TEXTS if len(t or "") < 1000]
    texts += [row.text[:1500] for row in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(40).collect() if row.text]
    want = plain(texts)
    assert aligned(spark, texts) == want
    monkeypatch.setattr(alignment, "SHARED_PAIRS", 50)  # most pairs are then joined by shuffle
    assert aligned(spark, texts) == want


def test_long_and_repeated_texts(spark):
    rows = aligned(spark, TEXTS)
    assert rows[4] == rows[10] and rows[4][4] > 0
    assert rows[0] == rows[1] == rows[6] == (0, 0, 0, 0, 0, 0, "")
    assert all(n_links == n_a + n_b - n_groups for n_a, n_b, n_groups, n_links, *_ in rows) and rows[12][0] > 1000
    assert aligned(spark, []) == []
