"""Secret scans: known shapes against plain patterns, and formats learned from labelled credentials."""

import random
import re

from pyspark.sql import functions as F

from dimkeeper.llm import secret_formats as secrets

# All credentials here are made up for the test.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
WORDS = ["verwaltungsgericht", "internationally", "characteristics", "desarrollamiento", "www.example.org/path/page", "incomprehensible"]


def made_up_key(rnd):
    return "live_" + "".join(rnd.choice(LETTERS) for _ in range(30))


def spans(spark, texts, formats):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", secrets.secret_spans(F.col("text"), formats).alias("s")).orderBy("id").collect()
    return [[(s.kind, s.start, s.end, s.bits is None) for s in row.s] for row in rows]


def test_known_shapes_equal_plain_patterns():
    rnd = random.Random(3)
    parts = ["token", "TOKEN = ", "api-key", "apikey: \"", "secret=", "ſecret=", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f6a7b", "é", " ", ".", "\n", "password", "'"]
    plain = [re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                        r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""), re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]
    found = 0
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 9)))
        want = sorted((m.start(), kind, m.end()) for kind, least in enumerate((12, 18, 16)) for m in plain[kind].finditer(text)
                      if len(m[2] if kind == 0 else m[0]) >= least)
        assert [s[:3] for s in secrets.base_spans(text)] == want
        found += len(want)
    assert found > 1000


def test_automata_tell_formats_apart():
    rnd = random.Random(5)
    keys, words = secrets.learn([made_up_key(rnd) for _ in range(500)]), secrets.learn(WORDS * 50)
    new = [made_up_key(rnd) for _ in range(200)]
    assert (keys.score(new) - words.score(new) > secrets.LEAST_BITS).all()
    assert (keys.score(WORDS) < words.score(WORDS)).all()
    # "live_" is kept as a prefix: five states that nearly always go on with one character.
    assert (keys.bits.max(1) > -0.1).sum() >= 5


def test_a_learned_format_is_found_without_its_name(spark):
    rnd = random.Random(7)
    texts = [f"{rnd.choice(WORDS)} token = {made_up_key(rnd)} {rnd.choice(WORDS)}" for _ in range(300)]
    key = made_up_key(rnd)
    plain = ["see " + key + " there", " ".join(WORDS), None, "", "x" * 100_000, "address 169.122.221.182 ends"]
    frame = spark.createDataFrame([(t,) for t in texts + texts[:100] + plain], "text string").repartition(3)
    formats = secrets.learn_formats(frame)
    assert set(formats) == {"assign", "ordinary"}
    got = spans(spark, [texts[0], *plain], formats)
    assert got[0][0][0] == "assign" and got[0][0][3]
    assert got[1:] == [[("assign", 4, 4 + len(key), False)], [], [], [], [], []]


def test_without_credentials_or_rows(spark):
    empty = spark.createDataFrame([], "text string")
    formats = secrets.learn_formats(empty)
    assert spans(spark, ["nothing but characteristics", "hex 0123456789abcdef"], formats) == [[], [("hex", 4, 20, True)]]


def test_documents(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = secrets.document_secrets(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
        assert all(len(r.spans.split(",")) >= r.n_assign + r.n_access + r.n_hex for r in rows if r.spans)
