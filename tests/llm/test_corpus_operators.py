"""Corpus operators against plain versions, over small invented texts with nulls, copies and odd characters."""

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from dimkeeper.llm import (byte_bpe, decontamination, html_text, license_digests, line_dedup, quality_model, quality_rules,
                           repeated_passages, simhash, url_trust)
from dimkeeper.llm.text_arrays import Texts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, text_hash string"


def invented():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    lines = [" ".join(rng.choices(words, k=rng.randint(5, 30))) for _ in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(80)]
    texts += [None, "", " \n\t", "one", "x" * 5000, "no no no no no no no no no no", "#$ 1 ! <b>\x1c\xa0 A b 🙂\x00", texts[3], texts[3], texts[4] + "."]
    return [(i, text, "clash", None) for i, text in enumerate(texts)] + [(None, texts[5], None, None), (7, texts[7], "clash", None)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def got(df):
    return Counter(map(tuple, df.collect()))


def test_ledger_counts_and_policies(documents, rows):
    def counts(text):
        text = text or ""
        words, seen, dup, hit = WORDS.findall(text), set(), 0, set()
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        for i in range(len(words) - 4):
            if windows[tuple(words[i:i + 5])] > 1:
                hit.update(range(i, i + 5))
        for line in filter(WORDS.search, text.split("\n")):
            dup += line in seen
            seen.add(line)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(hit)

    ledger = quality_rules.rule_ledger(documents).cache()
    assert got(ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == Counter((r[0], *counts(r[1])) for r in rows)
    base = {r.rule: (r.n_rejected, r.n_only_this) for r in quality_rules.ablation(ledger, quality_rules.BASE).collect()}
    failed = [(n < 10, 100 * rep > 20 * n) for n, *_, rep in (counts(r[1]) for r in rows)]
    assert base == {"few_words": (sum(a for a, _ in failed), sum(a and not b for a, b in failed)),
                    "repeated_words": (sum(b for _, b in failed), sum(b and not a for a, b in failed))}


def test_fingerprints_and_groups(documents, rows):
    def fingerprint(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    first = {g: min((r[0] for r, own in zip(rows, group) if own == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group))
    assert got(simhash.near_duplicate_groups(documents)) == want
    kept = simhash.first_of_each_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group))


def test_links_in_a_dense_group():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    flips = [np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 7), dtype=np.uint64)) for _ in range(900)]
    prints = np.unique(np.array(flips) ^ np.uint64(0x0123456789ABCDEF))
    batches = simhash._variants([pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64))], ["print"])])
    a, b = simhash.links_of(*(np.concatenate(x).view(np.uint64) for x in zip(*((v.column(0).to_numpy(), v.column(1).to_numpy()) for v in batches))))
    want = simhash._roots(len(prints), *np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, 1)))
    root = np.arange(len(prints))
    root[np.searchsorted(prints, a)] = np.searchsorted(prints, b)
    assert np.array_equal(root, want)


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
            "<div class='ad'>Buy, now, this</div><div><h1>A &amp; B</h1><p>First,\n  part <b>bold<br>x<p>Second &eacute;<ul><li>item</ul></div>"
            "<div id=comments><p>Me, too, yes, well</p></div><form>Name</form><footer>&copy;</footer>")
    df = spark.createDataFrame([(1, "u", page, 5), (2, None, None, None), (3, "u", "", 1), (4, "u", "<nav>Menu</nav>", 1)],
                               "page_id long, url string, html string, n_chars int")
    out = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_pages(df).collect()}
    text = "A & B\nFirst, part bold x\nSecond é\nitem"
    assert out == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_pages_built_of_divs_keep_titles_and_short_paragraphs():
    long = "A sentence of the story, with some commas, and more words to read. " * 8
    page = (f"<body><h1>Top</h1><div><div>Title</div><div><a href=/>One</a> <a href=/>Two</a></div><div><p>{long}</p><p>{long}</p></div>"
            f"<p><a href=/>More stories</a></p><div>{long[:66]}</div><p>The end.</p></div></body>")
    assert html_text.main_text(page).split("\n") == ["Top", "Title", long.strip(), long.strip(), long[:66].strip(), "The end."]


def test_distrust_does_not_shrink_with_the_number_of_linkers(spark):
    bad, fine = '<a href="http://bad.net/">x</a>', '<a href="http://fine.net/">x</a>'
    pages = [(0, "http://bad.net/", fine), (1, "http://fine.net/", "")] + [(i, f"http://farm{i}.net/", bad) for i in range(2, 32)]
    pages += [(40, "http://news.net/", bad + fine * 19), (41, "http://ring.net/", '<a href="http://farm2.net/">x</a>')]
    df = url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), (("block", "bad.net/"),))
    assert {r.page_id for r in df.where("verdict = 'block'").collect()} == {0, *range(2, 32), 41}


def test_url_rules_and_distrust_over_links(spark):
    link = '<a href="https://bad.net/x">x</a>'
    pages = [(1, "http://WWW.Bad.net/ads/1?q", ""), (2, "http://bad.net/ads/", ""), (3, "http://farm.net/a", link * 3), (4, "http://good.org/a#b", ""),
             (5, "http://clean.net", ""), (6, None, None), (7, "no url", link), (None, "http://good.org/ads/9", "")]
    rules = (("block", "bad.net/ads/"), ("allow", "org/"), ("block", "good.org/ads/"))
    df = url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in df.collect()} == {
        1: ("www.bad.net", "/ads/1", "bad.net/ads/", "block"), 2: ("bad.net", "/ads/", "bad.net/ads/", "block"), 3: ("farm.net", "/a", None, "block"),
        4: ("good.org", "/a", "org/", "allow"), 5: ("clean.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        None: ("good.org", "/ads/9", "good.org/ads/", "block")}


def test_scores_over_links_equal_page_rank_by_matrices(spark):
    rng, n = np.random.default_rng(4), 12
    weights = rng.integers(0, 4, (n, n)) * (rng.random((n, n)) < 0.25)
    np.fill_diagonal(weights, 0)
    links = [(f"h{i}", f"h{j}", float(weights[i, j])) for i, j in zip(*np.nonzero(weights))]
    seeds = {2: 1.0, 7: 0.6}
    step = weights / np.maximum(weights.sum(1, keepdims=True), 1)
    visits = np.linalg.inv(np.eye(n) - url_trust.DAMPING * step)
    want = sum(visits[:, i] * score for i, score in seeds.items())
    scores = url_trust.spread(spark.createDataFrame(links, "source string, target string, weight double"),
                              spark.createDataFrame([(f"h{i}", score) for i, score in seeds.items()], "host string, score double"))
    out = {r.host: r.score for r in scores.collect()}
    assert all(abs(out.get(f"h{i}", 0.0) - want[i]) < 0.01 for i in range(n))


def test_licences_in_any_spelling(spark):
    texts = ["Some text\n  LICENCED under the Apache licence, version 2.0!\nmore", "Copyright (c) 2020 Me\n" + license_digests.MIT_TEXT.upper(),
             "We like the MIT License.", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: (r.licenses, r.whole_text) for r in license_digests.license_scan(df, license_digests.known_texts(spark)).collect()}
    assert out == {0: (["Apache-2.0"], False), 1: (["MIT"], True), 2: ([], False), 3: ([], False), 4: ([], False)}


def test_full_licence_texts_alone_and_inside_documents(spark):
    full = license_digests.full_texts()
    bsd = dict(full[::-1])["BSD-3-Clause"].replace("the copyright holder nor", "Some Company, Inc. nor")
    texts = [text for _, text in full] + [f"A tool.\n\n{text}\n\nThe end." for _, text in full] + [bsd, license_digests.MIT_TEXT.replace("\n\n", " ")[:-9]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: (r.licenses, r.whole_text) for r in license_digests.license_scan(df, license_digests.known_texts(spark)).collect()}
    want = [([name], whole) for whole in (True, False) for name, _ in full] + [(["BSD-3-Clause"], True), ([], False)]
    assert out == dict(enumerate(want))


def test_repeated_passages(documents, rows):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = Counter()
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        want[row[0], len(text), bytes(np.frombuffer(text, np.uint8)[~gone[:-1]]), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum())] += 1
    assert Counter((r[0], r[1], bytes(r[2]), r[3], r[4]) for r in repeated_passages.remove_repeats(documents).collect()) == want


@pytest.mark.parametrize("paired", [40, 3])
def test_lines_one_edit_apart(spark, paired):
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdefgh é") for _ in range(rng.randint(34, 50))).strip() for _ in range(6)]

    def edited(line):
        i, c = rng.randrange(len(line)), rng.choice("xé")
        return rng.choice([line, line[:i] + c + line[i + 1:], line[:i] + line[i + 1:], line[:i] + c + line[i:]]).strip()

    def near(a, b):
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]

    lines = list(dict.fromkeys(line for _ in range(90) if len(line := edited(rng.choice(base))) >= line_dedup.MIN_CHARS))
    df = spark.createDataFrame([(i, 0, 0, line) for i, line in enumerate(lines)], "doc_id long, text_hash int, line_no int, line string")
    want = {b for a, b in combinations(lines, 2) if near(a, b)}
    assert {r.line for r in line_dedup.later_variants(df, paired).collect()} == want


@pytest.mark.parametrize("paired", [40, 2])
def test_lines_with_a_few_other_words(spark, paired):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("a", "eé", "io")]
    base = [rng.choices(words, k=n) for n in (14, 15, 16, 17, 31, 32, 33, 48, 65)]

    def changed(line):
        line = list(line)
        for i in rng.sample(range(len(line)), rng.randint(0, len(line) // line_dedup.WORDS_PER_EDIT + 1)):
            line[i] = rng.choice(words)
        if rng.random() < 0.4:
            line.pop(rng.randrange(len(line)))
        return " ".join(line)

    def replaced(a, b):
        return sum(x != y for x, y in zip(a, b))

    def near(a, b):
        short, long = sorted((a.split(), b.split()), key=len)
        allowed = len(long) // line_dedup.WORDS_PER_EDIT
        if len(long) == len(short):
            return replaced(long, short) <= allowed
        return len(long) == len(short) + 1 and any(replaced(long[:i] + long[i + 1:], short) < allowed for i in range(len(long)))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    lines = list(dict.fromkeys(changed(rng.choice(base)) for _ in range(250))) + [" ".join(base[4]) + " 1", " ".join(base[4]) + " 2"]
    df = spark.createDataFrame([(i, 0, 0, line) for i, line in enumerate(lines)], "doc_id long, text_hash int, line_no int, line string")
    gone = {r.form for r in line_dedup.later_rewordings(df, paired).collect()}
    out = {r.line for r in df.select("line", F.xxhash64("line").alias("form")).collect() if r.form in gone}
    pairs = [(a, b) for a, b in combinations(lines, 2) if re.findall("[0-9]+", a) == re.findall("[0-9]+", b)]
    assert {b for a, b in pairs if near(a, b)} <= out
    assert out <= {b for a, b in pairs if distance(a.split(), b.split()) <= max(len(a.split()), len(b.split())) // line_dedup.WORDS_PER_EDIT}


def test_dropped_lines_keep_rows_and_columns(documents, rows):
    out = line_dedup.drop_repeated_lines(documents)
    assert out.columns == [*documents.columns, "n_lines_dropped"]
    left = out.collect()
    assert len(left) == len(rows)
    long_lines = [line.strip(" ") for r in left for line in (r.text or "").split("\n") if len(line.strip(" ")) >= line_dedup.MIN_CHARS]
    twice = Counter(long_lines)
    assert {line for line, n in twice.items() if n > 1} <= {line for r in rows if r[0] == 7 for line in (r[1] or "").split("\n")}


def test_lines_with_other_words_go_on_request(spark):
    line = " ".join(f"word{'abcdefghijklmnopqrst'[i]}" for i in range(20))
    docs = spark.createDataFrame([(1, line), (2, f"New\n{line.replace('wordk', 'other')}"), (3, None)], "doc_id long, text string")
    left = lambda **options: {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, **options).collect()}
    assert left() == {1: line, 2: "New", 3: None}
    assert left(other_words=True) == {1: line, 2: "New", 3: None}
    assert left(other_words=False) == {r.doc_id: r.text for r in docs.collect()}


def test_many_variants_of_one_line_do_not_multiply(spark):
    # Made-up words: 150 lines, each with four words of the first one changed.
    rng = random.Random(5)
    base = [f"{a}{b}{c}" for a in "bcdfghk" for b in "aeiou" for c in "lm"]
    lines = []
    for _ in range(150):
        line = list(base)
        for i in rng.sample(range(len(line)), 4):
            line[i] = rng.choice(base)
        lines.append(" ".join(line))
    df = spark.createDataFrame([(i, 0, 0, line) for i, line in enumerate([" ".join(base), *lines])], "doc_id long, text_hash int, line_no int, line string")
    assert line_dedup.later_rewordings(df, 50).count() == len(set(lines) - {" ".join(base)})


def test_words_of_long_lines_are_not_copied_for_each_shared_segment(spark):
    # Made-up words: 12 lines of 1,600 words share many segments, but any two of them differ in more words than allowed.
    rng = random.Random(8)
    base = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(1600)]
    lines = []
    for n in range(12):
        changed = set(rng.sample(range(len(base)), 60))
        lines.append(" ".join(f"x{chr(97 + n)}" if i in changed else word for i, word in enumerate(base)))
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def size():
        return sum(file.stat().st_size for file in folder.rglob("part-*"))

    before = size()
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate(lines))
    assert size() - before < 10 * sum(map(len, lines))


def test_short_lines_of_several_words_go_as_exact_copies(spark):
    texts = ["All rights reserved.\nYes.\n}\n\nOne", "All rights reserved. \nYes.\n}\n\nAll rights reserved!", "Two\nAll rights reserved."]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines_dropped) for r in out} == {0: (texts[0], 0), 1: ("Yes.\n}\n\nAll rights reserved!", 1), 2: ("Two", 1)}


def test_every_window_with_few_substitutions_meets_a_seed():
    for n in (13, 15, 20):
        for gone in combinations(range(n), n // 5):
            assert any(all(s == "0" or at + i not in gone for i, s in enumerate(seed))
                       for seed in decontamination.SEEDS for at in range(n - len(seed) + 1)), gone


def test_short_items_meet_a_seed_whatever_words_change():
    for n in range(1, decontamination.MIN_WORDS):
        for gone in combinations(range(n), n // 5):
            assert any(all(s == "0" or i not in gone for i, s in enumerate(seed)) for seed in decontamination.whole_item_seeds(n)), (n, gone)


def leaks(texts, items):
    def packed(side):
        ends = np.cumsum([len(text) for text in side])
        return Texts(np.frombuffer("".join(side).encode(), np.uint8), np.array([0, *ends[:-1]]), ends)

    return list(decontamination.leaks_of(packed(texts), decontamination.Benchmark(*decontamination._words(packed(items)))))


def test_best_match_of_every_item_equals_all_alignments():
    rng = random.Random(8)
    for letters in ("ab", "abcdefghijklmnopqrstuvwxyz"):
        items = [rng.choices(letters, k=n) for n in range(1, 31)]
        texts = [rng.choices(letters, k=rng.randint(0, 30)) for _ in range(20)]
        for item in items:
            copy = list(item)
            for i in rng.sample(range(len(item)), min(len(item), rng.randint(0, len(item) // 5 + 1))):
                copy[i] = "other"
            texts.append(rng.choices(letters, k=rng.randint(0, 5)) + copy + rng.choices(letters, k=rng.randint(0, 5)))
        want = set()
        for t, text in enumerate(texts):
            for n, item in enumerate(items):
                found = []
                for offset in range(-len(item) + 1, len(text)):
                    equal = [0 <= offset + i < len(text) and text[offset + i] == word for i, word in enumerate(item)]
                    spans = [(i, j) for i in range(len(item)) for j in range(i + decontamination.MIN_WORDS, len(item) + 1) if equal[i] and equal[j - 1]]
                    if 0 <= offset <= len(text) - len(item):
                        spans.append((0, len(item)))
                    found += [(j - i, sum(equal[i:j]), -(offset + i)) for i, j in spans if 5 * sum(equal[i:j]) >= 4 * (j - i)]
                if found:
                    size, same, at = max(found)
                    want.add((t, n, -at, size, same))
        assert set(leaks([" ".join(t) for t in texts], [" ".join(i) for i in items])) == want


def test_texts_of_one_repeated_word_take_linear_work():
    many = "no " * 100_000
    assert leaks([many, many + "yes"], [many, "no " * 500]) == [(t, i, 0, n, n) for t in (0, 1) for i, n in ((0, 100_000), (1, 500))]


def test_leaks_with_substitutions(spark):
    item = " ".join(f"word{i}" for i in range(20))
    changed = item.upper().replace("WORD4 ", "other ").replace("WORD11 ", "É ").replace(" ", " , ")
    docs = spark.createDataFrame([(1, f"a b {item} c"), (2, f"x {changed}"), (3, " ".join(item.split()[:9])), (4, None), (None, item)], "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, None), (12, "")], "item_id long, text string")
    assert got(decontamination.benchmark_leaks(docs, bench)) == Counter([(1, 10, 2, 20, 20), (2, 10, 1, 20, 18), (None, 10, 0, 20, 20)])
    assert [r.doc_id for r in decontamination.without_leaks(docs, bench).orderBy("doc_id").collect()] == [3, 4]
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_items_of_few_words_leak_only_whole(spark):
    docs = spark.createDataFrame([(1, "It is Paris, of course"), (2, "the red fox, jumps and the red dog jumps"), (3, "forty"), (4, "Forty-two")], "doc_id long, text string")
    bench = spark.createDataFrame([(10, "paris"), (11, "forty two"), (12, "The red fox jumps"), (13, "red dog jumps high")], "item_id long, text string")
    assert got(decontamination.benchmark_leaks(docs, bench)) == Counter([(1, 10, 2, 1, 1), (2, 12, 0, 4, 4), (4, 11, 0, 2, 2)])


def test_tokens_equal_the_reference_encoder(documents, rows):
    from tokenizers import Tokenizer

    path = byte_bpe.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = {r[1]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    out = byte_bpe.encode_documents(documents, path)
    assert Counter((r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in out.collect()) == Counter((r[0], tuple(ids[r[1]]), (r[1] or "").encode()) for r in rows)
    tokens = documents.withColumn("ids", byte_bpe.encode(documents["text"], path))
    for r in tokens.select("text", byte_bpe.decode_text(tokens["ids"], path).alias("back"), byte_bpe.token_offsets(tokens["text"], tokens["ids"], path).alias("at"), "ids").collect():
        assert r.back == (r.text or "") and len(r["at"]) == len(r.ids)


def test_scores_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = quality_model.document_scores(spark, folder).where("held_out")
    judged = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in judged) >= 0.95 * len(judged)


def test_pipeline_over_odd_and_empty_tables(spark, odd, tmp_path):
    out = corpus_pipeline.run(spark, odd)
    assert 0 < out.count() < 1000 and out.where("not decodes").count() == 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    for query in (quality_rules.document_quality, simhash.document_groups, repeated_passages.document_repeats, license_digests.document_licenses):
        assert query(spark, str(tmp_path)).count() == 0


def test_headlines_and_sections_stay_and_comments_go():
    """Pages made up for the test: a headline beside an article, a section with the name of a menu, and comments."""
    long = "The survey compares earlier methods, their results and their limits, in some detail. " * 4
    text = lambda html: html_text.main_text(f"<body><h1>Site</h1>{html}</body>").split("\n")
    assert text(f"<main><h1>Headline</h1><article><p>{long}</p></article></main>") == ["Headline", long.strip()]
    assert text(f"<article><p>{long}</p><section id='related-work'><h2>Related work</h2><p>{long}</p></section></article>") == [long.strip(), "Related work", long.strip()]
    links = "<a href='/x'>Another story to read</a> " * 20
    assert text(f"<article><p>{long}</p><section class='related'>{links}</section><div class='responses'><p>{long}</p></div></article>") == [long.strip()]


def test_text_left_without_repeated_passages(spark, sf0001):
    rows = repeated_passages.document_repeats(spark, sf0001).collect()
    whole = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert all(r.text == whole[r.doc_id] for r in rows if not r.n_removed)
    assert all(len(r.text.encode("utf-8", "replace")) <= r.n_bytes - r.n_removed + 6 * r.n_spans for r in rows if r.n_removed)
