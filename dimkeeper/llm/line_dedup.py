"""Drop lines that occurred before in the corpus, exactly, but for one edit, or with a few other words.

A line with one edit still begins or ends with half of the original line. Halves are looked up in an
index that also knows the half of a line one character shorter, and lines that share one are
compared by their edit distance.

Longer lines may differ in more words the longer they are. A line that allows ``n`` changed words is split into
``n + 1`` segments, one of which is equal in both lines. Lines look up their own segments and those of lines one word
longer, and lines that share one are compared by their edit distance in words. Everything here is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import keep

#: Shorter lines are ordinary language rather than edited copies, and go only if they are equal.
MIN_CHARS = 32
#: Lines that share a segment are compared in pairs up to this many; more are split by further segments.
PAIRED = 40
#: The same for lines that may differ in several words. These are cheaper to compare than to split again and again.
PAIRED_WORDS = 3000
#: Lines that share a segment with up to so many others for each edit are compared by pairs of their hashes, each pair once.
#: In larger groups there are more pairs than segments, and the words go with the segments instead.
GROUP_PER_EDIT = 6
#: Slots of the tables that tell which segments or documents matter. A fuller table lets more rows move.
SLOTS = 1 << 21

#: Lines of so many words may differ from an earlier one in one word, and in one more for each further so many.
WORDS_PER_EDIT = 16
#: Characters that stand for words, from a range without gaps. Two different words share one in 1 of so many cases.
FIRST_CODE, CODES = 0x3400, 0xA000

_PLACE = ("doc_id", "text_hash", "line_no")


def _lines(texts: DataFrame) -> DataFrame:
    """Lines with their place, without blanks at the ends. Short ones of a single word, such as a closing bracket, are left out."""
    lines = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.trim("line")).where((F.length("line") >= MIN_CHARS) | F.contains("line", F.lit(" ")))


def _segments(line: Column, head: Column, tail: Column) -> Column:
    """Ways to match further characters of a line, besides its first ``head`` and last ``tail``.

    An edit lies in one half of the rest, so the other half is equal. The half of a rest one
    character shorter is there too, as the other line may have lost a character.
    """
    rest = F.length(line) - head - tail
    half = F.greatest(F.lit(1), F.floor(rest / 2)).cast("int")
    other = F.greatest(F.lit(1), F.floor((rest - 1) / 2)).cast("int")
    return _keys(line, [(head + half, tail, rest > 0), (head, tail + half, rest > 0),
                        (head + other, tail, (rest > 0) & (other != half)), (head, tail + other, (rest > 0) & (other != half))])


def _halves(line: Column) -> Column:
    """As above for a whole line, with halves in steps of eight characters, which lines of like length share."""
    half, other = (F.floor((F.length(line) - i) / 16).cast("int") * 8 for i in (0, 1))
    none = F.lit(0)
    return _keys(line, [(half, none, F.lit(True)), (none, half, F.lit(True)), (other, none, other != half), (none, other, other != half)])


def _keys(line: Column, ways: list[tuple[Column, Column, Column]]) -> Column:
    def key(head: Column, tail: Column, used: Column) -> Column:
        ends = F.xxhash64(head, tail, F.substring(line, F.lit(1), head), F.substring(line, F.length(line) - tail + 1, tail))
        return F.when(used, F.struct(ends.alias("key"), head.alias("head"), tail.alias("tail")))

    return F.array(*[key(*way) for way in ways])


def _with_segments(lines: DataFrame, segments: Column) -> DataFrame:
    kept = [c for c in lines.columns if c not in ("key", "head", "tail")]
    return lines.select(*kept, segments).where("segment is not null").select(*kept, "segment.*")


def _only(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``column`` may occur in ``wanted``: a broadcast of at most SLOTS slot numbers."""
    slots = wanted.select(F.pmod(column, F.lit(SLOTS)).alias("_slot")).distinct()
    return rows.withColumn("_slot", F.pmod(column, F.lit(SLOTS))).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")


def later_variants(lines: DataFrame, paired: int = PAIRED) -> DataFrame:
    """``line`` for every distinct line that is one edit away from an earlier one.

    ``lines`` has a place and ``line``. Lines that share a segment with many others get longer and longer
    segments, until few share one or all but one character is equal, so work stays in
    proportion to the lines.
    """
    segments = _with_segments(lines.select("line"), F.explode(_halves(F.col("line"))).alias("segment"))
    shared = segments.groupBy("key").agg(F.min(F.xxhash64("line")).alias("a"), F.max(F.xxhash64("line")).alias("b")).where("a <> b")
    rows = _only(_with_segments(lines, F.explode(_halves(F.col("line"))).alias("segment")), "key", keep(shared.select("key")))
    found = []
    while True:
        rows = keep(rows.groupBy("key", "head", "tail", "line").agg(F.min(F.struct(*_PLACE)).alias("place")))
        sizes = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        few = rows.join(sizes.where(F.col("n") <= paired).select("key"), "key", "left_semi")
        later = few.select("key", F.col("line").alias("later"), F.col("place").alias("later_place"))
        near = F.levenshtein("line", "later", 1).between(0, 1)
        found.append(few.join(later, "key").where((F.col("place") < F.col("later_place")) & near).select(F.col("later").alias("line")))
        many = rows.join(sizes.where(F.col("n") > paired).select("key"), "key", "left_semi")
        many = keep(many)
        if many.isEmpty():
            break
        close = many.where(F.length("line") - F.col("head") - F.col("tail") <= 1)
        first = close.groupBy("key").agg(F.min("place").alias("first"))
        found.append(close.join(first, "key").where(F.col("place") > F.col("first")).select("line"))
        rows = _with_segments(many.select("line", "head", "tail", "place.*"), F.explode(_segments(F.col("line"), F.col("head"), F.col("tail"))).alias("segment"))
    return reduce(DataFrame.unionByName, found).distinct()


def _coded(line: Column) -> Column:
    """A character for each word of a line, so that string functions count in words."""
    codes = F.transform(F.split(line, " "), lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(CODES)) + FIRST_CODE))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _edits(size: Column) -> Column:
    return F.floor(size / WORDS_PER_EDIT).cast("int")


def _with_parts(rows: DataFrame, size: Column, edits: Column, longer: Column, more: Column) -> DataFrame:
    """``rows`` once for each segment of ``rest``, one more than the edits, with the key that lines share if one is equal.

    A line is compared with those of its own ``size``, if ``edits`` are allowed there, and with ``longer`` ones by a word, if
    ``more`` edits are. For these it has each segment in its place or one word before. ``rest`` has a character for each
    word, or is an array of the words.
    """
    kept = [c for c in rows.columns if c not in ("key", "size", "edits", "full")]

    def numbered(size: Column, edits: Column, first: int, last: Column, shift: int, full: bool) -> Column:
        values = {"size": size, "edits": edits, "_first": F.lit(first), "_last": last, "_shift": F.lit(shift), "full": F.lit(full)}
        return F.when(edits > 0, F.struct(*[c.alias(name) for name, c in values.items()]))

    # Those among lines of the same size, those in their places among longer lines, and those a word before.
    ways = F.array(numbered(size, edits, 0, edits, 0, True), numbered(longer, more, 0, more - 1, 0, False), numbered(longer, more, 1, more, 1, False))
    out = rows.select(*kept, "key", F.explode(ways).alias("_way")).where("_way is not null").select(*kept, "key", "_way.*")
    out = out.select(*kept, "key", "size", "edits", "full", "_shift", F.explode(F.sequence("_first", "_last")).alias("_i"))
    start, end = (F.expr(f"int(bigint({i}) * size div (edits + 1))") for i in ("_i", "_i + 1"))
    out = out.withColumns({"start": start - F.col("_shift"), "words": end - start})
    cut = F.slice if isinstance(rows.schema["rest"].dataType, T.ArrayType) else F.substring
    return out.withColumn("key", F.xxhash64("key", "size", "_i", cut("rest", F.col("start") + 1, F.col("words")))).drop("_i", "_shift")


def _without_part(rows: DataFrame) -> DataFrame:
    """``rows`` whose ``rest`` and ``size`` lose the segment at ``start``."""
    rest = F.concat(F.substring("rest", F.lit(1), F.col("start")), F.substring("rest", F.col("start") + F.col("words") + 1, F.length("rest")))
    return rows.withColumns({"size": F.col("size") - F.col("words"), "rest": rest}).drop("start", "words")


def _sharing(lines: DataFrame) -> DataFrame:
    """Distinct lines once for each segment that another line shares and with the same numbers, without their words."""
    numbers = F.xxhash64(F.regexp_replace("line", "[^0-9]+", " "))
    words = lines.select("form", "form2", "place", F.split("line", " ").alias("rest"), numbers.alias("key"))
    n = F.size("rest")
    segments = _with_parts(words, n, _edits(n), n + 1, _edits(n + 1)).drop("rest")
    shared = keep(segments.groupBy("key").agg(F.min("form").alias("a"), F.max("form").alias("b")).where("a <> b").select("key"))
    rows = _only(segments, "key", shared).join(shared, "key", "left_semi")
    return rows.groupBy("key", "form", "form2", "start", "words", "size", "edits", "full").agg(F.min("place").alias("place"))


def _near(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """``form`` and ``form2`` of the lines that are within ``edits`` of the ``other`` one. Each pair is compared once."""
    earlier = codes.select(F.col("form").alias("other"), F.col("code").alias("earlier"))
    pairs = pairs.select("form", "form2", "other", "edits").distinct().join(codes, "form").join(earlier, "other")
    return pairs.where("levenshtein(code, earlier, edits) >= 0").select("form", "form2").distinct()


def _unsettled(rows: DataFrame, settled: DataFrame) -> DataFrame:
    """``rows`` whose key has an ``open`` line that is not among the ``settled`` ones, up to the last such line."""
    rows = rows.join(settled.withColumn("_settled", F.lit(True)), ["form", "form2"], "left")
    rows = rows.withColumn("open", F.col("open") & F.col("_settled").isNull()).drop("_settled")
    last = rows.where("open").groupBy("key").agg(F.max("place").alias("_last"))
    return rows.join(last, "key").where("place <= _last").drop("_last")


def later_rewordings(lines: DataFrame, paired: int = PAIRED_WORDS) -> DataFrame:
    """``form`` and ``form2``, hashes of every distinct line that repeats an earlier one with a few other words.

    Of each WORDS_PER_EDIT words one may be another, and one line may have a word more. Lines with different numbers
    are different. All lines that share a segment are compared with the first of each length. Those left are compared with all others if
    they are few; else another segment must be equal too. A line is settled once any earlier one is found, and from then on serves
    only as the earlier line of others, so that thousands of variants of one line do not multiply.
    """
    lines = lines.select(F.xxhash64("line").alias("form"), F.hash("line").alias("form2"), F.struct(*_PLACE).alias("place"), "line")
    rows = keep(_sharing(lines))
    codes = keep(_only(lines, "form", rows.select("form")).dropDuplicates(["form"]).select("form", _coded(F.col("line")).alias("code")))
    # Most lines are near the first one that shares a segment. Words stay out of the rows until few are left.
    line = F.struct("place", "form")
    firsts = rows.groupBy("key").agg(F.min(F.when(F.col("full"), line)).alias("first"), F.min(F.when(~F.col("full"), line)).alias("short"),
                                     F.count("*").alias("n")).where("first is not null and n > 1")
    tried = F.array(*[F.when(which & (F.col("place") > F.col(c).place), F.col(c).form) for c, which in (("first", F.lit(True)), ("short", F.col("full")))])
    tries = rows.join(firsts, "key").select("key", "form", "form2", "place", "full", "edits", "n", F.array_compact(tried).alias("tried"))
    tries = keep(tries.where(F.size("tried") > 0))
    settled = keep(_near(tries.select("form", "form2", "edits", F.explode("tried").alias("other")), codes))
    left = keep(tries.where("n > 2").join(settled, ["form", "form2"], "left_anti"))
    large = F.col("n") > GROUP_PER_EDIT * F.col("edits")
    others = rows.select("key", F.col("form").alias("other"), F.col("place").alias("other_place"), F.col("full").alias("other_full"))
    pairs = left.where(~large).join(others, "key").where("other_place < place and (full or other_full) and not array_contains(tried, other)")
    settled = keep(settled.unionByName(_near(pairs, codes)))
    left = left.where(large).select("key").distinct()
    rows = _unsettled(rows.join(left, "key", "left_semi").withColumn("open", F.lit(True)), settled).join(codes, "form")
    rows = _without_part(rows.withColumn("rest", F.col("code"))).drop("full")
    while True:
        rows = keep(rows)
        rows = rows.withColumn("full", F.length("rest") == F.col("size"))
        line = F.struct("place", "code")
        firsts = rows.groupBy("key").agg(F.min(F.when(F.col("full"), line)).alias("first"), F.min(F.when(~F.col("full"), line)).alias("short"),
                                         F.count("*").alias("n")).where("n > 1 and first is not null").drop("n")
        after_first, after_short = F.col("place") > F.col("first.place"), F.col("full") & F.coalesce(F.col("place") > F.col("short.place"), F.lit(False))
        near = (after_first & F.expr("levenshtein(code, first.code, edits) >= 0")) | (after_short & F.expr("levenshtein(code, short.code, edits) >= 0"))
        seen = rows.join(firsts, "key").withColumn("near", F.col("open") & near)
        seen = keep(seen.withColumn("open", F.col("open") & (after_first | after_short) & ~F.col("near")).drop("first", "short"))
        settled = keep(settled.unionByName(seen.where("near").select("form", "form2")).distinct())
        seen = keep(_unsettled(seen.drop("near"), settled))
        left = seen.where("open").groupBy("key").agg(F.count("*").alias("n"))
        few = seen.where("open").join(left.where(F.col("n") <= paired).select("key"), "key", "left_semi")
        few = few.select("key", "form", "form2", "edits", F.col("full").alias("later_full"), F.col("code").alias("later"), F.col("place").alias("later_place"))
        pairs = seen.select("key", "code", "place", "full").join(few, "key").where("(full or later_full) and place < later_place")
        settled = keep(settled.unionByName(pairs.where("levenshtein(code, later, edits) >= 0").select("form", "form2")).distinct())
        many = keep(_unsettled(seen.drop("full").join(left.where(F.col("n") > paired).select("key"), "key", "left_semi"), settled))
        if many.isEmpty():
            return settled
        size, full = F.col("size"), F.length("rest") == F.col("size")
        own, more = (F.when(which, F.col("edits")).otherwise(0) for which in (full, ~full))
        rows = _without_part(_with_parts(many, size, own, size, more)).drop("full")


def _segment_keys(lines: DataFrame) -> DataFrame:
    """``form`` and ``key`` for every segment of words that ``later_rewordings`` looks up, straight from the words."""
    words = lines.select("form", F.split("line", " ").alias("rest"), F.lit(0).alias("key"))
    n = F.size("rest")
    return _with_parts(words, n, _edits(n), n + 1, _edits(n + 1)).select("form", "key")


def _candidates(marked: DataFrame, lines: DataFrame, other_words: bool) -> DataFrame:
    """``form`` of all lines that share a half, or a segment of words, with another line. Only these are compared."""
    keys = marked.select("form", F.explode("halves").alias("key")).where("key is not null")
    if other_words:
        keys = keys.unionByName(_segment_keys(lines))
    # Among the lines of a key in order, each stands next to another one somewhere, if there is any.
    keys = keys.select("form", F.lag("form").over(Window.partitionBy("key").orderBy("form")).alias("last")).where("last <> form")
    return keep(keys.select(F.explode(F.array("form", "last")).alias("form")).distinct())


def drop_repeated_lines(documents: DataFrame, other_words: bool = True) -> DataFrame:
    """``documents`` without repeated lines, with ``n_lines_dropped`` for each.

    Of equal lines the one in the document with the smallest id stays, and the first one in it. A
    line one edit away from an earlier one, or with a few other words (see ``later_rewordings``), goes wherever it
    occurs, whether or not the earlier one stays. Without ``other_words`` the latter stay. Lines count without blanks
    at their ends. Those under MIN_CHARS go only as exact copies, and stay if they are a single word. Null texts stay
    null, and a text may end up empty. Repeated rows are one document.
    """
    row = F.struct(*[c for c in documents.columns if c != "n_lines_dropped"]).alias("row")
    texts = documents.select(row, "doc_id", "text", F.hash("text").alias("text_hash"))
    lines = _lines(texts)
    halves = F.when(F.length("line") >= MIN_CHARS, _halves(F.col("line")).getField("key")).alias("halves")
    places = keep(lines.select(F.xxhash64("line").alias("form"), F.hash("line").alias("form2"), F.struct(*_PLACE).alias("place"), halves))
    long_lines = lines.where(F.length("line") >= MIN_CHARS).withColumn("form", F.xxhash64("line"))
    candidates = _candidates(places, long_lines, other_words)
    near = _only(long_lines, "form", candidates).join(candidates, "form", "left_semi")
    near = keep(near.groupBy("form", "line").agg(F.min(F.struct(*_PLACE)).alias("place")).select("place.*", "line"))
    variants = later_variants(near).select(F.xxhash64("line").alias("form"), F.hash("line").alias("form2"))
    if other_words:
        variants = variants.unionByName(later_rewordings(near))
    variants = variants.withColumn("first", F.lit(None).cast(places.schema["place"].dataType))
    copies = places.groupBy("form", "form2").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    gone = copies.unionByName(variants).groupBy("form", "form2").agg(
        F.min("first").alias("first"), F.max(F.col("first").isNull()).alias("always"))
    dropped = places.join(gone, ["form", "form2"]).where(F.col("always") | (F.col("place") != F.col("first")))
    dropped = keep(dropped.groupBy("place.doc_id", "place.text_hash").agg(F.collect_set("place.line_no").alias("_dropped")))
    slotted = texts.withColumn("_slot", F.pmod("text_hash", F.lit(SLOTS)))
    slots = F.broadcast(dropped.select(F.pmod("text_hash", F.lit(SLOTS)).alias("_slot")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    touched = slotted.join(slots, "_slot", "left_semi").join(dropped.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}), same, "left")
    numbered = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_dropped", i))
    left = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(numbered, "\n"))
    touched = touched.select(F.col("row").withField("text", left).alias("row"), F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_lines_dropped"))
    others = slotted.join(slots, "_slot", "left_anti").select("row", F.lit(0).alias("n_lines_dropped"))
    return touched.unionByName(others).select("row.*", "n_lines_dropped")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that earlier documents hold."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
