"""Decoding and JSON parsing on small rows built here, odd ones included."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

import model
from dimkeeper.functions.json import json_kinds, parse_object, parse_text_map, quote_numbers
from dimkeeper.functions.text import decode_utf8, invalid_utf8_count
from dimkeeper.functions.typed import strict_decimal, strict_timestamp, utc_date, utc_timestamp
from dimkeeper.operators.envelopes import ENVELOPE_SCHEMA, admission, parse_envelopes
from dimkeeper.sources.rules import jdbc_options

BYTES = [b"ok", b"a\xffb", b"\xe6\x97", b"\xe6\x97x", b"\xf0\x9f\x98", b"\xc0\xaf", b"\xed\xa0\x80",
         b"\xf4\x90\x80\x80", b"\x80\x80", b"\xef\xbf\xbd", b"\xe0\x80\xaf", b"\xef\xbf\xbd\xff"]


def test_decode_matches_unicode_replacement_and_counts_invalid_parts(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BYTES)], "i int, b binary")
    rows = df.select("i", decode_utf8(F.col("b")).alias("t"), invalid_utf8_count(F.col("b")).alias("n")).collect()
    for r in rows:
        raw = BYTES[r.i]
        assert r.t == raw.decode("utf-8", "replace")
        # Valid U+FFFD in the input is not an error; every other U+FFFD is one invalid part.
        assert r.n == raw.decode("utf-8", "replace").count("�") - raw.count(b"\xef\xbf\xbd")


TEXTS = [
    '{"a":1}', '{"a":1} trailing', "{a:1}", "[1]", "null", "", "nope", '{"a":1}]', '{"a":1},{"b":2}',
    "{'a':1}", '{"a":NaN}', ' {"a":1} ', '{"a":1.50,"b":true,"c":null,"d":{"e":[1,2.0]},"f":"x\\"y"}',
    '{"a":12345678901234567890.10,"b":1.5E2,"c":-0.000,"d":""}', '{"a":1,"a":2}', '{"a":"1","a":null}',
]


def test_object_parse_is_strict_and_keeps_literals(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    schema = T.StructType([T.StructField("a", T.StringType())])
    out = df.select("i", parse_object(quote_numbers(F.col("t")), schema).isNotNull().alias("ok"),
                    parse_text_map(F.col("t")).alias("m")).collect()
    for r in out:
        want = model.parse_object(TEXTS[r.i])
        assert r.ok == (want is not None), TEXTS[r.i]
        if want is not None:
            assert dict(r.m) == {k: model.as_text(v) for k, v in want.items()}, TEXTS[r.i]


def test_payload_given_as_string_and_bad_payloads(spark):
    # Change records made up for the test.
    records = [
        {"database": "shop", "table": "t", "type": "insert", "data": json.dumps({"id": 1, "p": "2.50"})},
        {"database": "shop", "table": "t", "type": "insert", "data": [1]},
        {"database": "shop", "table": "t", "type": "insert", "data": 123},
        {"database": "shop", "table": "t", "type": "insert", "data": "x"},
        {"database": "shop", "table": "t", "type": "insert", "data": {}},
        {"database": "shop", "table": "t", "type": "insert", "data": {"id": None}},
        {"database": "shop", "table": "t", "type": "INSERT", "data": {"id": 1}},
        {"database": "shop_ops", "table": "t", "type": "insert", "data": {"id": 1}},
        {"database": "shop", "table": "t", "type": "bootstrap-start", "data": {"id": 1}},
        {"database": "shop", "table": "t", "type": "delete", "data": {"id": 1.0}},
    ]
    texts = [json.dumps(r) for r in records] + ['{"database":"shop","table":"t","type":"insert","data":{"id":1}} x']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq bigint, text string")
    env = parse_envelopes(df, keep=()).withColumn("adm", admission("shop")).orderBy("seq").collect()
    assert [r.is_object for r in env] == [True] * 10 + [False]
    assert [r.data_ok for r in env[:10]] == [True, False, False, False, True, True, True, True, True, True]
    assert dict(env[0].data) == {"id": "1", "p": "2.50"}
    assert dict(env[9].data) == {"id": "1.0"}
    assert [r.adm for r in env[:10]] == [True, False, False, False, False, False, False, False, False, True]


def test_json_kinds(spark):
    df = spark.createDataFrame([('{"a":1.50,"b":"x","c":[1],"d":{"e":1},"f":null,"g":true,"h":"1"}',)], "t string")
    kinds = dict(df.select(json_kinds(F.col("t")).alias("k")).first().k)
    assert kinds == {"a": "number", "b": "string", "c": "array", "d": "object", "g": "boolean", "h": "string"}


def test_strict_decimal(spark):
    vals = ["1.50", "1.5E2", "12345678901234567890.10", "1.505", "1.500", "-3", "abc", "", " 1.5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.d for r in df.select(strict_decimal(F.col("v"), 38, 2).alias("d")).collect()]
    assert [None if g is None else str(g) for g in got] == [
        "1.50", None, "12345678901234567890.10", None, "1.50", "-3.00", None, None, None]


def test_text_after_a_payload_object_is_refused(spark):
    texts = ['{"id":1.50,"a":"x"}', '{"id":1} junk', "[1]", "5", "", None, "{}", '{"id":1}{"id":2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.coalesce(1).select(parse_text_map(df["t"])).collect()]
    assert got == [{"id": "1.50", "a": "x"}, None, None, None, None, None, {}, None]


def test_partitioned_rule_query_is_read_as_a_table():
    options = jdbc_options("jdbc:x", "select 1", {"partitionColumn": "id"})
    assert "query" not in options and options["dbtable"] == "(select 1) rules"
    assert jdbc_options("jdbc:x", "select 1")["query"] == "select 1"


def test_control_characters_in_texts_are_not_taken_for_number_marks(spark):
    text = r'{"a":"\u00015.5","b":"\u0001\u0001x","c":{"d":"\u00015.5","e":2.50},"f":"\\u0001","g":1.50}'
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_text_map(df["t"])).first()[0]
    assert got == {"a": "\x015.5", "b": "\x01\x01x", "c": r'{"d":"\u00015.5","e":2.50}', "f": r"\u0001", "g": "1.50"}


def test_days_and_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.range(1).select(
            utc_date(F.timestamp_seconds(F.lit(86399))).alias("day"),
            F.unix_seconds(utc_timestamp("1970-01-02 00:00:00")).alias("literal"),
            F.unix_seconds(strict_timestamp(F.lit("1970-01-02 00:00:01"))).alias("text")).first()
        assert (str(row.day), row.literal, row.text) == ("1970-01-01", 86400, 86401)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
