"""JSON parsing that keeps literals exactly as written.

Spark's JSON reader turns numbers it stores as text into doubles first, so
``1.50`` comes back as ``1.5`` and large decimals lose digits.  Quoting every
non-integer number before parsing makes the parser hand over the literal text
unchanged.  Integers are left bare: the parser copies them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options for strict JSON: no single-quoted strings and no NaN or
# Infinity literals.  Unquoted names, comments and leading zeros are already
# rejected by default.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Matches, from the end of the previous match, everything up to the next
# non-integer number outside a string (group 1) and that number (group 2).
# Strings (with escapes), other characters and integers are skipped
# possessively, so the scan is linear.  The replacement wraps group 2 in quotes.
NUMBER_LITERAL = (
    r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+|[^"\d-]++|-?\d++(?![.eE])[^"\d-]*+)*+)'
    r'(-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+)'
)

# Name of the field of the closing object appended to a record before parsing;
# a record is one JSON object exactly when the wrapper array holds the record
# and then this object.
_END_FIELD = "~dimkeeper.end~"
_END_OBJECT = '{"' + _END_FIELD + '":1}'

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())
_VARIANT_MAP = T.MapType(T.StringType(), T.VariantType())


# Marks a number that was quoted, so it can be told apart from a string:
# after parsing, a marked top-level value is the number's text, and inside
# nested JSON text a marked string is turned back into the bare number.
NUMBER_MARK = "\x01"
# The mark as written into the JSON text (an escape, since raw control
# characters are not allowed in JSON strings), in regex-replacement syntax.
_MARK_ESCAPE_REPLACEMENT = "\\\\u0001"
_OWN_MARK = r'(?<!\\)((?:\\\\)*+)\\u0001'
_MARKED_IN_JSON = r'"\\u0001(-?[0-9][0-9.eE+-]*)"'


def quote_numbers(text: Column) -> Column:
    """Wrap every non-integer number outside strings in double quotes, marked.

    Marks that the text itself holds are doubled; :func:`unmark` undoes both.
    """
    text = F.when(text.contains("\\u0001"), F.regexp_replace(text, _OWN_MARK, "$1" + _MARK_ESCAPE_REPLACEMENT * 2)
                  ).otherwise(text)
    return F.regexp_replace(text, NUMBER_LITERAL, '$1"' + _MARK_ESCAPE_REPLACEMENT + '$2"')


def unmark(value: Column) -> Column:
    """The written text of a parsed value whose numbers were quoted."""
    nested = value.startswith("{") | value.startswith("[")
    bare = F.replace(F.regexp_replace(value, _MARKED_IN_JSON, "$1"), F.lit("\\u0001" * 2), F.lit("\\u0001"))
    return (F.when(value.contains(NUMBER_MARK * 2), F.replace(value, F.lit(NUMBER_MARK * 2), F.lit(NUMBER_MARK)))
            .when(value.startswith(NUMBER_MARK), F.substring(value, 2, 2 ** 31 - 1))
            .when(nested & value.contains("\\u0001"), bare)
            .otherwise(value))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` as exactly one JSON object into ``schema``.

    Returns null when the text is anything else: not JSON, an array, a scalar,
    empty, or an object followed by more text.  Spark's parser stops after the
    first value, so the record is parsed inside ``[record, {end}]``: trailing
    text then breaks the array or shifts the closing object out of place.
    """
    fields = list(schema.fields) + [T.StructField(_END_FIELD, T.IntegerType())]
    wrapper = T.ArrayType(T.StructType(fields))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("," + _END_OBJECT + "]")), wrapper, JSON_OPTIONS)
    first, last = parsed.getItem(0), parsed.getItem(1)
    ok = (
        (F.size(parsed) == 2)
        & first.isNotNull()
        & first.getField(_END_FIELD).isNull()
        & (last.getField(_END_FIELD) == 1)
    )
    return F.when(ok, F.struct(*[first.getField(f.name).alias(f.name) for f in schema.fields]))


def dedupe_map_last_wins(m: Column) -> Column:
    """Keep the last value of a repeated key, as a JSON object reader does."""
    keys = F.map_keys(m)
    entries = F.map_entries(m)
    n = F.size(entries)
    kept = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(n, F.lit(1))), lambda x: x["key"] == e["key"]),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), m).otherwise(F.map_from_entries(kept))


def text_map_values(m: Column) -> Column:
    """Finish a map parsed from number-quoted JSON: last value of a repeated
    key, numbers back to their written text."""
    return F.transform_values(dedupe_map_last_wins(m), lambda k, v: unmark(v))


def parse_text_map(text: Column) -> Column:
    """A JSON object as a map from field name to text; null if not an object.

    Strings are unquoted; other literals keep their written form; nested
    objects and arrays come back as compact JSON text; JSON null stays null;
    a repeated name keeps its last value. Text after the object makes it null,
    by the same wrapper as in :func:`parse_object`.
    """
    wrapped = F.concat(F.lit("["), quote_numbers(text), F.lit("," + _END_OBJECT + "]"))
    parsed = F.from_json(wrapped, T.ArrayType(_TEXT_MAP), JSON_OPTIONS)
    first, last = parsed.getItem(0), parsed.getItem(1)
    ok = (F.size(parsed) == 2) & (last.getItem(_END_FIELD) == "1") & first.getItem(_END_FIELD).isNull()
    return text_map_values(F.when(ok, first))


def parse_variant_map(text: Column) -> Column:
    """A JSON object as a map from field name to variant; null if not an object. Numbers keep their kind."""
    return F.from_json(text, _VARIANT_MAP, JSON_OPTIONS)


def json_kind(schema: Column) -> Column:
    """The JSON kind of a value by its ``schema_of_variant``: ``string``, ``number``, ``boolean``, ``object``,
    ``array``, or null for a null."""
    return (F.when(schema == "VOID", F.lit(None))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.isNotNull(), F.lit("number")))


def json_kinds(text: Column) -> Column:
    """Map from field name to the JSON kind of its value, nulls left out.

    The text is parsed again for every use that the expression makes of it. For large tables, use
    :func:`parse_variant_map` and :func:`json_kind` in steps.
    """
    kinds = F.transform_values(dedupe_map_last_wins(parse_variant_map(text)), lambda k, v: json_kind(F.schema_of_variant(v)))
    return F.map_filter(kinds, lambda k, v: v.isNotNull())
