"""Column expressions shared by the operators; all run inside the JVM."""

from dimkeeper.functions.text import (
    decode_utf8,
    invalid_utf8_count,
    is_valid_utf8,
    byte_length,
)
from dimkeeper.functions.json import (
    JSON_OPTIONS,
    quote_numbers,
    parse_object,
    parse_text_map,
    dedupe_map_last_wins,
    json_kinds,
)
from dimkeeper.functions.lists import column_items
from dimkeeper.functions.typed import strict_long, strict_int, strict_decimal, strict_date, strict_timestamp

__all__ = [
    "decode_utf8",
    "invalid_utf8_count",
    "is_valid_utf8",
    "byte_length",
    "JSON_OPTIONS",
    "quote_numbers",
    "parse_object",
    "parse_text_map",
    "dedupe_map_last_wins",
    "json_kinds",
    "column_items",
    "strict_long",
    "strict_int",
    "strict_decimal",
    "strict_date",
    "strict_timestamp",
]
