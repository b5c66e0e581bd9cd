"""Change single members of JSON text and leave every other character as it is."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection

_VALUE = json.JSONDecoder(strict=False)
_BLANKS = re.compile(r"[ \t\r\n]*")


def change_members(text: str, change: Callable[[str, str], str]) -> str:
    """The JSON object ``text``, with the text of each member's value replaced by ``change(name, value)``."""
    skip = lambda at: _BLANKS.match(text, at).end()
    parts, done = [], 0
    at = skip(skip(0) + 1)
    while text[at] != "}":
        name, at = _VALUE.raw_decode(text, at)
        start = skip(skip(at) + 1)
        end = _VALUE.raw_decode(text, start)[1]
        parts += text[done:start], change(name, text[start:end])
        done, at = end, skip(end)
        if text[at] == ",":
            at = skip(at + 1)
    return "".join(parts) + text[done:]


def erase_fields(message: bytes, fields: Collection[str]) -> bytes:
    """A change record with ``fields`` set to null in its payload and its prior values.

    The payload may also be a string that holds an object.
    """
    def erased(row: str) -> str:
        return change_members(row, lambda name, value: "null" if name in fields else value)

    def part(name: str, value: str) -> str:
        if name not in ("data", "old"):
            return value
        if value.startswith("{"):
            return erased(value)
        return json.dumps(erased(json.loads(value, strict=False))) if name == "data" and value.startswith('"') else value

    return change_members(message.decode("utf-8", "surrogateescape"), part).encode("utf-8", "surrogateescape")
