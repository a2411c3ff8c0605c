"""Fallback parser for JSON objects that exceed the limits of Spark's parser.

Spark rejects very long numbers and keys, and nesting deeper than 1000 levels. This parser has no
limits because it neither converts numbers nor recurses. It is slow, so it only runs on input that
Spark rejected. The module is serialized to executors by value, so it imports nothing else from
this package.
"""

import json
import re

_TOKEN = re.compile(
    r'[ \t\r\n]*(?:(?P<string>"[^"\\\0-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\0-\x1f]*)*")'
    r"|(?P<number>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    r"|(?P<boolean>true|false)|(?P<null>null)|(?P<object>\{)|(?P<array>\[)|(?P<sign>[}\]:,]))"
)
_VALUE = {"string", "number", "boolean", "null", "object", "array"}

JsonMember = tuple[tuple[str, ...], str, str]


def parse_json_members(
    text: str, max_depth: float = float("inf")
) -> list[JsonMember] | None:
    """Return the path, JSON type and literal of each member outside arrays, up to ``max_depth``.

    Returns None unless the text is exactly one JSON object with no duplicate keys at any level.
    """
    members = []
    path = []
    keys_stack = []
    position = 0
    array_depth = 0
    expected, expects_key = {"object"}, False
    while token := _TOKEN.match(text, position):
        literal = token[token.lastgroup]
        position = token.end()
        token_type = literal if token.lastgroup == "sign" else token.lastgroup
        if token_type not in expected:
            return None
        if token_type == ":":
            expected, expects_key = _VALUE, False
        elif token_type == ",":
            expects_key = keys_stack[-1] is not None
            expected = {"string"} if expects_key else _VALUE
        elif token_type == "string" and expects_key:
            path[-1], expected = decode_json_string(literal), {":"}
            if path[-1] in keys_stack[-1]:
                return None
            keys_stack[-1].add(path[-1])
        else:
            if token_type in _VALUE and not array_depth and 0 < len(path) <= max_depth:
                members.append((tuple(path), token_type, literal))
            if token_type in ("object", "array"):
                expects_key = token_type == "object"
                path.append("")
                keys_stack.append(set() if expects_key else None)
                array_depth += not expects_key
                expected = {"string", "}"} if expects_key else _VALUE | {"]"}
                continue
            if token_type in ("}", "]"):
                path.pop()
                array_depth -= keys_stack.pop() is None
            if not keys_stack:
                return None if text[position:].strip(" \t\r\n") else members
            expected = {",", "]" if keys_stack[-1] is None else "}"}
    return None


def decode_json_string(literal: str) -> str:
    """Decode a JSON string literal. Unpaired surrogates become ``?``, as in Spark."""
    return json.loads(literal).encode(errors="replace").decode()
