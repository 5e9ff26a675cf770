"""A token-based JSON parser that uses an explicit stack, so nesting depth is unlimited.

This is the fallback for the rare bodies that Spark's parser cannot validate; see
`scorebook.sources.documents`.
"""

import json
import math
import re

from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE = r"[ \t\r\n]*"
STRING = r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*"'
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
TOKEN = re.compile(
    rf"(?:(?P<string>{STRING})(?P<key>{SPACE}:)?|(?P<number>{NUMBER})"
    rf"|(?P<word>true|false|null)|(?P<sign>[][{{}},])){SPACE}"
)
STRING_OR_SPACE = re.compile(rf"({STRING})|[ \t\r\n]+")

VALUE_START_TOKENS = ("string", "number", "word", "[", "{")
CLOSING_BRACKETS = {"[": "]", "{": "}"}
# Tokens that can start an array element or an object member, keyed by closing bracket.
ENTRY_START_TOKENS = {"]": VALUE_START_TOKENS, "}": ("key",)}


class MalformedJsonError(ValueError):
    """Raised when text is not exactly one JSON value. `offset` is the position of the error."""

    def __init__(self, offset: int):
        super().__init__(f"not JSON from character {offset} on")
        self.offset = offset


class SourceSpan:
    """Mixin that records a value's `start` and `end` offsets in the source text."""

    start: int
    end: int


class JsonObject(SourceSpan, dict):
    """A JSON object. A duplicate key keeps its first position and its last value."""


class JsonArray(SourceSpan, list):
    """A JSON array."""


class JsonNumber(SourceSpan, float):
    """A JSON number of any length, rounded to the nearest double."""


def parse_json(text: str, max_depth: float = math.inf) -> object:
    """Parse text that contains exactly one JSON value.

    Arrays and objects nested deeper than `max_depth` are validated but left empty, so each
    additional level costs only one stack entry.
    """
    root = JsonArray()
    container_stack, bracket_stack = [root], []
    expected = VALUE_START_TOKENS
    key = None
    position = re.match(SPACE, text).end()
    while (token := TOKEN.match(text, position)) and (
        token_type := token["sign"] or token.lastgroup
    ) in expected:
        position = token.end()
        if token_type in VALUE_START_TOKENS and len(bracket_stack) <= max_depth:
            value = _token_to_value(token_type, token)
            if isinstance(container_stack[-1], JsonObject):
                container_stack[-1][json.loads(key)] = value
            else:
                container_stack[-1].append(value)
            if token_type in CLOSING_BRACKETS:
                container_stack.append(value)
        elif token_type in ENTRY_START_TOKENS:
            if len(container_stack) > len(bracket_stack):
                container_stack.pop().end = token.end("sign")
            bracket_stack.pop()

        if token_type == "key":
            key = token["string"]
            expected = VALUE_START_TOKENS
        elif token_type == ",":
            expected = ENTRY_START_TOKENS[bracket_stack[-1]]
        elif token_type in CLOSING_BRACKETS:
            bracket_stack.append(CLOSING_BRACKETS[token_type])
            expected = (*ENTRY_START_TOKENS[bracket_stack[-1]], bracket_stack[-1])
        else:
            expected = (",", bracket_stack[-1]) if bracket_stack else ()
    if expected or position < len(text):
        raise MalformedJsonError(position)
    return root[0]


def get_minified_source(value: object, text: str) -> str:
    """Return the source of a value parsed from `text`, without whitespace between tokens."""
    if isinstance(value, SourceSpan):
        return STRING_OR_SPACE.sub(r"\1", text[value.start : value.end])
    return json.dumps(value)


def get_json_type(value: object) -> str:
    """Return the JSON type name of a value."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
    }
    return next(
        (
            name
            for python_type, name in type_names.items()
            if isinstance(value, python_type)
        ),
        "null",
    )


def _token_to_value(token_type: str, token: re.Match) -> object:
    if token_type in ("string", "word"):
        return json.loads(token[token_type])
    value = (
        JsonNumber(token[token_type])
        if token_type == "number"
        else JsonArray() if token_type == "[" else JsonObject()
    )
    value.start, value.end = token.span(token.lastgroup)
    return value
