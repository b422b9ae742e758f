"""Fallback parser for the rare JSON strings that Spark's parsers reject or would alter.

Spark's parsers limit nesting depth and the length of strings, field names and numbers, and round decimals to
doubles. This parser has no such limits and preserves full precision. As in Spark's ``from_json``, the last
occurrence of a duplicate key is used.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = re.compile(
    rf"[ \t\n\r]*+({_STRING}|{_NUMBER}|true|false|null|[\[\]{{}}:,]|\Z)"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


class JsonNode(NamedTuple):
    """A JSON value starting at token index ``at``. ``ends`` maps each opening bracket's index to its closing index."""

    tokens: list[str]
    ends: dict[int, int]
    at: int = 0

    @property
    def opener(self) -> str:
        """The first character of the value, which identifies its JSON type."""
        return self.tokens[self.at][0]

    @property
    def compact(self) -> str:
        return "".join(self.tokens[self.at : self.ends.get(self.at, self.at) + 1])

    def as_text(self) -> str | None:
        """Return the decoded value of a string, None for null, or compact JSON for any other value."""
        if self.opener == '"':
            return json.loads(self.tokens[self.at]).encode(errors="replace").decode()
        return None if self.opener == "n" else self.compact

    def children(self) -> Iterator[JsonNode]:
        """Yield the elements of an array, or the alternating keys and values of an object."""
        index = self.at + 1
        while index < self.ends.get(self.at, 0):
            yield JsonNode(self.tokens, self.ends, index)
            index = self.ends.get(index, index) + 2

    def members(self) -> dict[str, JsonNode]:
        """Return an object's fields by name, or an empty dict for any other type."""
        children = self.children() if self.opener == "{" else ()
        return {name.as_text(): value for name, value in zip(children, children)}


def parse_json(text: str) -> JsonNode | None:
    """Parse a string and return its root node, or None unless it is exactly one valid JSON value."""
    tokens = []
    ends = {}
    bracket_stack = []
    state = "value"
    position = 0
    while match := _TOKEN.match(text, position):
        token, position = match[1], match.end()
        closing_token = (
            _CLOSING_BRACKETS[tokens[bracket_stack[-1]]] if bracket_stack else ""
        )
        if token == closing_token and (
            state == "more" or bracket_stack[-1:] == [len(tokens) - 1]
        ):
            if not bracket_stack:
                return JsonNode(tokens, ends)
            ends[bracket_stack.pop()], state = len(tokens), "more"
        elif state == "more" and token == "," and bracket_stack:
            state = "name" if closing_token == "}" else "value"
        elif state == "name" and token.startswith('"'):
            state = "colon"
        elif state == "colon" and token == ":":
            state = "value"
        elif state == "value" and token in _CLOSING_BRACKETS:
            bracket_stack.append(len(tokens))
            state = "name" if token == "{" else "value"
        elif state == "value" and token not in ("", "}", "]", ":", ","):
            state = "more"
        else:
            return None
        tokens.append(token)
    return None


def build_json_object(fields: dict[str, str]) -> str:
    """Build a JSON object string from field names and already serialised values."""
    return (
        "{"
        + ",".join(
            f"{json.dumps(name, ensure_ascii=False)}:{text}"
            for name, text in fields.items()
        )
        + "}"
    )


def read_json_in_python(
    text: Column, extract: Callable[[JsonNode], object], return_type: DataType
) -> Column:
    """Apply ``extract`` to each valid JSON string in an Arrow UDF. Pass null for rows that Spark can parse natively."""
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def parse_json_udf(json_strings: pa.Array) -> pa.Array:
        if json_strings.null_count == len(json_strings):
            return pa.nulls(len(json_strings), arrow_type)
        roots = (text and parse_json(text) for text in json_strings.to_pylist())
        return pa.array([extract(root) if root else None for root in roots], arrow_type)

    return parse_json_udf(text)
