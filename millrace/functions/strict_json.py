"""A strict fallback JSON parser for the few documents that Spark would reject or round.

It has no size or depth limits and preserves numbers verbatim. A *shape* is the schema to parse
into: ``("array", shape)``, ``("map", shape)``, ``("struct", {name: shape})``, ``("value", None)``
for any value as ``text`` and ``quoted``, or ``("text", None)`` for the text only. Values that do
not match their expected shape become None.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Shape = tuple[str, object]

_TOKEN = re.compile(
    r"""[ \t\r\n]*+(
        [][{}:,] | true | false | null | \Z
        | "(?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+"
        | -?(?: 0 | [1-9][0-9]*+ ) (?: \.[0-9]++ )? (?: [eE][-+]?[0-9]++ )?
    )""",
    re.VERBOSE,
)
_CLOSERS = {"[": "]", "{": "}"}
_NON_VALUE_TOKENS = ("]", "}", ":", ",", "")


def _unquote(token: str) -> str:
    if "\\" not in token:
        return token[1:-1]
    return json.loads(token).encode(errors="replace").decode()


class _Reader:
    def __init__(self, text: str) -> None:
        self._text, self._at, self.token = text, 0, ""
        self.take()

    def take(self, expected_prefix: str = "") -> str:
        """Consume and return the current token, which must start with ``expected_prefix``."""
        token = self.token
        next_match = _TOKEN.match(self._text, self._at)
        if next_match is None or not token.startswith(expected_prefix):
            raise ValueError(f"not JSON at {self._at}")
        self.token, self._at = next_match[1], next_match.end()
        return token

    def compact(self) -> str:
        """Consume the next value and return it as compact JSON."""
        tokens, bracket_stack = [], []
        while True:
            if bracket_stack and bracket_stack[-1] == "}":
                tokens += self.take('"'), self.take(":")
            if self.token in _NON_VALUE_TOKENS:
                raise ValueError(f"no JSON value at {self._at}")
            tokens.append(self.take())
            if tokens[-1] in _CLOSERS:
                bracket_stack.append(_CLOSERS[tokens[-1]])
                if self.token != bracket_stack[-1]:
                    continue
            while bracket_stack and self.token != ",":
                tokens.append(self.take(bracket_stack.pop()))
            if not bracket_stack:
                return "".join(tokens)
            tokens.append(self.take())

    def _entries(self) -> Iterator[str | None]:
        """Advance to each value in an array or object and yield its key (None for arrays)."""
        closing_bracket = _CLOSERS[self.take()]
        has_next = self.token != closing_bracket
        while has_next:
            key = None
            if closing_bracket == "}":
                key, _ = _unquote(self.take('"')), self.take(":")
            yield key
            has_next = self.token == "," and self.take()
        self.take(closing_bracket)

    def read(self, shape: Shape) -> object:
        """Parse the next value according to ``shape``."""
        kind, inner_shape = shape
        if kind == "array" and self.token == "[":
            return [self.read(inner_shape) for _ in self._entries()]
        if kind in ("map", "struct") and self.token == "{":
            members = {}
            for key in self._entries():
                if kind == "map" or key in inner_shape:
                    members.pop(key, None)
                    members[key] = self.read(
                        inner_shape if kind == "map" else inner_shape[key]
                    )
                else:
                    self.compact()
            return members
        raw_json = self.compact()
        quoted = raw_json.startswith('"')
        text = (
            _unquote(raw_json) if quoted else None if raw_json == "null" else raw_json
        )
        return {"value": {"text": text, "quoted": quoted}, "text": text}.get(kind)


def parse(text: str, shape: Shape) -> dict | None:
    """Return ``{"value": ...}`` if the text is exactly one strict JSON value, otherwise None.

    For duplicate keys, the last value is kept. Map keys are ordered by their last occurrence.
    """
    try:
        reader = _Reader(text)
        value = reader.read(shape)
    except ValueError:
        return None
    return None if reader.token else {"value": value}
