"""Strict JSON parsing and serialization with no limits on size, numeric precision or nesting depth."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from typing import Any

# Well below the recursion limit of Python's JSON parser.
LAYER_DEPTH = 100
STRING_OR_BRACKET_PATTERN = re.compile(
    r'"[^"\\]*+(?:\\.[^"\\]*+)*+"?|[][{}]', re.DOTALL
)


class RawNumber(str):
    """A JSON number stored as its source text to preserve precision and formatting."""


JSON_TYPES = {
    str: "string",
    RawNumber: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def parse_json(text: str) -> Any:
    """Parse a single JSON value, raising `ValueError` if it is invalid. Duplicate keys keep their last value."""
    try:
        return _parse_json(text)
    except RecursionError:
        return _parse_json_in_layers(text)


def to_json_text(value: Any) -> str:
    """Return strings and numbers as is, and serialize other values as compact JSON. Lone surrogates become `?`."""
    parts, stack = ([value], []) if isinstance(value, str) else ([], [value])
    while stack:
        item = stack.pop()
        if isinstance(item, (dict, list)) and item:
            is_object = isinstance(item, dict)
            entries = (
                ((key, RawNumber(":"), item[key]) for key in item)
                if is_object
                else zip(item)
            )
            tokens = [token for entry in entries for token in (RawNumber(","), *entry)][
                1:
            ]
            parts.append("{" if is_object else "[")
            stack += [RawNumber("}" if is_object else "]"), *reversed(tokens)]
        else:
            parts.append(
                item
                if isinstance(item, RawNumber)
                else json.dumps(item, ensure_ascii=False)
            )
    text = "".join(parts)
    return text if text.isascii() else text.encode(errors="replace").decode()


def _parse_json(text: str, nested_values: Iterable = ()) -> Any:
    """Parse `text`, replacing `NaN` placeholders with `nested_values` in order. Any extra `NaN` raises `ValueError`."""
    remaining = iter(nested_values)

    def resolve_placeholder(constant: str) -> Any:
        if (value := next(remaining, None)) is None:
            raise ValueError(f"{constant} is not JSON")
        return value

    return json.loads(
        text,
        parse_int=RawNumber,
        parse_float=RawNumber,
        parse_constant=resolve_placeholder,
    )


def _parse_json_in_layers(text: str) -> Any:
    """Parse deeply nested JSON `LAYER_DEPTH` levels at a time, innermost layer first."""
    layers, depth, offset = [([], [])], 0, 0
    for token in STRING_OR_BRACKET_PATTERN.finditer(text):
        is_opening = token[0] in "[{"
        is_closing = token[0] in "]}"
        depth += is_opening
        if (is_opening or is_closing) and depth > 0 and depth % LAYER_DEPTH == 0:
            boundary = token.start() if is_opening else token.end()
            layers[-1][0].append(text[offset:boundary])
            offset = boundary
            if is_opening:
                layers.append(([], []))
            else:
                fragments, nested_values = layers.pop()
                layers[-1][1].append(_parse_json("NaN".join(fragments), nested_values))
        depth -= is_closing
    if depth:
        raise ValueError("Brackets do not match")
    fragments, nested_values = layers.pop()
    return _parse_json("NaN".join([*fragments, text[offset:]]), nested_values)
