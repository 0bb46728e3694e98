"""Fallback parsing for valid JSON that parsers reject due to nesting depth, size limits or duplicate keys."""

import json
import math
import re
from typing import Any

_BRACKET_OR_STRING = re.compile(r'[\[\]{}]|"[^"\\]*(?:\\.[^"\\]*)*"', re.DOTALL)
_LEVELS_PER_PARSE = 100

# No field declared in a schema exceeds these limits on nesting depth, name length and number of digits.
_KEPT_LEVELS = 32
_KEPT_NAME_LENGTH = 1000
_KEPT_DIGITS = 300


def load(text: str, **hooks) -> Any:
    """Parse like ``json.loads``, but support any nesting depth and reject NaN and Infinity, which are invalid JSON."""
    try:
        return _parse_with_placeholders(text, [], hooks)
    except RecursionError:
        return _parse_deeply_nested(text, hooks)


def simplify_json(text: str | None) -> str | None:
    """Prune JSON content that exceeds the schema limits and keep the last duplicate key. Return None if invalid."""
    try:
        return (
            None
            if text is None
            else json.dumps(
                _prune_value(load(text, parse_int=_parse_int, parse_float=_parse_float))
            )
        )
    except ValueError:
        return None


def _parse_deeply_nested(text: str, hooks: dict) -> Any:
    """Parse the containers at every hundredth nesting level separately, replacing each with a NaN placeholder."""
    stack, depth, offset = [([], [])], 0, 0
    for token in _BRACKET_OR_STRING.finditer(text):
        if token[0] in "[{":
            depth += 1
            if depth % _LEVELS_PER_PARSE == 0:
                stack[-1][0].append(text[offset : token.start()] + "NaN")
                stack.append(([], []))
                offset = token.start()
        elif token[0] in "]}":
            if depth % _LEVELS_PER_PARSE == 0 and len(stack) > 1:
                fragments, children = stack.pop()
                stack[-1][1].append(
                    _parse_with_placeholders(
                        "".join(fragments) + text[offset : token.end()], children, hooks
                    )
                )
                offset = token.end()
            depth -= 1
    fragments, children = stack[0]
    return _parse_with_placeholders("".join(fragments) + text[offset:], children, hooks)


def _parse_with_placeholders(text: str, replacements: list, hooks: dict) -> Any:
    pending = replacements[::-1]

    def resolve_placeholder(constant: str) -> Any:
        if not pending:
            raise ValueError(f"{constant} is not JSON")
        return pending.pop()

    return json.loads(text, parse_constant=resolve_placeholder, **hooks)


def _prune_value(value: Any, max_depth: int = _KEPT_LEVELS) -> Any:
    if isinstance(value, list):
        return [_prune_value(element, max_depth - 1) for element in value if max_depth]
    if isinstance(value, dict):
        keys = (key for key in value if max_depth and len(key) <= _KEPT_NAME_LENGTH)
        return {key: _prune_value(value[key], max_depth - 1) for key in keys}
    return value


def _parse_int(digits: str) -> int | None:
    return int(digits) if len(digits) <= _KEPT_DIGITS else None


def _parse_float(digits: str) -> float | None:
    return value if math.isfinite(value := float(digits)) else None
