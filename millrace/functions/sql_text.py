"""Quoting for SQL expressions that are built from names and values found in data."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a string literal, escaping ``${...}`` to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literal_array(values: Iterable[str]) -> str:
    """Format the values as an ``array<string>`` literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"
