"""Helpers for safely embedding identifiers and literals in SQL expressions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date | None) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded to avoid escaping, and floats are typed as doubles."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"string(X'{value.encode().hex()}')"
        case float():
            return f"({float(value)!r}D)"
        case date():
            return f"DATE '{value}'"
    return str(int(value))


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the expressions."""
    return f"array({', '.join(expressions)})"


def in_tuples(columns: Sequence[str], tuples: Iterable[Sequence]) -> str:
    """Build a null-safe, multi-column ``IN`` predicate. Null equals null, and the result is never null.

    Tuples that differ only in their first value share one ``IN`` list, which keeps the predicate short.
    """
    first_col, *other_cols = map(quoted, columns)
    groups = defaultdict(list)
    for first_value, *other_values in tuples:
        groups[tuple(other_values)].append(first_value)
    clauses = []
    for other_values, first_values in groups.items():
        in_clause = f"{first_col} IN ({', '.join(map(literal, first_values))})"
        null_safe_in = (
            f"if({first_col} IS NULL, {None in first_values}, ({in_clause}) IS TRUE)"
        )
        equalities = [
            f"{name} <=> {literal(value)}"
            for name, value in zip(other_cols, other_values)
        ]
        clauses.append(" AND ".join([null_safe_in, *equalities]))
    return f"({' OR '.join(clauses) or 'false'})"
