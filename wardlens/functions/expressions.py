"""Helpers for building expressions. A ``ColumnLike`` is either a Column or a SQL expression string."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a SQL expression string to a Column. Columns are returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def as_columns(expressions: Mapping[str, ColumnLike]) -> dict[str, Column]:
    """Convert named expressions to a dict of Columns for ``withColumns``."""
    return {name: as_column(value) for name, value in expressions.items()}


def as_aliased_columns(expressions: Mapping[str, ColumnLike]) -> list[Column]:
    """Convert named expressions to aliased Columns for ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"DOUBLE('{value}')"
    return str(value)


def sql_in(expression: str, values: Iterable[str | float]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def sql_array(expressions: Iterable[str]) -> str:
    """Build a SQL array expression."""
    return f"array({', '.join(expressions)})"


def sql_and(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with ``AND``, or return ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"
