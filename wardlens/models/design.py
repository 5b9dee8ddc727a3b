"""Model formulas and design matrices, with dummy encoding of categorical terms."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardlens.functions.expressions import literal, quoted
from wardlens.operators.kinds import CATEGORICAL, category_levels


class Formula(NamedTuple):
    """A model's outcome column and its term columns."""

    outcome: str
    terms: Sequence[str]


def design_matrix(
    df: DataFrame,
    terms: Sequence[str],
    levels: Mapping[str, Sequence] | None = None,
    keep: Sequence[str] = (),
    complete_only: bool = True,
) -> DataFrame:
    """Return the terms cast to double, followed by the ``keep`` columns. Rows with a null term are dropped by default.

    A term listed in ``levels``, or marked categorical by ``declare_kinds``, is dummy-encoded as one indicator column
    per level after the baseline, named ``{term}{level}``.
    """
    columns = {}
    for term in terms:
        if (term_levels := (levels or {}).get(term)) is None and df.schema[
            term
        ].metadata.get("kind") == CATEGORICAL:
            term_levels = [
                row.level
                for row in category_levels(df.select(quoted(term)))
                .orderBy("position")
                .collect()
            ]
        if term_levels is None:
            columns[term] = quoted(term)
        else:
            columns |= {
                f"{term}{level}": f"{quoted(term)} = {literal(level)}"
                for level in term_levels[1:]
            }
    cast_exprs = (f"DOUBLE({expr}) AS {quoted(name)}" for name, expr in columns.items())
    return (df.dropna(subset=list(terms)) if complete_only else df).selectExpr(
        *cast_exprs, *map(quoted, keep)
    )
