"""Column expressions for binning, recoding and scoring values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.expressions import ColumnLike, as_column, literal


def cut(value: ColumnLike, breaks: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the right-closed bin containing the value. The first bin includes its left edge.

    Values outside the breaks return null.
    """
    value = as_column(value)
    case_expr = F.when(value < breaks[0], None)
    for upper, label in zip(breaks[1:], labels, strict=True):
        case_expr = case_expr.when(value <= upper, label)
    return case_expr


def recode(
    value: ColumnLike, mapping: Mapping[object, object], keep_unmatched: bool = True
) -> Column:
    """Replace values using ``mapping``. Unmatched values are kept, or set to null if ``keep_unmatched`` is false."""
    value = as_column(value)
    recoded = F.when(value.isNull(), None)
    for old, new in mapping.items():
        recoded = recoded.when(value == old, new)
    return recoded.otherwise(value) if keep_unmatched else recoded


def replace_where(
    value: ColumnLike, condition: ColumnLike, replacement: object
) -> Column:
    """Return ``replacement`` where the condition is true, otherwise ``value``."""
    return F.when(as_column(condition), replacement).otherwise(as_column(value))


@dataclass(frozen=True)
class Bands:
    """Scoring bands: ``points[0]`` below the first edge, and ``points[i + 1]`` from ``edges[i]`` inclusive."""

    edges: Sequence[float]
    points: Sequence[int | None]

    def __post_init__(self) -> None:
        if len(self.points) != len(self.edges) + 1 or not self.edges:
            raise ValueError(
                "Bands need at least one edge, and one more point value than edges"
            )
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError(f"Band edges must ascend: {self.edges}")

    def score(self, value: str) -> Column:
        """Return the points for the value of a SQL expression. Null and NaN return null."""
        when_clauses = " ".join(
            f"WHEN ({value}) < {literal(edge)} THEN {literal(points)}"
            for edge, points in zip(self.edges, self.points)
        )
        last_clause = f"WHEN ({value}) <= DOUBLE('inf') THEN {literal(self.points[-1])}"
        return F.expr(f"CAST(CASE {when_clauses} {last_clause} END AS INT)")
