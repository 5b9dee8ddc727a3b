"""Inclusion and exclusion counts for cohort selection, each computed in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import literal, sql_in, quoted
from wardlens.operators.reshape import aggregate_rows


def first_failed_rule(rules: Mapping[str | int, str], otherwise: str) -> Column:
    """Return the name of the first SQL rule that is false or null, or the SQL expression ``otherwise`` if all pass."""
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN {literal(name)}"
        for name, rule in rules.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE {otherwise} END" if rules else otherwise)


def attrition(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Apply the rules cumulatively and return ``step``, ``criterion``, ``n_remaining`` and ``n_excluded`` for each.

    Step 0, named ``all``, counts every row.
    """
    num_passed = first_failed_rule(dict(enumerate(rules.values())), str(len(rules)))
    row_exprs = (
        {
            "step": literal(step),
            "criterion": literal(name),
            "n_remaining": f"count_if(passed >= {step})",
            "n_excluded": f"count_if(passed = {step - 1})",
        }
        for step, name in enumerate(["all", *rules])
    )
    return aggregate_rows(df.select(num_passed.alias("passed")), row_exprs)


def cohort_flow(
    df: DataFrame, leaf: Column, parents: Mapping[str, str | None]
) -> DataFrame:
    """Return the counts for a cohort flow diagram as ``node``, ``parent`` and ``n``.

    ``parents`` maps every node to its parent, and ``leaf`` gives each row's terminal node.
    A row is counted in that node and in all of its ancestors.
    """
    subtrees: dict[str, list[str]] = {node: [] for node in parents}
    for node in parents:
        ancestor = node
        while ancestor is not None:
            subtrees[ancestor].append(node)
            ancestor = parents[ancestor]
    row_exprs = (
        {
            "node": literal(node),
            "parent": f"STRING({literal(parent)})",
            "n": f"count_if({sql_in('leaf', subtrees[node])})",
        }
        for node, parent in parents.items()
    )
    return aggregate_rows(df.select(leaf.alias("leaf")), row_exprs)


def annotation_template(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the keys in ascending order, with a null integer column per field for manual annotation."""
    null_cols = (f"CAST(NULL AS INT) AS {quoted(field)}" for field in fields)
    return df.selectExpr(*map(quoted, keys), *null_cols).orderBy(*keys)
