"""Equi-join operators.

None of them uses a broadcast hint. Spark broadcasts a side when its estimated or measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise uses a sort-merge join.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import sql_and, quoted
from wardlens.operators.skew import Split, plan_split

_SALT, _DRAW = "_salt", "_draw"


def assemble_features(
    spine: DataFrame, tables: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join tables with at most one row per key onto the spine, reusing one partitioning for all joins.

    Columns already present in the result are skipped.
    """

    def join_table(joined: DataFrame, table: DataFrame) -> DataFrame:
        return joined.join(
            table.drop(*(set(joined.columns) & set(table.columns) - {key})), key, "left"
        )

    return reduce(join_table, tables, spine)


def spread_join(
    rows: DataFrame,
    partners: DataFrame,
    split: Split,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join on the split's keys, salting hot keys by a hash of ``split.order``.

    Only hot-key rows in ``partners`` are replicated, once per salt bucket of their key.
    """
    join_keys = [*split.keys, *also_on]
    if not split:
        return rows.join(partners, join_keys, how)
    replicated = partners.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), split.salts() - 1))
    )
    salted = rows.withColumn(_SALT, F.pmod(F.hash(split.order), split.salts()))
    return salted.join(replicated, [*join_keys, _SALT], how).drop(_SALT)


def salted_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and run a ``spread_join``, salting their rows by a hash of all columns.

    Detection requires a sampling pass. It is skipped when Spark will broadcast ``partners``, since there is no
    shuffle, and for streaming DataFrames, which can't be sampled.
    """
    if rows.isStreaming or will_be_broadcast(partners):
        return rows.join(partners, list(keys), how)
    hashed = rows.withColumn(_DRAW, F.hash(*map(quoted, rows.columns)))
    return spread_join(hashed, partners, plan_split(hashed, keys, _DRAW), how).drop(
        _DRAW
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality (``<=>``), keeping the left side's key columns."""
    right_aliases = {key: f"_partner_{key}" for key in keys}
    join_condition = sql_and(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())
