"""Mark columns as continuous or categorical in column metadata, which is preserved in Parquet.

Cardinality is unbounded, so the metadata stores only the baseline level. The others are derived from the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.categories import recode
from wardlens.functions.expressions import as_aliased_columns, literal, sql_in, quoted
from wardlens.operators.joins import salted_join
from wardlens.operators.reshape import to_long
from wardlens.sources.scratch import pin

CONTINUOUS = "continuous"
CATEGORICAL = "categorical"


def declare_kinds(
    df: DataFrame,
    continuous: Sequence[str],
    categorical: Sequence[str],
    baselines: Mapping[str, object] | None = None,
) -> DataFrame:
    """Set each column's ``kind`` metadata, plus ``baseline`` for string and integer categoricals that aren't all null.

    The baseline is the level given in ``baselines`` if it occurs in the data, otherwise the minimum value.
    """
    baseline_exprs = {name: f"min({quoted(name)})" for name in categorical}
    for name, level in (baselines or {}).items():
        baseline_exprs[name] = (
            f"IF(bool_or({quoted(name)} = {literal(level)}), {literal(level)}, {baseline_exprs[name]})"
        )
    metadata = {name: {"kind": CONTINUOUS} for name in continuous}
    for name, baseline in zip(
        baseline_exprs,
        (
            df.agg(*as_aliased_columns(baseline_exprs)).collect()[0]
            if baseline_exprs
            else ()
        ),
    ):
        metadata[name] = {
            "kind": CATEGORICAL,
            **({} if baseline is None else {"baseline": baseline}),
        }
    return df.select(
        *(
            (
                F.col(name).alias(name, metadata=metadata[name])
                if name in metadata
                else name
            )
            for name in df.columns
        )
    )


def category_levels(df: DataFrame) -> DataFrame:
    """Return one row per declared categorical ``variable`` and ``level``, with its 1-based ``position``.

    The baseline comes first, then the other levels in ascending order. Levels are sorted and numbered per
    range partition, so no single task has to process all levels of a variable.
    """
    fields = [df.schema[name] for name in select_columns(df, CATEGORICAL)]
    baselines = {field.name: str(field.metadata.get("baseline")) for field in fields}
    is_numeric = sql_in(
        "variable",
        (field.name for field in fields if field.dataType.simpleString() != "string"),
    )
    sort_keys = {
        "follows": F.col("value") != recode("variable", baselines),
        "number": f"IF({is_numeric}, try_cast(value AS BIGINT), NULL)",
        "level": "value",
    }
    distinct_levels = (
        to_long(df, [], list(baselines), "string")
        .dropna()
        .distinct()
        .select("variable", *as_aliased_columns(sort_keys))
    )
    levels = pin(
        distinct_levels.repartitionByRange("variable", *sort_keys).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_offset = F.sum("count").over(
        Window.partitionBy("variable").orderBy("range")
    ) - F.col("count")
    offsets = (
        levels.groupBy("variable", "range")
        .count()
        .withColumn("earlier", partition_offset)
    )
    position = F.col("earlier") + F.row_number().over(
        Window.partitionBy("variable", "range").orderBy(*sort_keys)
    )
    return levels.join(offsets, ["variable", "range"]).select(
        "variable", "level", position.alias("position")
    )


def select_columns(
    df: DataFrame,
    kind: str | None = None,
    prefix: str = "",
    between: tuple[str, str] | None = None,
) -> list[str]:
    """Return column names filtered by declared kind, name prefix and the inclusive column range ``between``."""
    fields = df.schema.fields
    if between:
        fields = fields[df.columns.index(between[0]) : df.columns.index(between[1]) + 1]
    return [
        f.name
        for f in fields
        if f.name.startswith(prefix) and kind in (None, f.metadata.get("kind"))
    ]


def cast_to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` as doubles, ordinal-encoding declared categorical columns by level position."""
    encoded = df.select(*map(quoted, columns))
    categorical = select_columns(encoded, CATEGORICAL)
    levels = category_levels(encoded) if categorical else None
    for name in categorical:
        column_levels = levels.filter(F.col("variable") == name)
        positions = column_levels.select(
            F.col("level").cast(df.schema[name].dataType).alias(name),
            F.expr("position AS _number"),
        )
        encoded = (
            salted_join(encoded, positions, [name], "left")
            .drop(name)
            .withColumnRenamed("_number", name)
        )
    return encoded.select(
        *as_aliased_columns({name: f"DOUBLE({quoted(name)})" for name in columns})
    )
