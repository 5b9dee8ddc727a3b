"""Build per-entity feature columns from event rows."""

import re
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import as_aliased_columns, literal, sql_in, quoted


def pivot_measurements(
    item: str, column_specs: Mapping[str, tuple[object, str]], agg_func: str = "max"
) -> list[Column]:
    """Build aggregate expressions that pivot one row per item into one column per item.

    ``column_specs`` maps each output column to an item code and a SQL expression over that item's rows.
    ``agg_func`` combines the values when an item occurs more than once.
    """
    return as_aliased_columns(
        {
            name: f"{agg_func}(IF({quoted(item)} = {literal(code)}, {value}, NULL))"
            for name, (code, value) in column_specs.items()
        }
    )


def first_measurement(
    events: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Return the earliest numeric value per key, ignoring null times and values. Ties resolve to the largest value."""
    earliest = f"-min(struct({quoted(time)}, -{quoted(value)} AS negated)).negated"
    return (
        events.dropna(subset=[time, value])
        .groupBy(*keys)
        .agg(*as_aliased_columns({value: earliest}))
    )


def code_flags(code: str, code_sets: Mapping[str, Collection[str]]) -> list[Column]:
    """Build one aggregate flag per code set: 1 if any row in the group has a code in the set, otherwise 0."""
    return as_aliased_columns(
        {
            name: f"max(IF({sql_in(quoted(code), codes)}, 1, 0))"
            for name, codes in code_sets.items()
        }
    )


def with_total_score(
    df: DataFrame, components: Mapping[str, Column], total_col: str
) -> DataFrame:
    """Add a column for each score component and one for their total, which treats nulls as 0."""
    total_expr = " + ".join(f"coalesce({quoted(name)}, 0)" for name in components)
    return df.withColumns(dict(components)).withColumn(total_col, F.expr(total_expr))


class ReportField(NamedTuple):
    """A ``label: entry`` report line. The ``form`` regex must match the whole entry; capture group 1 is the value."""

    label: str
    form: str
    type: str


def extract_fields(
    df: DataFrame, text: str, fields: Mapping[str, ReportField]
) -> DataFrame:
    """Add one typed column per field, parsed from the first line that starts with its label, ignoring ASCII case.

    The field is null if there is no such line or its trimmed entry doesn't match the ``form`` regex.
    """
    label_pattern = "|".join(
        sorted({re.escape(field.label) for field in fields.values()})
    )
    # Extract the labelled lines in one pass, so each field searches those lines instead of the full text.
    lines = F.regexp_extract_all(
        F.concat(F.lit("\n"), text), F.lit(rf"[\r\n]((?i:{label_pattern}):[^\r\n]*)"), 1
    )

    def parse_field(field: ReportField) -> Column:
        entry = F.trim(
            F.regexp_extract(
                "_lines", rf"(?i)(?:\A|\n){re.escape(field.label)}:([^\n]*)", 1
            )
        )
        return F.nullif(
            F.regexp_extract(entry, rf"(?s)\A(?:{field.form})\z", 1), F.lit("")
        ).try_cast(field.type)

    field_columns = {name: parse_field(field) for name, field in fields.items()}
    return (
        df.withColumn("_lines", F.array_join(lines, "\n"))
        .withColumns(field_columns)
        .drop("_lines")
    )
