"""Label, order and round the analysis results for publication."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.categories import recode
from wardlens.functions.numbers import round_to
from wardlens.functions.text import format_interval
from wardlens.models.counts import LOG_SIZE
from wardlens.models.effects import INTERCEPT, effect_table
from wardlens.operators.reshape import union_by_name
from wardlens.operators.table_one import format_table_one
from wardlens.plans.analysis.adjusted import EXPOSURE, TERM_LABELS
from wardlens.plans.analysis.captions import HEADINGS, LABELS, OUTLINES
from wardlens.plans.analysis.crude import CUTOFFS
from wardlens.plans.analysis.descriptive import LAYOUTS
from wardlens.plans.cohort.columns import LENGTHS_OF_STAY
from wardlens.plans.concepts.stays import DEATH_FLAGS
from wardlens.sources.files import write_text_file
from wardlens.sources.literals import create_literal_df
from wardlens.sources.markdown import PrintedTable, to_markdown
from wardlens.sources.store import Store

DOCUMENT = "report.md"

ReportRenderer = Callable[[DataFrame], Iterator[PrintedTable]]

_STRATUM_COLUMNS = ("overall", "first_group", "second_group")


class EffectTable(NamedTuple):
    """Display settings for one effect table: ordered row labels keyed by (outcome, term), and decimal precision."""

    analysis: str
    caption: str
    rows: Mapping[tuple[str, str], str]
    digits: int = 2
    p_digits: int | None = 5


def _get_term_labels(outcome: str, *constant_terms: str) -> dict[tuple[str, str], str]:
    labels = {
        INTERCEPT: "Intercept",
        LOG_SIZE: "Size of the count model",
        **TERM_LABELS,
    }
    return {(outcome, term): labels[term] for term in (*constant_terms, *TERM_LABELS)}


_OUTCOME_LABELS = {
    (outcome, EXPOSURE): LABELS[outcome] for outcome in (*DEATH_FLAGS, *LENGTHS_OF_STAY)
}
_CUTOFF_LABELS = {
    ("death_icu", f"hypero2_{cutoff}"): f"Time-weighted PaO2 above {cutoff} mmHg"
    for cutoff in CUTOFFS
}

EFFECT_TABLES = (
    EffectTable(
        "crude_odds_ratios",
        "Unadjusted odds ratios of high oxygen",
        _OUTCOME_LABELS,
        p_digits=None,
    ),
    EffectTable(
        "mortality_models",
        f"{LABELS['death_icu']}: odds ratios",
        _get_term_labels("death_icu"),
        p_digits=3,
    ),
    *(
        EffectTable(
            "mortality_models",
            f"{LABELS[outcome]}: odds ratios",
            _get_term_labels(outcome, INTERCEPT),
        )
        for outcome in ("death_hosp", "death_thirtydays")
    ),
    *(
        EffectTable(
            "stay_length_models",
            f"{LABELS[outcome]}: mean ratios",
            _get_term_labels(outcome, INTERCEPT, LOG_SIZE),
            p_digits=3,
        )
        for outcome in LENGTHS_OF_STAY
    ),
    EffectTable(
        "cox_model",
        f"{LABELS['death_icu']}: hazard ratios",
        _get_term_labels("death_icu"),
    ),
    EffectTable(
        "cutoff_sweep_crude",
        "Other cutoffs: unadjusted odds ratios of ICU death",
        _CUTOFF_LABELS,
        3,
        3,
    ),
    EffectTable(
        "cutoff_sweep_adjusted",
        "Other cutoffs: adjusted odds ratios of ICU death",
        _CUTOFF_LABELS,
    ),
)


def format_descriptive_table(name: str, table: DataFrame) -> DataFrame:
    """Format a descriptive table with one column per stratum, adding ``position``, ``section`` and ``label``."""
    variables = [
        (None, "n"),
        *(
            (title, variable)
            for title, section_vars in OUTLINES[name].sections
            for variable in section_vars
        ),
    ]
    outline = [
        (index, title, variable, LABELS[variable])
        for index, (title, variable) in enumerate(variables)
    ]
    outline = create_literal_df(
        table.sparkSession,
        outline,
        "place INT, section STRING, variable STRING, label STRING",
    )
    strata = list(_get_stratum_columns(name))
    position = F.row_number().over(Window.orderBy("place", "level")).alias("position")
    formatted_df = format_table_one(table, strata).join(outline, "variable")
    return formatted_df.select(
        position, "section", "variable", "level", "label", *strata, "p"
    )


def descriptive_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Format and union the five descriptive tables, using shared column names for their strata."""
    combined_df = union_by_name(
        format_descriptive_table(name, tables[name])
        .withColumnsRenamed(_get_stratum_columns(name))
        .withColumn("table_name", F.lit(name))
        for name in LAYOUTS
    )
    return combined_df.select("table_name", *combined_df.drop("table_name").columns)


def effect_report(analyses: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rows of all ``EFFECT_TABLES``, rounded for display. Failed fits keep their rows with null estimates."""
    return union_by_name(
        _rounded_effects(table, analyses[table.analysis]) for table in EFFECT_TABLES
    )


def crude_effect_table(odds_ratios: DataFrame) -> DataFrame:
    """Label and round the unadjusted odds ratios for a forest plot."""
    return effect_table(
        odds_ratios,
        {outcome: label for (outcome, _), label in _OUTCOME_LABELS.items()},
        "outcome",
    )


def descriptive_pages(report: DataFrame) -> Iterator[PrintedTable]:
    """Yield a ``PrintedTable`` for each table in a ``descriptive_report``."""
    rows = report.orderBy("position").collect()
    for name in LAYOUTS:
        headings = {
            column: HEADINGS[stratum]
            for stratum, column in _get_stratum_columns(name).items()
        }
        lines = [
            (
                row.section,
                _row_label(row.label, row.level),
                *(row[column] for column in headings),
                row.p,
            )
            for row in rows
            if row.table_name == name
        ]
        yield PrintedTable(OUTLINES[name].caption, ["", *headings.values(), "p"], lines)


def effect_pages(report: DataFrame) -> Iterator[PrintedTable]:
    """Yield the formatted tables of an ``effect_report``. A p-value that rounds to 0 shows as a bound, e.g. <0.001."""
    rows_by_key = {row[:3]: row for row in report.collect()}
    for table in EFFECT_TABLES:
        lines = []
        for key, label in table.rows.items():
            ratio, ci_95, p_value = rows_by_key[table.analysis, *key][-3:]
            p_text = _format_decimal(p_value, table.p_digits)
            lines.append(
                (
                    None,
                    label,
                    _format_decimal(ratio, table.digits),
                    ci_95,
                    f"<{p_text[:-1]}1" if p_value == 0 else p_text,
                )
            )
        yield PrintedTable(table.caption, ["", "Ratio", "95% CI", "p"], lines)


def store_report(
    store: Store, name: str, report: DataFrame, renderer: ReportRenderer
) -> DataFrame:
    """Overwrite a report table and its Markdown rendering, ``<name>_md``, in a single commit."""
    with store.commit(name) as commit:
        stored_df = commit.replace(name, report)
        write_text_file(
            store.spark,
            f"{commit.folder(f'{name}_md')}/{DOCUMENT}",
            to_markdown(renderer(stored_df)),
        )
    return stored_df


def render_markdown_report(store: Store) -> str:
    """Render all manuscript tables as Markdown from the stored outcome analysis results."""
    results = {
        name: store.read(name)
        for name in {*LAYOUTS, *(table.analysis for table in EFFECT_TABLES)}
    }
    return to_markdown(
        [
            *descriptive_pages(descriptive_report(results)),
            *effect_pages(effect_report(results)),
        ]
    )


def _get_stratum_columns(name: str) -> dict[str, str]:
    """Map each stratum of a descriptive table to its shared column name."""
    layout = LAYOUTS[name]
    return {
        stratum: column
        for stratum, column in zip([layout.overall, *layout.groups], _STRATUM_COLUMNS)
        if stratum
    }


def _rounded_effects(table: EffectTable, effects: DataFrame) -> DataFrame:
    term_sql = (
        "'hypero2_' || cutoff" if "cutoff" in effects.columns else f"'{EXPOSURE}'"
    )
    defaults = {"outcome": F.lit("death_icu"), "term": F.expr(term_sql)}
    effects = effects.withColumns(
        {name: value for name, value in defaults.items() if name not in effects.columns}
    )
    positions = {" ".join(key): position for position, key in enumerate(table.rows, 1)}
    p_value = (
        round_to("p_value", table.p_digits, half_even=True)
        if table.p_digits
        else F.lit(None).cast("double")
    )
    return effects.select(
        F.lit(table.analysis).alias("analysis"),
        "outcome",
        "term",
        recode("outcome || ' ' || term", positions, keep_unmatched=False).alias(
            "position"
        ),
        round_to("ratio", table.digits, half_even=True).alias("ratio"),
        format_interval("low", "high", table.digits).alias("ci_95"),
        p_value.alias("p_value"),
    ).filter("position IS NOT NULL")


def _row_label(label: str, level: str | None) -> str:
    return label if level in (None, "1") else f"{label} ({level})"


def _format_decimal(number: float | None, digits: int) -> str | None:
    return None if number is None else f"{number:.{digits}f}"
