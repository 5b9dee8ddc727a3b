"""Survival curves and the log-rank test.

``time`` is the follow-up time. A row is an observed event if ``event`` is 1, and is censored otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.distributions import Z_95, chi_square_p
from wardlens.functions.expressions import as_aliased_columns, literal, sql_in, quoted
from wardlens.operators.ordered import (
    agg_reverse_cumulative,
    row_number,
    scan,
    agg_cumulative,
)
from wardlens.operators.reshape import aggregate_rows
from wardlens.operators.skew import BLOCK, Split, plan_split

PARTS_PER_BLOCK = 3
EVENTS_AT_CUT, CENSORED_AT_CUT, BETWEEN_CUTS = range(PARTS_PER_BLOCK)


def risk_sets(
    df: DataFrame, time: str, event: str, by: Sequence[str], split: Split | None = None
) -> DataFrame:
    """Return ``n_event``, ``n_censor`` and ``n_risk`` (follow-up ends at or after that time) per group and time."""
    valid_df = df.dropna(subset=[time, event])
    if split is None:
        split = plan_split(valid_df, by, time)
    aggs = {
        "n_event": f"count_if({quoted(event)} = 1)",
        "n_censor": f"count_if({quoted(event)} != 1)",
    }
    counts_df = valid_df.groupBy(*by, time).agg(*as_aliased_columns(aggs))
    return scan(
        counts_df,
        by,
        time,
        {"n_risk": agg_reverse_cumulative(F.sum, "n_event + n_censor")},
        split,
    )


def kaplan_meier(df: DataFrame, time: str, event: str, by: Sequence[str]) -> DataFrame:
    """Extend ``risk_sets`` with a 1-based ``step``, ``survival``, Greenwood's ``std_error`` and a log-scale 95% CI.

    ``std_error``, ``low`` and ``high`` are null once survival reaches 0.
    """
    split = plan_split(df, by, time)
    window_aggs = {
        "step": row_number(),
        "survival": agg_cumulative(F.product, "1 - n_event / n_risk"),
        "_greenwood": agg_cumulative(
            F.sum, "try_divide(n_event / n_risk, n_risk - n_event)"
        ),
    }
    return (
        scan(risk_sets(df, time, event, by, split), by, time, window_aggs, split)
        .selectExpr(
            "*",
            "IF(survival > 0, survival * sqrt(_greenwood), NULL) AS std_error",
            f"IF(survival > 0, survival * exp(-{Z_95} * sqrt(_greenwood)), NULL) AS low",
            f"IF(survival > 0, least(survival * exp({Z_95} * sqrt(_greenwood)), 1), NULL) AS high",
        )
        .drop("_greenwood")
    )


def survival_at(
    df: DataFrame, time: str, event: str, by: Sequence[str], times: Sequence[float]
) -> DataFrame:
    """Return group size ``n``, ``n_risk``, cumulative ``n_events`` and ``survival`` per group and time point ``at``."""
    # Ordering after the last requested time doesn't affect the result, so collapse later times into one step.
    capped_time = F.expr(
        f"IF({quoted(time)} > {max(times)}, {max(times) + 1}, {quoted(time)})"
    )
    risk_df = risk_sets(
        df.select(*by, capped_time.alias("_end"), event), "_end", event, by
    )
    aggs = {
        "n": "sum(n_event + n_censor)",
        "n_risk": "sum(IF(_end >= at, n_event + n_censor, 0))",
        "n_events": "sum(IF(_end <= at, n_event, 0))",
        "survival": F.product(F.expr("IF(_end <= at, 1 - n_event / n_risk, 1)")),
    }
    return (
        risk_df.withColumn("at", F.explode(F.lit(list(times))))
        .groupBy(*by, "at")
        .agg(*as_aliased_columns(aggs))
    )


def number_at_risk(
    df: DataFrame, time: str, by: str, groups: Sequence[object], times: Sequence[float]
) -> DataFrame:
    """Return ``n_risk``, the number of rows whose follow-up ends at or after ``at``, per group and time point."""
    row_exprs = (
        {
            by: group,
            "at": at,
            "n_risk": f"count_if({quoted(by)} = {group} AND {quoted(time)} >= {at})",
        }
        for group in map(literal, groups)
        for at in map(literal, times)
    )
    return aggregate_rows(df, row_exprs)


def log_rank(
    df: DataFrame, time: str, event: str, by: str, groups: Sequence[object]
) -> DataFrame:
    """Run a one-vs-rest log-rank test for each group. With two groups, both rows report the same test.

    Returns one row per group: ``n``, ``observed`` and ``expected`` events, ``variance``, ``chi_square``, ``p_value``.
    """
    pooled_df = (
        df.dropna(subset=[time, event])
        .filter(sql_in(quoted(by), groups))
        .selectExpr(
            f"{quoted(time)} AS time",
            f"{quoted(event)} = 1 AS died",
            f"{quoted(by)} AS member",
        )
        .withColumn("tested", F.explode(F.lit(list(groups))))
    )
    aggs = {
        "ends": "count(*)",
        "deaths": "count_if(died)",
        "own_ends": "count_if(member = tested)",
        "own_deaths": "count_if(died AND member = tested)",
    }
    counts_df = pooled_df.groupBy("tested", "time").agg(*as_aliased_columns(aggs))
    risk_aggs = {
        "risk": agg_reverse_cumulative(F.sum, "ends"),
        "own_risk": agg_reverse_cumulative(F.sum, "own_ends"),
    }
    counts_df = scan(
        counts_df,
        ["tested"],
        "time",
        risk_aggs,
        plan_split(pooled_df, ["tested"], "time"),
    )
    terms = {
        "n": "own_ends",
        "observed": "own_deaths",
        "expected": "deaths * (own_risk / risk)",
        "variance": "deaths * (own_risk / risk) * (1 - own_risk / risk) * try_divide(risk - deaths, risk - 1)",
    }

    def build_group_aggs(group: str) -> dict[str, str]:
        return {
            name: f"coalesce(sum(IF(tested = {group}, {term}, NULL)), 0)"
            for name, term in terms.items()
        }

    return (
        aggregate_rows(
            counts_df,
            ({by: group, **build_group_aggs(group)} for group in map(literal, groups)),
        )
        .selectExpr(
            "*", "try_divide(pow(observed - expected, 2), variance) AS chi_square"
        )
        .withColumn("p_value", chi_square_p("chi_square", "1"))
    )


def with_time_slots(df: DataFrame, split: Split, is_event: str) -> DataFrame:
    """Add ``part`` and ``slot``, given a split of all rows by time. A row survives past all events in lower slots.

    Each block has three parts, one slot each, in time order: events at its cut point, rows censored at its cut
    point, and all other rows. A heavily tied time is always a cut point, so only the first two can be very large.
    """
    cut_part = F.when(F.expr(is_event), EVENTS_AT_CUT).otherwise(CENSORED_AT_CUT)
    parts_df = split.assign(df).withColumn(
        "part", F.when(split.is_at_cut(), cut_part).otherwise(BETWEEN_CUTS)
    )
    return parts_df.withColumn(
        "slot", F.col(BLOCK) * PARTS_PER_BLOCK + F.col("part")
    ).drop(BLOCK)
