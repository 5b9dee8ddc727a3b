"""Harrell's concordance index, computed exactly without materializing pairs.

A comparable pair is an event and a row with a later time, or one censored at the same time. Rows are
partitioned into time blocks, and pairs within a block are counted by that block's task. Cross-block pairs
depend only on the order of the time blocks, and are counted by one task per risk block.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from wardlens.functions.expressions import as_aliased_columns, quoted
from wardlens.functions.numbers import is_finite
from wardlens.operators.quantiles import value_counts
from wardlens.operators.skew import BLOCK, Split, plan_array_split
from wardlens.operators.survival import BETWEEN_CUTS, with_time_slots
from wardlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

PAIR_COUNT_COLUMNS = ("concordant", "discordant", "tied")


def concordance(
    df: DataFrame, time: str, event: str, risk: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count comparable pairs in which the event has a higher (``concordant``), lower or equal finite risk.

    ``concordance`` is the fraction of concordant pairs, with ties counted as half. Counts are decimals because
    the pairs of a few billion rows overflow BIGINT. Groups without pairs may be absent from the result.
    """
    observations = df.selectExpr(
        *by,
        f"DOUBLE({quoted(time)}) AS time",
        f"{quoted(event)} != 1 AS censored",
        f"DOUBLE({quoted(risk)}) AS risk",
    )
    counts = value_counts(
        observations.dropna(subset=["time", "censored"]).filter(is_finite("risk"))
    )
    n_distinct = counts.count()
    time_split = plan_array_split(counts, "time", n_distinct)
    counts = with_time_slots(counts, time_split, "NOT censored").selectExpr(
        "*", "IF(censored, 0, n) AS events"
    )
    # Skip slots at cut points: they hold only tied events or only censored rows, so contain no comparable pairs.
    pair_counts = _count_pairs_per_block(
        counts.filter(f"part = {BETWEEN_CUTS}"), by, "slot"
    )
    if time_split:
        risk_blocks = _build_risk_blocks(
            counts, by, plan_array_split(counts, "risk", n_distinct)
        )
        pair_counts = pair_counts.unionByName(
            _count_pairs_per_block(risk_blocks, by, BLOCK)
        )
    return (
        pair_counts.groupBy(*by)
        .agg(
            *as_aliased_columns(
                {name: f"coalesce(sum({name}), 0)" for name in PAIR_COUNT_COLUMNS}
            )
        )
        .selectExpr(
            "*",
            "try_divide(concordant + DOUBLE(tied) / 2, concordant + discordant + tied) AS concordance",
        )
    )


def _build_risk_blocks(
    df: DataFrame, by: Sequence[str], risk_split: Split
) -> DataFrame:
    """Aggregate counts into risk blocks, using the slot number as the time.

    Each block gets up to two summary rows per slot, holding the totals of the lower- and higher-risk blocks.
    """
    counts = risk_split.assign(
        df.groupBy(*by, "slot", "risk").agg(
            *as_aliased_columns({"n": "sum(n)", "events": "sum(events)"})
        )
    )
    empty_grid = (
        df.select(*by, "slot")
        .distinct()
        .withColumn(BLOCK, F.explode(risk_split.all_blocks()))
    )
    padded = counts.unionByName(empty_grid, allowMissingColumns=True)
    block_totals = padded.groupBy(*by, "slot", BLOCK).agg(F.sum("n").alias("n"))
    preceding_window = Window.partitionBy(*by, "slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    other_block_totals = {
        "lower": F.sum("n").over(preceding_window.orderBy(BLOCK)),
        "higher": F.sum("n").over(preceding_window.orderBy(F.desc(BLOCK))),
    }
    summary_rows = (
        block_totals.withColumns(other_block_totals)
        .selectExpr(
            *by,
            "slot",
            BLOCK,
            "stack(2, DOUBLE('-inf'), lower, DOUBLE('inf'), higher) AS (risk, n)",
            "0L AS events",
        )
        .filter("n > 0")
    )
    return counts.unionByName(summary_rows).selectExpr(
        "*", "DOUBLE(slot) AS time", "false AS censored"
    )


def _count_pairs_per_block(
    counts: DataFrame, by: Sequence[str], block_col: str
) -> DataFrame:
    def count_block_pairs(key: tuple, table: pa.Table) -> pa.Table:
        pair_counts = count_pairs(
            *(
                table[name].to_numpy()
                for name in ("time", "censored", "risk", "n", "events")
            )
        )
        totals = {
            name: pa.array([Decimal(total)], pa.decimal128(38, 0))
            for name, total in zip(PAIR_COUNT_COLUMNS, pair_counts)
        }
        return pa.table(
            {**{name: pa.repeat(value, 1) for name, value in zip(by, key)}, **totals}
        )

    schema = StructType(
        [
            *(counts.schema[name] for name in by),
            *(StructField(name, DecimalType(38)) for name in PAIR_COUNT_COLUMNS),
        ]
    )
    return counts.groupBy(*by, block_col).applyInArrow(
        count_block_pairs, schema.toNullable()
    )


def count_pairs(
    time: np.ndarray,
    censored: np.ndarray,
    risk: np.ndarray,
    n: np.ndarray,
    events: np.ndarray,
) -> tuple[int, int, int]:
    """Count the concordant, discordant and tied pairs in one block.

    Each input row represents ``n`` observations, of which ``events`` are events.
    """
    # List each row twice, in descending time order: as a query weighted by its events, and as a candidate
    # weighted by n. Queries sort before tied candidates, so each query pairs with all preceding candidates.
    row_index = np.tile(np.arange(len(n)), 2)
    is_candidate = np.repeat([False, True], len(n))
    order = np.lexsort((is_candidate, ~censored[row_index], -time[row_index]))
    row_index = row_index[order]
    is_candidate = is_candidate[order]
    query_counts = events[row_index] * ~is_candidate
    candidate_counts = n[row_index] * is_candidate
    rank = np.unique(risk, return_inverse=True)[1][row_index]

    # The greater of two distinct ranks has a 1 at the most significant bit where they differ.
    concordant = 0
    for bit in range(int(rank.max()).bit_length()):
        is_set = (rank >> bit) & 1
        concordant += _count_pairs_within_groups(
            rank >> (bit + 1), query_counts * is_set, candidate_counts * (1 - is_set)
        )
    tied = _count_pairs_within_groups(rank, query_counts, candidate_counts)
    return (
        concordant,
        _count_pairs_within_groups(np.zeros_like(rank), query_counts, candidate_counts)
        - concordant
        - tied,
        tied,
    )


def _count_pairs_within_groups(
    group: np.ndarray, query_counts: np.ndarray, candidate_counts: np.ndarray
) -> int:
    order = np.argsort(group, kind="stable")
    group = group[order]
    query_counts = query_counts[order]
    candidate_counts = candidate_counts[order]
    prefix_sums = np.cumsum(candidate_counts) - candidate_counts
    match_counts = prefix_sums - prefix_sums[np.searchsorted(group, group)]
    may_overflow = int(query_counts.sum()) * int(candidate_counts.sum()) >= 2**63
    return int(
        np.dot(
            query_counts.astype(object) if may_overflow else query_counts, match_counts
        )
    )
