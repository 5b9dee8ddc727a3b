"""Cox proportional-hazards regression with Efron's method for ties.

Rows are partitioned by time into blocks of bounded size, then sorted and cached as matrices once. Each Newton step
takes two passes: the first aggregates every block to get the risk set contributed by later blocks, and the second
evaluates the events within each block. A heavily tied time is always a cut point, and events at cut points are
evaluated from the aggregates alone.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.distributions import chi_square_p
from wardlens.functions.expressions import as_aliased_columns, literal, quoted
from wardlens.models.design import Formula
from wardlens.models.effects import Fit, linear_predictor
from wardlens.models.efron import Pool, evaluate_block, evaluate_tied_events
from wardlens.models.newton import Evaluation, invert, maximise, solve
from wardlens.models.passes import (
    PACKED_DOUBLES_SCHEMA,
    ModelRows,
    Scaled,
    cached,
    decoded,
)
from wardlens.operators.concordance import concordance
from wardlens.operators.joins import salted_join
from wardlens.operators.ordered import agg_preceding, scan
from wardlens.operators.skew import get_max_array_rows, plan_array_split
from wardlens.operators.survival import (
    BETWEEN_CUTS,
    EVENTS_AT_CUT,
    PARTS_PER_BLOCK,
    risk_sets,
    with_time_slots,
)
from wardlens.session import register_pickle_by_value
from wardlens.sources.literals import create_literal_df

register_pickle_by_value(__name__)

GLOBAL_TERM = "global"

_BLOCK_SCHEMA = f"slot INT, {PACKED_DOUBLES_SCHEMA}"


@dataclass(frozen=True)
class CoxFit(Fit):
    """A fitted Cox model with likelihood-ratio, Wald and score tests of the null that all coefficients are 0."""

    lr_statistic: float | None = None
    wald_statistic: float | None = None
    score_statistic: float | None = None


def cox_regression(
    df: DataFrame, time: str, event: str, terms: Sequence[str]
) -> CoxFit:
    """Fit a Cox model for the 0/1 ``event`` on complete cases. A row is at risk up to and including its time."""
    rows, scaled = _prepare_complete_cases(df, time, event, terms)
    n_events = round(scaled.outcome_sum)
    if not n_events:
        return CoxFit(tuple(terms), scaled.n, n_events=0)

    evaluations = []
    with _cache_blocks(
        rows.withColumn("event", F.expr("IF(event = 1, 1D, NULL)")), scaled
    ) as blocks:

        def evaluate(beta: np.ndarray) -> Evaluation:
            evaluations.extend(blocks.evaluate(beta))
            return evaluations[-1]

        optimum = solve(maximise(np.zeros(len(terms)), n_events), evaluate)

    tests = {}
    if optimum:
        null_eval = evaluations[0]
        tests = {
            "lr_statistic": 2 * (optimum.value - null_eval.value),
            "wald_statistic": float(
                optimum.point @ evaluations[-1].information @ optimum.point
            ),
            "score_statistic": float(
                null_eval.score @ invert(null_eval.information)[0] @ null_eval.score
            ),
        }
    return CoxFit.at(
        optimum,
        np.diag(1 / scaled.scales),
        tuple(terms),
        scaled.n,
        n_events=n_events,
        **tests,
    )


def proportional_hazards_test(
    df: DataFrame, time: str, event: str, fit: CoxFit
) -> DataFrame:
    """Test for time-varying effects (Grambsch and Therneau, 1994), per ``term`` and jointly as ``global``.

    This is the score test for adding an interaction between a term and the Kaplan-Meier cumulative incidence just
    before each time. ``statistic`` and ``p_value`` are null if the fit didn't converge or the extended model is singular.
    """
    n_terms = len(fit.terms)
    term_indices = {term: [i] for i, term in enumerate(fit.terms)} | {
        GLOBAL_TERM: list(range(n_terms))
    }
    statistics = dict.fromkeys(term_indices)
    if fit.converged:
        rows, scaled = _prepare_complete_cases(df, time, event, fit.terms)
        with _cache_blocks(_events_as_incidence(rows), scaled) as blocks:
            beta = scaled.scales * [fit.estimates[term] for term in fit.terms]
            base, linear, quadratic = blocks.evaluate(beta, powers=(0, 1, 2))
        score = np.append(base.score, linear.score)
        information = np.block(
            [
                [base.information, linear.information],
                [linear.information, quadratic.information],
            ]
        )
        for term, indices in term_indices.items():
            selected = [*range(n_terms), *(n_terms + i for i in indices)]
            covariance, is_invertible = invert(information[np.ix_(selected, selected)])
            statistics[term] = (
                float(score[selected] @ covariance @ score[selected])
                if is_invertible
                else None
            )
    tests = [
        (term, len(indices), statistics[term]) for term, indices in term_indices.items()
    ]
    tests_df = create_literal_df(
        df.sparkSession, tests, "term STRING, df INT, statistic DOUBLE"
    )
    return tests_df.withColumn("p_value", chi_square_p("statistic", "df"))


def _prepare_complete_cases(
    df: DataFrame, time: str, event: str, terms: Sequence[str]
) -> tuple[DataFrame, Scaled]:
    aliases = {f"x{i}": term for i, term in enumerate(terms)}
    cast_exprs = {
        name: f"DOUBLE({quoted(column)})"
        for name, column in {"time": time, "event": event, **aliases}.items()
    }
    rows = df.select(*as_aliased_columns(cast_exprs)).dropna()
    return rows, ModelRows(rows, {event: Formula("event", list(aliases))}).scaled[event]


def _events_as_incidence(rows: DataFrame) -> DataFrame:
    """Replace ``event`` with the cumulative incidence (1 - survival) just before its time, or null if censored."""
    survival_df = scan(
        risk_sets(rows, "time", "event", []),
        [],
        "time",
        {"left": agg_preceding(F.product, "1 - n_event / n_risk")},
    )
    joined_df = salted_join(rows, survival_df.select("time", "left"), ["time"])
    return joined_df.withColumn(
        "event", F.expr("IF(event = 1, 1 - coalesce(left, 1), NULL)")
    ).select(*rows.columns)


@dataclass(frozen=True)
class _SurvivalBlocks:
    """Matrices of times, events and standardized terms by slot. Only slots at a cut point may have several matrices."""

    frame: DataFrame
    has_cuts: bool

    def evaluate(
        self, beta: np.ndarray, powers: Sequence[int] = (1,)
    ) -> list[Evaluation]:
        """Evaluate the partial likelihood once per power, weighting each event time by ``event ** power``."""
        n_terms, powers = len(beta), np.array(powers)
        totals = np.zeros((len(powers), 1 + n_terms + n_terms**2))
        later_risk_sets = {}
        risk_set = None

        def aggregate_block(
            slot: int, time: np.ndarray, event: np.ndarray, x: np.ndarray
        ) -> np.ndarray:
            return np.append(event[0], Pool.of(x, beta).packed())

        def evaluate_block_events(
            slot: int, time: np.ndarray, event: np.ndarray, x: np.ndarray
        ) -> np.ndarray:
            weights_by_power = (
                np.where(np.isnan(event), np.nan, event**power) for power in powers
            )
            return np.array(
                [
                    evaluate_block(
                        time, weights, x, beta, later_risk_sets.get(slot)
                    ).packed()
                    for weights in weights_by_power
                ]
            )

        aggregates_desc = sorted(
            _map_blocks(self.frame, n_terms, aggregate_block) if self.has_cuts else (),
            key=lambda block: -block[0],
        )
        with np.errstate(all="ignore"):
            for slot, aggregates in groupby(aggregates_desc, lambda block: block[0]):
                slot_aggregate = None
                for _, packed in aggregates:
                    slot_aggregate = Pool.unpack(packed[1:], n_terms).joined(
                        slot_aggregate
                    )
                if slot % PARTS_PER_BLOCK == EVENTS_AT_CUT:
                    totals += np.outer(
                        packed[0] ** powers,
                        evaluate_tied_events(slot_aggregate, risk_set).packed(),
                    )
                later_risk_sets[slot], risk_set = risk_set, slot_aggregate.joined(
                    risk_set
                )
            for _, contribution in _map_blocks(
                self.frame.filter(f"slot % {PARTS_PER_BLOCK} = {BETWEEN_CUTS}"),
                n_terms,
                evaluate_block_events,
            ):
                totals += contribution.reshape(totals.shape)
        return list(map(Evaluation.unpack, totals))


@contextmanager
def _cache_blocks(rows: DataFrame, scaled: Scaled) -> Iterator[_SurvivalBlocks]:
    """Pack rows into matrices by time slot and cache them. ``event`` must be null for censored rows."""
    columns = rows.columns
    max_rows = get_max_array_rows(rows.sparkSession, scaled.n)
    split_plan = plan_array_split(rows, "time", scaled.n)

    def build_block(chunks: list[np.ndarray]) -> pa.RecordBatch:
        column_data = np.hstack(chunks)
        column_data[3:] = scaled.standardized(column_data[3:].T).T
        return pa.record_batch(
            {
                "slot": column_data[0, :1].astype("int32"),
                "doubles": [column_data[1:].tobytes()],
            }
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            column_data = np.stack(
                [
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("slot", *columns)
                ]
            )
            for chunk in np.hsplit(
                column_data, np.flatnonzero(np.diff(column_data[0])) + 1
            ):
                slot = chunk[0, 0]
                is_full = sum(buffered.shape[1] for buffered in buffer) >= max_rows
                if buffer and (
                    slot != buffer[0][0, 0]
                    or (is_full and slot % PARTS_PER_BLOCK != BETWEEN_CUTS)
                ):
                    yield build_block(buffer)
                    buffer = []
                buffer.append(chunk)
        if buffer:
            yield build_block(buffer)

    salt = F.when(F.col("part") == BETWEEN_CUTS, 0).otherwise(F.xxhash64(*columns))
    slotted_df = with_time_slots(rows, split_plan, "event IS NOT NULL")
    partitioned_df = slotted_df.repartitionByRange(
        math.ceil(scaled.n / max_rows), "slot", salt
    )
    with cached(
        partitioned_df.sortWithinPartitions("slot", F.desc("time"), "event").mapInArrow(
            pack_blocks, _BLOCK_SCHEMA
        )
    ) as blocks_df:
        yield _SurvivalBlocks(blocks_df, bool(split_plan.cuts))


def _map_blocks(
    blocks_df: DataFrame, n_terms: int, func: Callable[..., np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Apply ``func`` to each block's slot, times, events and terms, and collect the small result arrays."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = zip(
                batch["slot"].to_pylist(),
                (values.reshape(n_terms + 2, -1) for values in decoded(batch)),
            )
            with np.errstate(all="ignore"):
                results = [
                    func(slot, *matrix[:2], matrix[2:].T).tobytes()
                    for slot, matrix in matrices
                ]
            yield batch.set_column(1, "doubles", pa.array(results, pa.binary()))

    results = blocks_df.mapInArrow(map_batches, _BLOCK_SCHEMA).toArrow()
    return zip(results["slot"].to_pylist(), decoded(results))


def cox_summary(df: DataFrame, time: str, event: str, fit: CoxFit) -> DataFrame:
    """Summarize a fit on ``df`` in one row: row and event counts, three global tests with p-values, and concordance."""
    tests = {}
    for test in ("lr", "wald", "score"):
        statistic = f"DOUBLE({literal(getattr(fit, f'{test}_statistic'))})"
        tests |= {
            f"{test}_statistic": statistic,
            f"{test}_p": chi_square_p(statistic, str(len(fit.terms))),
        }
    concordance_df = concordance(
        df.withColumn("_risk", linear_predictor(fit.estimates)), time, event, "_risk"
    )
    return concordance_df.select(
        *as_aliased_columns(
            {"n": f"{fit.n}L", "n_events": f"{fit.n_events}L", **tests}
        ),
        "concordance",
    )
