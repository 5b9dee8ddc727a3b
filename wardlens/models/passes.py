"""Repeated distributed aggregations over model training data.

Each Arrow batch is converted to a matrix once and cached as a single binary value. Later passes read
whole matrices, which avoids converting every row again.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.functions.expressions import quoted
from wardlens.models.design import Formula
from wardlens.models.newton import Evaluation
from wardlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Above this many partitions, partial sums are reduced in a second stage before being collected to the driver.
MAX_COLLECTED_SUMS = 64

PACKED_DOUBLES_SCHEMA = "doubles BINARY"

_SUMS_PER_COLUMN = 5
# Clip standardized values to avoid overflow when squaring. A row's influence on the fit saturates,
# to machine precision, well below this bound.
MAX_MAGNITUDE = 1e60

Likelihood = Callable[[np.ndarray, np.ndarray, np.ndarray], Evaluation]


class Scaled(NamedTuple):
    """Column indices and standardization parameters for a formula's complete cases."""

    columns: list[int]
    n: int
    outcome_sum: float
    centres: np.ndarray
    scales: np.ndarray

    @staticmethod
    def sums(values: np.ndarray) -> np.ndarray:
        """Compute the partial sums for ``from_sums`` from the complete cases of one matrix."""
        n, totals, locations, n_deviations, log_spreads = sums = np.zeros(
            (_SUMS_PER_COLUMN, len(values))
        )
        for i, column in enumerate(values if values.size else ()):
            median = np.median(column)
            n[i], totals[i], locations[i] = (
                len(column),
                column.sum(),
                len(column) * np.arcsinh(median),
            )
            if len(deviations := np.abs(column[column != median] - median)):
                n_deviations[i], log_spreads[i] = len(deviations), len(
                    deviations
                ) * np.median(np.log(deviations))
        return sums.ravel()

    @classmethod
    def from_sums(cls, columns: list[int], sums: np.ndarray) -> "Scaled":
        """Estimate centres (median) and scales (median nonzero absolute deviation, 1 for a binary column).

        Both are averaged across matrices on a logarithmic scale for robustness to extreme outliers. Their
        precision affects only the optimizer's steps, not the final fit.
        """
        n, totals, locations, n_deviations, log_spreads = sums.reshape(
            _SUMS_PER_COLUMN, -1
        )
        centres = np.sinh(locations / np.maximum(n, 1))
        scales = np.where(
            n_deviations > 0,
            np.exp(log_spreads / np.maximum(n_deviations, 1)),
            np.maximum(np.abs(centres), 1),
        )
        return cls(columns, int(n[0]), float(totals[0]), centres[1:], scales[1:])

    def standardized(self, terms: np.ndarray) -> np.ndarray:
        """Centre, scale and clip a matrix of terms with one row per observation."""
        return ((terms - self.centres) / self.scales).clip(
            -MAX_MAGNITUDE, MAX_MAGNITUDE
        )

    def arrays(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outcome vector and the standardized design matrix, with a leading intercept column."""
        values = _select_complete_cases(matrix, self.columns).T
        outcome = values[:, 0].copy()
        values[:, 0], values[:, 1:] = 1, self.standardized(values[:, 1:])
        return outcome, values

    def unscaling(self) -> np.ndarray:
        """Return the matrix that maps coefficients fitted on ``arrays`` back to the original scale."""
        matrix = np.diag([1, *(1 / self.scales)])
        matrix[0, 1:] = -self.centres / self.scales
        return matrix


class ModelRows:
    """Input data for a set of formulas, stored as a DataFrame of matrices of shape (columns, observations)."""

    def __init__(self, df: DataFrame, formulas: Mapping[Hashable, Formula]):
        names_by_model = {
            model: (formula.outcome, *formula.terms)
            for model, formula in formulas.items()
        }
        input_columns = list(
            dict.fromkeys(chain.from_iterable(names_by_model.values()))
        )
        self._columns = {
            model: [input_columns.index(name) for name in names]
            for model, names in names_by_model.items()
        }
        self._shape = (len(input_columns), -1)
        self.matrices = df.selectExpr(
            *(f"DOUBLE({quoted(name)})" for name in input_columns)
        ).mapInArrow(_pack_matrices, PACKED_DOUBLES_SCHEMA)

    @cached_property
    def scaled(self) -> dict[Hashable, Scaled]:
        """Standardization parameters for each formula's complete cases, computed in one pass."""
        columns = self._columns

        def compute_scaling_sums(matrix: np.ndarray) -> Iterator[np.ndarray]:
            return (
                Scaled.sums(_select_complete_cases(matrix, indices))
                for indices in columns.values()
            )

        sums = self.total(
            compute_scaling_sums,
            [_SUMS_PER_COLUMN * len(indices) for indices in columns.values()],
        )
        return {
            model: Scaled.from_sums(columns[model], model_sums)
            for model, model_sums in zip(columns, sums)
        }

    def evaluate(
        self, likelihood: Likelihood, points: Mapping[tuple, np.ndarray]
    ) -> dict[tuple, Evaluation]:
        """Evaluate a likelihood at multiple points in one pass. Each point's key starts with its formula's key."""
        scalers = {key[0]: self.scaled[key[0]] for key in points}

        def evaluate_matrix(matrix: np.ndarray) -> list[np.ndarray]:
            arrays = {model: scaler.arrays(matrix) for model, scaler in scalers.items()}
            return [
                likelihood(*arrays[key[0]], point).packed()
                for key, point in points.items()
            ]

        sums = self.total(
            evaluate_matrix,
            [1 + len(point) + len(point) ** 2 for point in points.values()],
        )
        return dict(zip(points, map(Evaluation.unpack, sums)))

    def total(
        self, map_func: Callable[[np.ndarray], Iterable[np.ndarray]], lengths: list[int]
    ) -> list[np.ndarray]:
        """Apply ``map_func`` to each matrix, sum the results, and split the sum into arrays of the given lengths."""
        shape = self._shape

        def map_matrix(doubles: np.ndarray) -> np.ndarray:
            with np.errstate(all="ignore"):
                return np.concatenate(list(map_func(doubles.reshape(shape))))

        partial_sums = self.matrices.mapInArrow(
            partial(_sum_batches, map_matrix), PACKED_DOUBLES_SCHEMA
        )
        if self.matrices.rdd.getNumPartitions() > MAX_COLLECTED_SUMS:
            partial_sums = partial_sums.repartition(MAX_COLLECTED_SUMS).mapInArrow(
                partial(_sum_batches, np.asarray), PACKED_DOUBLES_SCHEMA
            )
        return np.split(
            sum(decoded(partial_sums.toArrow()), np.zeros(sum(lengths))),
            np.cumsum(lengths)[:-1],
        )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def model_rows(
    df: DataFrame, formulas: Mapping[Hashable, Formula]
) -> Iterator[ModelRows]:
    """Yield ``ModelRows`` with its matrices cached for repeated passes."""
    rows = ModelRows(df, formulas)
    with cached(rows.matrices):
        yield rows


def decoded(batch: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """Deserialize the binary column ``doubles`` into NumPy arrays."""
    return (np.frombuffer(value.as_buffer()) for value in batch["doubles"])


def _select_complete_cases(matrix: np.ndarray, columns: list[int]) -> np.ndarray:
    values = matrix[columns]
    is_complete = ~np.isnan(values).any(axis=0)
    return values if is_complete.all() else values.compress(is_complete, axis=1)


def _pack_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        yield pa.record_batch({"doubles": [matrix.tobytes()]})


def _sum_batches(
    of_array: Callable[[np.ndarray], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(of_array(array) for batch in batches for array in decoded(batch))
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"doubles": [total.tobytes()]})
