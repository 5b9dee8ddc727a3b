"""Multiple imputation from a joint normal model, and Rubin's rules for pooling the results.

Each imputation has its own bootstrap weights, so that the imputations also reflect parameter uncertainty. Fitting
alternates between sampling the missing values and aggregating the moments of the completed rows. All randomness is
derived from a hash of the row key, so results are deterministic across reruns and task retries.
"""

from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import literal, quoted
from wardlens.functions.numbers import is_finite
from wardlens.models.design import Formula
from wardlens.models.passes import model_rows
from wardlens.operators.quantiles import numeric_summary, value_counts
from wardlens.operators.reshape import to_long
from wardlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_ITERATIONS = 8
# Clip model inputs to this many interquartile ranges outside the quartiles, so extreme outliers can't distort the fit.
OUTLIER_IQR_MULTIPLIER = 5

# Regularization that allows constant and collinear variables to be used as predictors.
_RIDGE = 1e-9
_QUANTILES = {"least": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 1.0}


class _ImputationModel(NamedTuple):
    """Each variable's range and whether it is binary, plus per-imputation moments of the min-max scaled variables."""

    low: np.ndarray
    width: np.ndarray
    is_flag: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def completed(
        self, imputation_ids: np.ndarray, values: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Scale the values and impute NaNs column by column, conditional on the rest of each row."""
        scaled = (
            (values - self.low) / np.where(self.width > 0, self.width, np.inf)
        ).clip(0, 1)
        for column in np.flatnonzero(np.isnan(scaled).any(axis=0)):
            missing_rows = np.flatnonzero(np.isnan(scaled[:, column]))
            patterns = np.column_stack(
                [imputation_ids[missing_rows], ~np.isnan(scaled[missing_rows])]
            )
            unique_patterns, pattern_ids = np.unique(
                patterns, axis=0, return_inverse=True
            )
            for pattern_id, (imputation_id, *known_cols) in enumerate(
                unique_patterns.astype(int)
            ):
                rows = missing_rows[pattern_ids == pattern_id]
                known_cols = np.flatnonzero(known_cols)
                scaled[rows, column] = self._draw(
                    imputation_id,
                    column,
                    known_cols,
                    scaled[rows][:, known_cols],
                    noise[rows, column],
                )
        return scaled

    def _draw(
        self,
        imputation_id: int,
        column: int,
        known_cols: np.ndarray,
        known_values: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        mean = self.means[imputation_id]
        covariance = self.covariances[imputation_id]
        known_covariance = covariance[np.ix_(known_cols, known_cols)] + _RIDGE * np.eye(
            len(known_cols)
        )
        slopes = np.linalg.solve(known_covariance, covariance[known_cols, column])
        conditional_mean = mean[column] + (known_values - mean[known_cols]) @ slopes
        if self.is_flag[column]:
            return noise < conditional_mean
        residual_variance = max(
            covariance[column, column] - slopes @ covariance[known_cols, column], 0
        )
        return (conditional_mean + np.sqrt(residual_variance) * noise).clip(0, 1)


def impute(
    df: DataFrame,
    key_col: str,
    variables: Sequence[str],
    flag_cols: Collection[str],
    copies: int,
    seed: int = 0,
) -> DataFrame:
    """Return ``copies`` imputed datasets: the key, a 1-based ``imputation``, the variables and which were ``imputed``.

    Observed values are preserved. Imputed values lie within the observed range, and are 0 or 1 for the binary
    ``flag_cols``. A variable with no observed values is imputed as 0.
    """
    n_vars = len(variables)
    is_flag = np.array([name in flag_cols for name in variables])
    noise_exprs = {
        f"_noise{index}": _seeded_random_sql(key_col, seed, index, uniform)
        for index, uniform in enumerate(is_flag)
    }
    replicated_df = df.selectExpr(
        quoted(key_col),
        f"explode(sequence(1, {copies})) AS imputation",
        *(
            f"nanvl(DOUBLE({quoted(name)}), NULL) AS {quoted(name)}"
            for name in variables
        ),
    )
    replicated_df = replicated_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in noise_exprs.items())
    )
    weighted_df = replicated_df.selectExpr(
        "*",
        f"-ln({_seeded_random_sql(key_col, seed, n_vars, uniform=True)}) AS _weight",
    )
    model = _fit(weighted_df, key_col, _init_model(df, variables, is_flag, copies))

    def impute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            imputation_numbers, *columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns[1:-1]
            )
            values, noise = np.hsplit(np.column_stack(columns), 2)
            sampled = model.low + model.width * model.completed(
                imputation_numbers - 1, values, noise
            )
            filled = dict(zip(variables, np.where(np.isnan(values), sampled, values).T))
            yield pa.record_batch(
                {
                    key_col: batch[key_col],
                    "imputation": imputation_numbers,
                    **filled,
                    "imputed": batch["imputed"],
                }
            )

    missing_names_sql = ", ".join(
        f"IF({quoted(name)} IS NULL, {literal(name)}, NULL)" for name in variables
    )
    annotated_df = replicated_df.selectExpr(
        "*", f"array_compact(array({missing_names_sql})) AS imputed"
    )
    return annotated_df.mapInArrow(
        impute_batches, annotated_df.drop(*noise_exprs).schema.toNullable()
    )


def pool_estimates(
    estimates: Sequence[float | None], std_errors: Sequence[float | None]
) -> tuple[float | None, float | None]:
    """Return the pooled estimate and standard error using Rubin's rules. Both are None if any estimate is missing."""
    if None in estimates:
        return None, None
    between_variance = (1 + 1 / len(estimates)) * np.var(estimates, ddof=1)
    return float(np.mean(estimates)), float(
        np.sqrt(np.mean(np.square(std_errors)) + between_variance)
    )


def _seeded_random_sql(key_col: str, seed: int, stream_id: int, uniform: bool) -> str:
    """Build SQL for a uniform or standard normal draw that is deterministic per row, imputation and stream."""
    u1, u2 = (
        f"((shiftrightunsigned(xxhash64({quoted(key_col)}, imputation, {seed}, {stream_id}, {salt}), 12) + 0.5D) / {2**52})"
        for salt in range(2)
    )
    return u1 if uniform else f"sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2})"


def _init_model(
    df: DataFrame, variables: Sequence[str], is_flag: np.ndarray, copies: int
) -> _ImputationModel:
    """Build an initial model that imputes each variable's median."""
    counts_df = value_counts(to_long(df, [], variables).filter(is_finite("value")))
    summary_df = numeric_summary(counts_df, ["variable"], _QUANTILES).select(
        "variable", F.array(*_QUANTILES)
    )
    quantiles = dict(summary_df.collect())
    minimum, q1, median, q3, maximum = np.array(
        [quantiles.get(name, [0.0] * len(_QUANTILES)) for name in variables]
    ).T
    clip_margin = np.where(q3 > q1, OUTLIER_IQR_MULTIPLIER * (q3 - q1), np.inf)
    low = np.maximum(minimum, q1 - clip_margin)
    width = np.minimum(maximum, q3 + clip_margin) - low
    means = np.tile((median - low) / np.where(width > 0, width, np.inf), (copies, 1))
    return _ImputationModel(
        low, width, is_flag, means, np.zeros((copies, len(low), len(low)))
    )


def _fit(df: DataFrame, key_col: str, model: _ImputationModel) -> _ImputationModel:
    """Fit the model on rows containing the key, imputation number, variables, noise columns and bootstrap weight."""
    copies, n_vars = model.means.shape
    with model_rows(
        df, {"all": Formula("imputation", df.drop(key_col, "imputation").columns)}
    ) as matrices:
        for _ in range(NUM_ITERATIONS):

            def compute_cross_products(
                matrix: np.ndarray, model: _ImputationModel = model
            ) -> Iterator[np.ndarray]:
                imputation_ids = matrix[0] - 1
                weights = matrix[-1]
                x = np.column_stack(
                    [
                        np.ones(len(imputation_ids)),
                        model.completed(imputation_ids, *np.hsplit(matrix[1:-1].T, 2)),
                    ]
                )
                return (
                    (
                        (x[imputation_ids == i].T * weights[imputation_ids == i])
                        @ x[imputation_ids == i]
                    ).ravel()
                    for i in range(copies)
                )

            sums = np.reshape(
                matrices.total(compute_cross_products, [(n_vars + 1) ** 2] * copies),
                (copies, n_vars + 1, n_vars + 1),
            )
            moments = sums / np.maximum(sums[:, :1, :1], np.finfo(float).tiny)
            covariances = moments[:, 1:, 1:] - moments[:, 1:, :1] * moments[:, :1, 1:]
            model = model._replace(means=moments[:, 0, 1:], covariances=covariances)
    return model
