"""The beta-geometric/beta-Bernoulli (BG/BB) repeat purchase model (Fader, Hardie and Shang, 2010).

Each month a customer may drop out permanently, and otherwise may purchase; both probabilities vary by customer.
A purchase history reduces to a pattern of sufficient statistics: the months since the first purchase
(``observed``), how many of them had a purchase (``repeats``), and the latest that did (``last``). The patterns
stay distributed and executors sum the log-likelihood; the driver only optimises the four parameters.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.session import register_pickle_by_value

log = logging.getLogger(__name__)

register_pickle_by_value(__name__)

PATTERN_COLUMNS = ("observed", "repeats", "last")
PREDICTION_COLUMNS = ("still_active", "months_ahead", "months_left")

MAX_ITERATIONS = 100
FINITE_DIFFERENCE_STEP = 0.01
TOLERANCE = 1e-3


@dataclass(frozen=True)
class BetaPrior:
    """Beta distribution of a monthly probability across customers."""

    a: float
    b: float

    def of(self, successes: np.ndarray | int, failures: np.ndarray) -> np.ndarray:
        """Return the marginal probability of one specific sequence with the given success and failure counts."""
        steps = np.arange(np.max(successes + failures))
        log_rising_a, log_rising_b, log_rising_ab = (
            np.concatenate([[0.0], np.cumsum(np.log(start + steps))])
            for start in (self.a, self.b, self.a + self.b)
        )
        return np.exp(
            log_rising_a[successes]
            + log_rising_b[failures]
            - log_rising_ab[successes + failures]
        )


@dataclass(frozen=True)
class Horizon:
    """Prediction horizons: ``months_ahead`` for the short term, ``lifetime_months`` for the discounted lifetime."""

    months_ahead: int = 12
    lifetime_months: int = 1200
    yearly_discount: float = 0.1


def pattern_likelihoods(
    patterns: np.ndarray, purchase: BetaPrior, dropout: BetaPrior
) -> np.ndarray:
    """Return each pattern's likelihood, summing two cases: still active, or dropped out since the last purchase."""
    observed, repeats, last = patterns.T[:3]
    lifetimes = np.arange(observed.max() + 1)
    frequencies = np.arange(repeats.max() + 1)[:, None]
    dropout_terms = purchase.of(
        frequencies, np.maximum(lifetimes - frequencies, 0)
    ) * dropout.of(1, lifetimes)
    tail_sums = np.cumsum(dropout_terms[:, ::-1], axis=1)[:, ::-1]
    p_dropout = tail_sums[repeats, last] - tail_sums[repeats, observed]
    return np.maximum(
        purchase.of(repeats, observed - repeats) * dropout.of(0, observed) + p_dropout,
        np.finfo(float).tiny,
    )


def fit(patterns: DataFrame) -> tuple[BetaPrior, BetaPrior]:
    """Fit the purchase and dropout priors to materialised patterns, each weighted by its customer ``count``.

    The likelihood is maximised over log-parameters; a weak L2 penalty keeps estimates finite on small samples.
    """

    def compute_losses(points: np.ndarray) -> np.ndarray:
        def sum_log_likelihoods(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (np.column_stack(batch.columns) for batch in batches):
                sums = [
                    rows[:, 3]
                    @ np.log(pattern_likelihoods(rows, *_priors_from_log_params(point)))
                    for point in points
                ]
                yield pa.record_batch(
                    {"point": np.arange(len(points)), "likelihood": sums}
                )

        partial_sums = patterns.select(*PATTERN_COLUMNS, "count").mapInArrow(
            sum_log_likelihoods, "point bigint, likelihood double"
        )
        log_likelihoods = dict(
            partial_sums.groupBy("point").sum("likelihood").collect()
        )
        return np.array(
            [
                point @ point / 8 - log_likelihoods.get(i, 0.0)
                for i, point in enumerate(points)
            ]
        )

    return _priors_from_log_params(_minimize(compute_losses, np.zeros(4)))


def _priors_from_log_params(log_params: np.ndarray) -> tuple[BetaPrior, BetaPrior]:
    return BetaPrior(*np.exp(log_params[:2])), BetaPrior(*np.exp(log_params[2:]))


def _minimize(
    loss_fn: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> np.ndarray:
    """Minimise ``loss_fn`` with damped Newton steps, evaluating each step's finite differences in one batch."""
    n_params = len(point)
    axes = FINITE_DIFFERENCE_STEP * np.eye(len(point))
    offsets = np.array(
        [
            s * axis_i + t * axis_j
            for axis_i, axis_j, s, t in product(axes, axes, (1, -1), (1, -1))
        ]
    )
    best_loss, step = np.inf, np.zeros(n_params)
    for _ in range(MAX_ITERATIONS):
        f_pp, f_pm, f_mp, f_mm = (
            loss_fn(point + step + offsets).reshape(n_params, n_params, 4).T
        )
        if f_pm[0, 0] < best_loss:
            point, best_loss = point + step, f_pm[0, 0]
            gradient = np.diag(f_pp - f_mm) / (4 * FINITE_DIFFERENCE_STEP)
            eigenvalues, eigenvectors = np.linalg.eigh(
                (f_pp - f_pm - f_mp + f_mm) / (2 * FINITE_DIFFERENCE_STEP) ** 2
            )
            step = -eigenvectors @ (
                eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), TOLERANCE)
            )
            step /= max(1.0, np.abs(step).max())
        else:
            step = step / 2
        if np.abs(step).max() < TOLERANCE:
            return point
    log.warning("the buying model has not converged after %d steps", MAX_ITERATIONS)
    return point


def predict_activity(patterns: DataFrame, horizon: Horizon) -> DataFrame:
    """Predict each pattern's P(active) and expected purchase months, both short-term and discounted lifetime."""
    purchase, dropout = fit(patterns)
    future_months = np.arange(1, horizon.lifetime_months + 1)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack(batch.columns)
            (observed, repeats, _), likelihood = rows.T, pattern_likelihoods(
                rows, purchase, dropout
            )
            survival = dropout.of(
                0, np.arange(observed.max() + 1)[:, None] + future_months
            )
            purchase_factor = purchase.of(repeats + 1, observed - repeats) / likelihood
            predictions = [
                purchase.of(repeats, observed - repeats)
                * survival[observed, 0]
                / likelihood,
                purchase_factor
                * survival[:, : horizon.months_ahead].sum(axis=1)[observed],
                purchase_factor
                * (survival @ (1 + horizon.yearly_discount) ** (-future_months / 12))[
                    observed
                ],
            ]
            yield pa.record_batch(
                [*batch.columns, *predictions], [*PATTERN_COLUMNS, *PREDICTION_COLUMNS]
            )

    fields = [
        *(f"{name} int" for name in PATTERN_COLUMNS),
        *(f"{name} double" for name in PREDICTION_COLUMNS),
    ]
    return patterns.select(*PATTERN_COLUMNS).mapInArrow(
        predict_batches, ", ".join(fields)
    )
