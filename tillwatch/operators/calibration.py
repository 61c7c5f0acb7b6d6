"""Calibrate anomaly scores to fraud probabilities using logistic regression on the log score.

Newton's method first runs on a histogram of the scores, which stays small regardless of the data size. This
warm start is close enough to the optimum to converge in two or three exact passes over the rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.schema import ALERT_THRESHOLD
from tillwatch.workspace import create_small_dataframe, stage_to_parquet

SCORE_FLOOR = 1e-12
# Log scores span a range of less than 750, so there are fewer than 200,000 bins per label.
_BINS_PER_UNIT = 256
_TOLERANCE = 1e-7
_MAX_STEPS = 200
_SCHEMA = "n_rows bigint, n_fraud bigint, intercept double, slope double, log_loss double, probability_at_threshold double"


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _binned_loss_terms(bins: pd.DataFrame, curve: np.ndarray) -> np.ndarray:
    """Approximate the mean log loss, gradient (two terms) and Hessian (three terms) from each bin's min and max."""
    log_score = np.concatenate([bins.low, bins.high])
    label = np.tile(bins.isfraud, 2)
    logit = curve[0] + curve[1] * log_score
    residual = _sigmoid(logit) - label
    variance = _sigmoid(logit) * _sigmoid(-logit)
    terms = [
        np.logaddexp(0, logit * (1 - 2 * label)),
        residual,
        residual * log_score,
        variance,
        variance * log_score,
        variance * log_score * log_score,
    ]
    return np.average(terms, axis=1, weights=np.tile(bins.n, 2))


def _exact_loss_terms(points: DataFrame, curve: np.ndarray) -> np.ndarray:
    """Compute the exact mean log loss, gradient and Hessian terms over all rows."""
    terms_df = points.selectExpr(
        "u",
        f"(double('{curve[0]}') + double('{curve[1]}') * u) * (1 - 2 * isfraud) AS against",
        "exp(-abs(against)) AS odds",
        "if(against > 0, 1, odds) / (1 + odds) * (1 - 2 * isfraud) AS miss",
        "odds / pow(1 + odds, 2) AS spread",
    )
    terms = [
        "greatest(against, 0) + log1p(odds)",
        "miss",
        "miss * u",
        "spread",
        "spread * u",
        "spread * u * u",
    ]
    return np.array(terms_df.selectExpr(*[f"avg({term})" for term in terms]).first())


def _minimize_newton(
    loss_terms_fn: Callable[[np.ndarray], np.ndarray], curve: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the optimal coefficients and loss using Newton's method, halving any step that increases the loss."""
    terms, step_size = loss_terms_fn(curve), 1.0
    for _ in range(_MAX_STEPS):
        step = (
            step_size
            * np.linalg.lstsq([terms[3:5], terms[4:6]], terms[1:3], rcond=1e-13)[0]
        )
        if np.abs(step).max() <= _TOLERANCE * max(np.abs(curve).max(), 1):
            return curve - step, terms[0]
        trial_terms = loss_terms_fn(curve - step)
        if trial_terms[0] <= terms[0] * (1 + _TOLERANCE):
            curve = curve - step
            terms = trial_terms
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError(
        f"The calibration curve did not settle within {_MAX_STEPS} steps."
    )


def _has_optimum(bins: pd.DataFrame) -> bool:
    """Return False if a class is missing or the classes are separable, where a steeper curve always fits better."""
    normal, fraud = (bins[bins.isfraud == label] for label in (0, 1))
    has_overlap = (
        fraud.low.min() < normal.high.max() and normal.low.min() < fraud.high.max()
    )
    return not (normal.empty or fraud.empty) and (
        has_overlap or bins.low.min() == bins.high.max()
    )


def calibrate(scored_df: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return the maximum-likelihood curve for scores labelled 0 or 1, its log loss and its value at the threshold."""
    clipped_score_sql = (
        f"least(greatest(anomaly_score, {SCORE_FLOOR}), {sys.float_info.max})"
    )
    points = stage_to_parquet(
        scored_df.selectExpr(f"ln({clipped_score_sql}) AS u", "isfraud")
    )
    by_bin = points.groupBy("isfraud", F.expr(f"floor(u * {_BINS_PER_UNIT}) AS bin"))
    histogram = by_bin.agg(
        F.expr("count(*) AS n"), F.expr("min(u) AS low"), F.expr("max(u) AS high")
    )
    bins = histogram.toArrow().to_pandas()
    fit_values = [None] * 4
    n_rows = int(bins.n.sum())
    n_fraud = int(bins.n @ bins.isfraud)
    if _has_optimum(bins):
        initial_curve, _ = _minimize_newton(
            partial(_binned_loss_terms, bins),
            np.array([math.log(n_fraud / (n_rows - n_fraud)), 0.0]),
        )
        curve, loss = _minimize_newton(
            partial(_exact_loss_terms, points), initial_curve
        )
        fit_values = [*curve, loss, _sigmoid(curve @ [1, math.log(threshold)])]
    return create_small_dataframe(
        scored_df.sparkSession, [[n_rows, n_fraud, *fit_values]], _SCHEMA
    )
