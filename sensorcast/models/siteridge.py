"""A linear forecaster of one site's next hour over whole windows of its rows.

The forecast is an anchor taken from the window's own target values plus a weighted sum of every
feature in every row of the window. The weights are a ridge regression, solved by conjugate gradients
from the rows themselves: a window is never copied, so memory grows with a site's hours and not with
hours times window length.
"""

from __future__ import annotations

import numpy as np

# Ridge strength per training window, how much less each older row counts, and the anchor.
SEARCH_SPACE = {"ridge": [0.03, 0.3, 3.0], "decay": [1.0, 0.9, 0.7], "anchor": ["last", "mean", "none"]}
STEPS = 60


def _predict(rows: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Sum of ``rows[i + k] @ weights[k]`` over all k, for the first ``count`` windows i."""
    parts = rows @ weights.T
    return sum(parts[k:k + count, k] for k in range(len(weights)))


def _project(rows: np.ndarray, residuals: np.ndarray, length: int) -> np.ndarray:
    return np.stack([residuals @ rows[k:k + len(residuals)] for k in range(length)])


def _anchors(target: np.ndarray, length: int, count: int, kind: str) -> np.ndarray:
    if kind == "last":
        return target[length - 1:length - 1 + count]
    if kind == "none":
        return np.zeros(count)
    sums = np.append(0.0, np.cumsum(target))
    return (sums[length:length + count] - sums[:count]) / length


def fit_weights(rows: np.ndarray, residuals: np.ndarray, length: int, params: dict) -> np.ndarray:
    """Weights (window row, feature) for standardized ``rows``, from the first windows' residuals."""
    scale = params["decay"] ** np.arange(length - 1, -1, -1.0)[:, None] / np.sqrt(rows.shape[1] * length)
    ridge = params["ridge"] * len(residuals) / length
    apply = lambda w: scale * _project(rows, _predict(rows, scale * w, len(residuals)), length) + ridge * w
    left = scale * _project(rows, residuals, length)
    weights, way, size = np.zeros_like(left), left.copy(), float((left * left).sum())
    first = size
    for _ in range(STEPS):
        if size <= 1e-10 * first:
            break
        turned = apply(way)
        step = size / float((way * turned).sum())
        weights += step * way
        left = left - step * turned
        size, before = float((left * left).sum()), size
        way = left + size / before * way
    return scale * weights


def search(rows: np.ndarray, target: np.ndarray, length: int, horizon: int, splits: tuple[int, int, int],
           draws: list[dict]) -> dict:
    """Fit every draw on the training windows and keep the one with the lowest validation RMSE.

    ``splits`` are the numbers of training, validation and test windows, in time order. Of equal scores
    the earliest draw wins; scores that are not finite never do. Without validation windows the
    training windows are scored. Returns the trials' scores, the best trial (None if there is none), its
    test RMSE and MAE in the target's units, and what is needed to forecast with it.
    """
    mean, spread = rows.mean(0), rows.std(0)
    z = (rows - mean) / np.where(spread > 0, spread, 1.0)
    middle, unit = target.mean(), target.std() or 1.0
    y, count = (target - middle) / unit, sum(splits)
    label, train = y[length - 1 + horizon:length - 1 + horizon + count], splits[0]
    judged = slice(train, train + splits[1]) if splits[1] else slice(0, train)
    scores, best = [], {"trial": None, "score": np.inf, "test_rmse": None, "test_mae": None, "weights": None}
    for trial, params in enumerate(draws, 1):
        anchor = _anchors(y, length, count, params["anchor"])
        weights = fit_weights(z, (label - anchor)[:train], length, params)
        errors = (anchor + _predict(z, weights, count) - label) * unit
        score = float(np.sqrt(np.mean(errors[judged] ** 2)))
        scores.append(score if np.isfinite(score) else None)
        if score < best["score"]:
            test = errors[count - splits[2]:]
            best = {"trial": trial, "score": score, "weights": weights.ravel(),
                    "test_rmse": float(np.sqrt(np.mean(test ** 2))) if len(test) else None,
                    "test_mae": float(np.mean(np.abs(test))) if len(test) else None}
    return {"scores": scores, **best, "mean": mean, "scale": np.where(spread > 0, spread, 1.0),
            "target_mean": float(middle), "target_scale": float(unit)}
