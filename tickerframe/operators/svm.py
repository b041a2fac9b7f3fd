"""Linear SVM fits, many small models at once.

``fit_models`` trains one model per group (a study, or a list member as
target); ``sgd_weights`` is the fixed full-batch subgradient descent of a classic linear SVM: weights
start at 0, no intercept, no scaling, step 1/sqrt(t), L2 penalty 0.01, at
most 100 steps, stopping early once the update is small. Training rows arrive
collapsed to distinct (label, features) with a multiplicity ``weight``, so a
group holds at most one row per distinct example (calendar-bounded) however
many copies the input has; a weighted mean gives the same gradient as the
expanded rows. Groups are fitted in parallel by ``applyInPandas``, one Spark
job for all of them, with numpy doing the arithmetic inside each task.

``linear_svc_weights`` is a converging alternative for real modelling: a
squared-hinge SVM on standardised features, solved by damped Newton steps to a
tolerance; it tells whether it got there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tickerframe.session import materialized

# Settings of the classic SGD linear SVM: step size, L2 penalty, step limit, tolerance.
SGD_STEP = 1.0
SGD_REG = 0.01
SGD_ITERATIONS = 100
SGD_TOLERANCE = 0.001


def sgd_weights(x: np.ndarray, y: np.ndarray, weight: np.ndarray,
                iterations: int = SGD_ITERATIONS, step: float = SGD_STEP,
                reg: float = SGD_REG, tol: float = SGD_TOLERANCE) -> tuple[np.ndarray, int]:
    """Full-batch hinge-loss subgradient descent; returns (weights, steps run).

    ``y`` holds 0/1 labels, ``weight`` the multiplicity of each row.
    """
    s = 2.0 * y - 1.0
    total = weight.sum()
    signed = s[:, None] * x
    pull = weight[:, None] * signed
    w = np.zeros(x.shape[1])
    t = 0
    for t in range(1, iterations + 1):
        active = signed @ w < 1.0
        g = active.astype(float) @ pull / total
        rate = step / np.sqrt(t)
        new = w * (1.0 - rate * reg) + rate * g
        done = t >= 2 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w, t


def linear_svc_weights(x: np.ndarray, y: np.ndarray, weight: np.ndarray,
                       reg: float = 0.01, tol: float = 1e-9, max_iter: int = 500) -> tuple[np.ndarray, int, bool]:
    """L2-regularised squared-hinge SVM on standardised features, by damped Newton steps.

    Returns weights on the original feature scale (no intercept), the steps run, and whether the
    gradient fell below ``tol``.
    """
    s = 2.0 * y - 1.0
    share = weight / weight.sum()
    std = np.sqrt(share @ (x - share @ x) ** 2)
    std[std == 0] = 1.0
    z = x / std * s[:, None]
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return reg / 2 * w @ w + share @ np.maximum(1.0 - z @ w, 0.0) ** 2

    for step in range(max_iter + 1):
        short = np.maximum(1.0 - z @ w, 0.0)
        gradient = reg * w - 2.0 * (share * short) @ z
        if np.linalg.norm(gradient) < tol:
            return w / std, step, True
        near = z[short > 0]
        curvature = reg * np.eye(len(w)) + 2.0 * near.T @ (near * share[short > 0, None])
        change, size = np.linalg.solve(curvature, gradient), 1.0
        while size > 1e-10 and loss(w - size * change) > loss(w) - 1e-4 * size * (gradient @ change):
            size /= 2
        w = w - size * change
    return w / std, max_iter, False


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, solver: str) -> dict:
    if solver == "sgd":
        w, steps = sgd_weights(x, y, weight)
        converged = steps < SGD_ITERATIONS
    else:
        w, steps, converged = linear_svc_weights(x, y, weight)
    return {"n_train": int(weight.sum()), "steps": int(steps), "weights": w.tolist(), "converged": converged}


def _arrays(pdf: pd.DataFrame, *also: str) -> list[np.ndarray]:
    """Features, labels, weights and the columns ``also`` of the examples, sorted.

    Rows arrive in whatever order the shuffle delivers; sorting them makes
    the floating-point sums, and so the weights, identical on every run.
    """
    x, y = np.array(pdf["features"].tolist(), dtype=float), pdf["label"].to_numpy(float)
    rest = [pdf[c].to_numpy() for c in also]
    order = np.lexsort((*rest, *x.T[::-1], y))
    return [a[order] for a in (x, y, pdf["weight"].to_numpy(float), *rest)]


def _fit_groups(training: DataFrame, keys: list[str], also: list[str], solver: str, fit) -> DataFrame:
    if solver not in ("sgd", "linear_svc"):
        raise ValueError("solver must be 'sgd' or 'linear_svc'")
    collapsed = training.groupBy(*keys, *also, "label", "features").agg(F.sum("weight").alias("weight"))
    schema = training.select(*keys, *also).schema.add("n_train", "long").add("steps", "integer")
    schema = schema.add("weights", ArrayType(DoubleType())).add("converged", "boolean")
    # One small row per model, used by scoring and by the summary: fit once.
    return materialized(collapsed.groupBy(*keys).applyInPandas(fit, schema), "models")


def fit_models(training: DataFrame, keys: list[str], solver: str = "sgd") -> DataFrame:
    """Fit one linear SVM per group of ``keys``.

    ``training`` holds keys, label (0/1), features (array<double>) and weight
    (multiplicity). Returns keys, n_train, steps, weights, converged.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{k: pdf[k].iloc[0] for k in keys} | _fit(*_arrays(pdf), solver)])

    return _fit_groups(training, keys, [], solver, fit)


def fit_expanding_models(examples: DataFrame, keys: list[str], solver: str = "sgd") -> DataFrame:
    """For each group of ``keys`` and each of its folds, a model of the examples in all higher folds.

    Higher folds are older. ``examples`` has the columns of ``fit_models`` and ``fold``; an example is sent
    to its group once, however many models it trains. The highest fold has no model.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y, weight, fold = _arrays(pdf, "fold")
        names = {k: pdf[k].iloc[0] for k in keys}
        rows = []
        for one in np.unique(fold)[:-1]:
            older = fold > one
            rows.append(names | {"fold": one} | _fit(x[older], y[older], weight[older], solver))
        return pd.DataFrame(rows, columns=[*keys, "fold", "n_train", "steps", "weights", "converged"])

    return _fit_groups(examples, keys, ["fold"], solver, fit)
