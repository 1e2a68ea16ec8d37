"""Maximum-likelihood fitting of a few parameters over a distributed table.

The objective is a sum over the rows of a DataFrame. `batch_objective`
evaluates it at several parameter points in one pass, one sum per point, so
each optimizer step costs one pass over the data and only the handful of
sums reaches the driver. The optimizer is BFGS with
central-difference gradients (one pass) and a backtracking line search that
tries all its step lengths in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bound on each parameter, which the fits take on a log scale.
LIMIT = 30.0


def batch_objective(
    data: DataFrame, columns: Sequence[str], row_values: Callable[[np.ndarray, dict], np.ndarray]
):
    """f(points) -> per-point sums of row_values over data, from one pass.

    row_values(params, arrays) maps the parameter vector and the named numpy
    columns of one Arrow batch to per-row values. Each task adds up its
    batches for every point and returns one row of partial sums, which Spark
    adds up; a point whose sum is not finite gets +inf.
    """
    source = data.select(*[F.col(c).cast("double").alias(c) for c in columns])

    def evaluate(points: Sequence[Sequence[float]]) -> np.ndarray:
        pts = np.asarray(points, dtype=float)
        names = [f"_p{i}" for i in range(len(pts))]

        def partial(batches):
            acc = np.zeros(len(pts))
            for batch in batches:
                arrays = {c: batch[c].to_numpy(dtype=float) for c in columns}
                with np.errstate(all="ignore"):
                    for i, p in enumerate(pts):
                        acc[i] += np.sum(row_values(p, arrays))
            yield pd.DataFrame([acc], columns=names)

        sums = source.mapInPandas(partial, ", ".join(f"{n} double" for n in names))
        row = sums.agg(*[F.sum(n).alias(n) for n in names]).first()
        out = np.array([np.nan if row[n] is None else float(row[n]) for n in names])
        return np.where(np.isfinite(out), out, np.inf)

    return evaluate


def minimize(
    evaluate: Callable[[Sequence[Sequence[float]]], np.ndarray],
    x0: Sequence[float],
    max_iter: int = 200,
    grad_tol: float = 1e-7,
    step: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth function given its batch evaluator."""
    x = np.asarray(x0, dtype=float)
    n = len(x)
    hessian_inv = np.eye(n)

    def value_and_grad(x):
        points = [x] + [x + step * e for e in np.eye(n)] + [x - step * e for e in np.eye(n)]
        v = evaluate(points)
        return v[0], (v[1 : n + 1] - v[n + 1 :]) / (2 * step)

    f, g = value_and_grad(x)
    if not np.isfinite(f):
        raise ValueError("objective is not finite at the starting point")
    lengths = 0.5 ** np.arange(20)
    converged = False
    for _ in range(max_iter):
        if np.max(np.abs(g)) < grad_tol:
            converged = True
            break
        direction = -hessian_inv @ g
        if direction @ g >= 0:
            hessian_inv = np.eye(n)
            direction = -g
        # No step moves a log-parameter by more than one unit.
        direction = direction / max(1.0, float(np.max(np.abs(direction))))
        values = evaluate([np.clip(x + s * direction, -LIMIT, LIMIT) for s in lengths])
        armijo = values <= f + 1e-4 * lengths * (direction @ g)
        if armijo.any():
            s = lengths[int(np.argmax(armijo))]
        elif values.min() < f:
            s = lengths[int(np.argmin(values))]
        else:
            # No step lowers a value that is already exact to rounding.
            converged = np.max(np.abs(g)) < 1e-3 * max(1.0, abs(f))
            break
        x_new = np.clip(x + s * direction, -LIMIT, LIMIT)
        f_new, g_new = value_and_grad(x_new)
        dx, dg = x_new - x, g_new - g
        if dx @ dg > 1e-12:
            rho = 1.0 / (dg @ dx)
            eye = np.eye(n)
            hessian_inv = (eye - rho * np.outer(dx, dg)) @ hessian_inv @ (eye - rho * np.outer(dg, dx)) + rho * np.outer(
                dx, dx
            )
        converged = abs(f - f_new) <= 1e-12 * max(1.0, abs(f))
        x, f, g = x_new, f_new, g_new
        if converged:
            break
    if not converged:
        raise RuntimeError(f"the fit did not converge in {max_iter} steps; last gradient {g.tolist()}")
    return x
