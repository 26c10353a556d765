"""Ridge logistic regression using Newton's method, for datasets too large to be worth caching.

MLlib vectorises every row twice, caches the result and then makes dozens of passes. Given a good
initial estimate, Newton's method minimises the same loss in two or three passes without caching.
In each pass, every task aggregates its rows into a gradient and one small Hessian matrix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Convergence is quadratic: the error after a step is roughly the square of the step size.
STEP_TOLERANCE = 3e-3
MAX_ITERATIONS = 100


def minimise(rows: DataFrame, penalty: float, start: np.ndarray) -> np.ndarray:
    """Fit the intercept and coefficients. ``rows`` has label, weight and feature columns, in order.

    The loss is the weighted sum of log losses, plus ``penalty`` times half the sum of the squared
    coefficients. The initial estimate ``start`` only affects the number of iterations.
    """
    ridge = np.diag([0.0] + [penalty] * (len(start) - 1))
    best_params = start
    best_loss = np.inf
    step = np.zeros(len(start))
    for _ in range(MAX_ITERATIONS):
        params = best_params - step
        loss, gradient, hessian = _derivatives(rows, params)
        loss += params @ ridge @ params / 2
        if np.isnan(loss):
            raise ValueError("Cannot train on rows with a missing predictor.")
        if loss > best_loss:
            step = step / 2
            continue
        best_params, best_loss = params, loss
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ best_params)
        if np.abs(step).max() < STEP_TOLERANCE:
            return best_params - step
    raise ArithmeticError(f"The fit did not converge in {MAX_ITERATIONS} passes.")


def _derivatives(
    rows: DataFrame, at: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    n = len(at)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n + n * n)
        for batch in batches:
            label, weight, *features = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            x = np.array([np.ones(len(batch)), *features])
            # Use einsum: matmul would spawn BLAS threads that compete with other tasks for cores.
            margin = np.einsum("i,ir", at, x)
            softplus = np.logaddexp(0, margin)
            risk = np.exp(margin - softplus)
            sums[0] += np.sum(weight * (softplus - label * margin))
            sums[1 : n + 1] += np.einsum("ir,r", x, weight * (risk - label))
            sums[n + 1 :] += np.einsum(
                "ir,jr", x * (weight * risk * (1 - risk)), x
            ).ravel()
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    totals = (
        rows.mapInArrow(sum_partition, "place long, part double")
        .groupBy("place")
        .sum("part")
    )
    sums = np.array([total for _, total in sorted(totals.collect())])
    return sums[0], sums[1 : n + 1], sums[n + 1 :].reshape(n, n)
