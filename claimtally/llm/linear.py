"""Shared utilities for the linear text models: hashed n-gram counts, training matrices and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from claimtally.llm.workers import apply_text_udf

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SYMBOLS_AT_ONCE = 2**18


def count_hashed_ngrams(symbols: np.ndarray, max_n: int, bits: int) -> np.ndarray:
    """Count the n-grams of 1 to ``max_n`` symbols in each of ``2**bits`` hash buckets."""
    counts = np.zeros(2**bits, np.int64)
    for start in range(0, len(symbols), _SYMBOLS_AT_ONCE):
        chunk = symbols[start : start + _SYMBOLS_AT_ONCE + max_n - 1].astype(
            np.uint32, copy=False
        )
        hashes = chunk * _GOLDEN_RATIO
        for length in range(1, max_n + 1):
            counts += np.bincount(
                hashes[:_SYMBOLS_AT_ONCE] >> (32 - bits), minlength=len(counts)
            )
            hashes = (hashes[:-1] + chunk[length:]) * _GOLDEN_RATIO
    return counts


def sqrt_normalise(counts: np.ndarray) -> np.ndarray:
    """Return the square roots of the relative frequencies: a unit vector for any text length, or all zeros if empty."""
    return np.sqrt(counts.astype(np.float32) / max(int(counts.sum()), 1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _serialise_features(
    features: Callable[[str], np.ndarray], text: str
) -> bytes | None:
    vector = features(text)
    return vector.astype(np.float16).tobytes() if vector.any() else None


def collect_training_matrix(
    sample: DataFrame, features: Callable[[str], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels of a bounded sample, skipping texts that have no features.

    Executors featurise the full texts. Only the vectors are collected, so driver memory does not depend on text length.
    """
    vector = apply_text_udf(
        sample.sparkSession, partial(_serialise_features, features), "binary"
    )
    rows = sorted(sample.select("label", vector.alias("vector")).dropna().collect())
    matrix = np.array(
        [np.frombuffer(row.vector, np.float16) for row in rows], np.float32
    )
    return matrix, np.array([row.label for row in rows])


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise ``objective``, which returns its loss and gradient, with L-BFGS. Stop when a step's relative
    improvement no longer exceeds ``tolerance``."""
    params, (loss, gradient), history = start, objective(start), deque(maxlen=10)
    while True:
        step = -_compute_lbfgs_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if not loss - trial[0] > tolerance * abs(loss):
            return params + step
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
