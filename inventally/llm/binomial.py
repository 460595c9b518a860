"""Exact binomial confidence bounds on an error rate (Clopper and Pearson, 1934)."""

from __future__ import annotations

from bisect import bisect_right
from math import isqrt, lgamma, log, log1p

import numpy as np

_BISECTION_STEPS = 60


def max_allowed_errors(n_trials: int, rate: float, alpha: float) -> int:
    """Return the largest error count that bounds the true rate below ``rate`` at significance ``alpha``; -1 if none."""
    candidates = range(int(n_trials * rate) + 1)
    return (
        bisect_right(
            candidates,
            log(alpha),
            key=lambda n_errors: _log_lower_tail(n_errors, n_trials, rate),
        )
        - 1
    )


def upper_confidence_bound(n_errors: int, n_trials: int, alpha: float) -> float:
    """Return the error rate at which at most ``n_errors`` occur with probability ``alpha``, which must be below 0.5."""
    if n_errors >= n_trials:
        return 1.0
    low, high = n_errors / n_trials, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        is_below_bound = mid < 1 and _log_lower_tail(n_errors, n_trials, mid) > log(
            alpha
        )
        low, high = (mid, high) if is_below_bound else (low, mid)
    return high


def _log_lower_tail(k: int, n: int, rate: float) -> float:
    """Return the binomial log CDF, log P(X <= k), for ``k`` up to the mean.

    Terms are summed from ``k`` downwards until they are negligible at double precision.
    """
    log_pmf = (
        lgamma(n + 1)
        - lgamma(k + 1)
        - lgamma(n - k + 1)
        + k * log(rate)
        + (n - k) * log1p(-rate)
    )
    counts = np.arange(k, max(k - 40 * isqrt(k) - 40, 0), -1)
    return log_pmf + log1p(
        np.cumprod(counts * (1 - rate) / ((n - counts + 1) * rate)).sum()
    )
