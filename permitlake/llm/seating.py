"""Vectorised Gibbs sampling routines for the Pitman-Yor Chinese restaurant process.

A dish with `c` customers has `t` tables with probability proportional to `S(c, t) * rate ** t`, where `S` is the
generalised Stirling number that sums over all seating arrangements (Teh, 2006). Each sample is a deterministic
function of its key, so it can be reproduced exactly wherever it is needed.
"""

from itertools import count

import numpy as np

from permitlake.llm.arrays import uniform

_MAX_EXACT_CUSTOMERS = 256
_MAX_MATRIX_CELLS = 1 << 20


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Return a matrix of `log S(c, t)` at `[c, t]`, using `S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t)`."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for customers in range(max_customers):
        tables = np.arange(1, customers + 1)
        log_stirling[customers + 1, 1:] = log_stirling[customers, :-1]
        existing_table_term = (
            np.log(customers - discount * tables) + log_stirling[customers, tables]
        )
        log_stirling[customers + 1, tables] = np.logaddexp(
            log_stirling[customers + 1, tables], existing_table_term
        )
    return log_stirling


def _sample_normal(keys: np.ndarray, salt: int) -> np.ndarray:
    return np.sqrt(-2 * np.log(uniform(keys, salt))) * np.cos(
        2 * np.pi * uniform(keys, salt + 1)
    )


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates for positive shapes using the rejection method of Marsaglia and Tsang (2000)."""
    samples = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    for salt in count(1, 3):
        if not len(pending):
            return samples * uniform(keys) ** (1 / shapes)
        mode = shapes[pending] + 2 / 3
        normal = _sample_normal(keys[pending], salt)
        cube = np.maximum(1 + normal / np.sqrt(9 * mode), 1e-100) ** 3
        accepted = np.log(uniform(keys[pending], salt + 2)) < normal**2 / 2 + mode * (
            1 - cube + np.log(cube)
        )
        samples[pending[accepted]] = (mode * cube)[accepted]
        pending = pending[~accepted]


class TableSampler:
    """Samples table counts exactly for up to 256 customers, and with a saddle-point approximation above that."""

    def __init__(self, discount: float) -> None:
        self._discount = discount
        self._log_stirling = log_stirling_numbers(discount, _MAX_EXACT_CUSTOMERS)

    def draw(
        self, customers: np.ndarray, rates: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        tables = np.minimum(customers, 1)
        rates = np.maximum(rates, 1e-100)
        for max_customers in 2 ** np.arange(1, _MAX_EXACT_CUSTOMERS.bit_length()):
            bucket_indices = np.flatnonzero(
                (customers > max_customers // 2) & (customers <= max_customers)
            )
            for batch in np.array_split(
                bucket_indices,
                1 + len(bucket_indices) * max_customers // _MAX_MATRIX_CELLS,
            ):
                tables[batch] = self._exact(
                    customers[batch], rates[batch], keys[batch], max_customers
                )
        large_indices = np.flatnonzero(customers > _MAX_EXACT_CUSTOMERS)
        tables[large_indices] = self._asymptotic(
            customers[large_indices], rates[large_indices], keys[large_indices]
        )
        return tables

    def _exact(
        self,
        customers: np.ndarray,
        rates: np.ndarray,
        keys: np.ndarray,
        max_tables: int,
    ) -> np.ndarray:
        log_weights = self._log_stirling[customers, 1 : max_tables + 1] + np.log(rates)[
            :, None
        ] * np.arange(max_tables)
        cumulative = np.cumsum(
            np.exp(log_weights - log_weights.max(axis=1, keepdims=True)), axis=1
        )
        return 1 + (cumulative < cumulative[:, -1:] * uniform(keys)[:, None]).sum(
            axis=1
        )

    def _asymptotic(
        self, customers: np.ndarray, rates: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sample using the saddle-point mean and variance of the generating function `exp(rate / d * (1 - (1 - z) ** d))`."""
        d = self._discount
        low = np.full(len(rates), -600.0)
        high = np.zeros(len(rates))
        for _ in range(60):
            mid = (low + high) / 2
            exceeds_target = np.log(rates) + np.log(-np.expm1(mid)) + (
                d - 1
            ) * mid > np.log(customers)
            low = np.where(exceeds_target, mid, low)
            high = np.where(exceeds_target, high, mid)
        z, one_minus_z = -np.expm1(low), np.exp(low)
        mean = -rates / d * np.expm1(d * low)
        variance = np.maximum(mean - customers * one_minus_z / (1 - d * z), 0)
        return np.clip(
            np.rint(z + mean + np.sqrt(variance) * _sample_normal(keys, 1)),
            1,
            customers,
        ).astype(np.int64)
