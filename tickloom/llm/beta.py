"""Beta distribution quantiles as column expressions, since Spark has no built-in equivalent."""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    exp,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

_BISECTION_STEPS = 16
_FRACTION_DEPTH = 10
# Paulson's approximation is within about 1e-4 when both shape parameters are at least this large.
_LARGE_SHAPE = 10


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value that a Beta(alpha, beta) variable exceeds with probability `confidence`."""
    is_large = least(alpha, beta) >= _LARGE_SHAPE
    approximation = when(is_large, _paulson_lower_bound(alpha, beta, confidence))
    return approximation.otherwise(_bisect_quantile(alpha, beta, 1 - confidence))


def _paulson_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Apply Paulson's approximation, which treats cube roots of the gamma variables as normal."""
    z = NormalDist().inv_cdf(confidence)
    alpha_var = 1 / (9 * alpha)
    beta_var = 1 / (9 * beta)
    alpha_mean = 1 - alpha_var
    beta_mean = 1 - beta_var
    constant_term = alpha_mean**2 - z**2 * alpha_var
    sqrt_discriminant = z * sqrt(beta_var * constant_term + beta_mean**2 * alpha_var)
    odds = (
        alpha
        / beta
        * (constant_term / (alpha_mean * beta_mean + sqrt_discriminant)) ** 3
    )
    return 1 - 1 / (1 + odds)


def _bisect_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    def bisect(log_beta: Column) -> Column:
        def step(low: Column, width: Column) -> Column:
            x = low + width
            prefactor = exp(alpha * log(x) + beta * log1p(-x) - log_beta)
            is_lower_tail = x * (alpha + beta + 2) < alpha + 1
            cdf = when(
                is_lower_tail, prefactor / (alpha * _continued_fraction(alpha, beta, x))
            )
            cdf = cdf.otherwise(
                1 - prefactor / (beta * _continued_fraction(beta, alpha, 1 - x))
            )
            return when(cdf <= probability, x).otherwise(low)

        return aggregate(
            lit([0.5**n for n in range(1, _BISECTION_STEPS + 1)]), lit(0.0), step
        )

    log_beta = _log_gamma(alpha) + _log_gamma(beta) - _log_gamma(alpha + beta)
    return transform(array(log_beta), bisect)[0]


def _continued_fraction(a: Column, b: Column, x: Column) -> Column:
    """Evaluate the incomplete beta continued fraction bottom-up (Abramowitz and Stegun, 26.5.8)."""

    def step(acc: Column, m: Column) -> Column:
        a_plus_2m = a + 2 * m
        even_term = (m + 1) * (b - m - 1) * x / ((a_plus_2m + 1) * (a_plus_2m + 2))
        odd_term = -(a + m) * (a + b + m) * x / (a_plus_2m * (a_plus_2m + 1))
        return 1 + try_divide(odd_term, 1 + try_divide(even_term, acc))

    return aggregate(sequence(lit(_FRACTION_DEPTH), lit(0)), lit(1.0), step)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument by 4 for accuracy."""
    z = x + 4
    series = (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + 1 / (12 * z)
        - 1 / (360 * z**3)
    )
    return series - log(x * (x + 1) * (x + 2) * (x + 3))
