"""Critical values of Student's t distribution, which Spark SQL does not provide.

Uses formulas 26.7.3 to 26.7.5 of Abramowitz and Stegun, Handbook of Mathematical Functions.
"""

import math
from statistics import NormalDist

# Above this many degrees of freedom, the asymptotic series is accurate to double precision.
_NORMAL_APPROX_DEGREES = 1000


def t_critical(confidence_level: float, dof: int) -> float:
    """Return the two-sided critical t value for a confidence level and degrees of freedom."""
    if not 0 < confidence_level < 1 or dof < 1:
        raise ValueError(
            "Need a level between 0 and 1 and at least one degree of freedom"
        )
    if dof > _NORMAL_APPROX_DEGREES:
        return _approximate_t_from_normal(
            NormalDist().inv_cdf((1 + confidence_level) / 2), dof
        )
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _coverage_probability(mid, dof) < confidence_level
            else (low, mid)
        )
    return math.sqrt(dof) * math.tan(high)


def _coverage_probability(angle: float, dof: int) -> float:
    """Return the probability that ``abs(t) < sqrt(dof) * tan(angle)``."""
    parity = dof % 2
    cosine = math.cos(angle)
    total = 0.0
    term = math.sin(angle) * cosine**parity
    for power in range(parity, dof - 1, 2):
        total += term
        term *= cosine**2 * (power + 1) / (power + 2)
    return 2 * (angle + total) / math.pi if parity else total


def _approximate_t_from_normal(z: float, dof: int) -> float:
    corrections = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    return z + sum(term / dof**order for order, term in enumerate(corrections, start=1))
