"""Normal quantile function and tail probabilities for significance tests, which Spark does not provide.

The quantile function is vectorized. Tail probabilities are only computed once per test, on aggregated rows.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLEST_P_VALUE = 1e-12

# Coefficients of the rational approximations in Wichura, "Algorithm AS 241" (1988), highest power first.
_CENTRE_NUMERATOR = (
    2.5090809287301226727e3,
    3.3430575583588128105e4,
    6.7265770927008700853e4,
    4.5921953931549871457e4,
    1.3731693765509461125e4,
    1.9715909503065514427e3,
    1.3314166789178437745e2,
    3.3871328727963666080e0,
)
_CENTRE_DENOMINATOR = (
    5.2264952788528545610e3,
    2.8729085735721942674e4,
    3.9307895800092710610e4,
    2.1213794301586595867e4,
    5.3941960214247511077e3,
    6.8718700749205790830e2,
    4.2313330701600911252e1,
    1.0,
)
_TAIL_NUMERATOR = (
    7.74545014278341407640e-4,
    2.27238449892691845833e-2,
    2.41780725177450611770e-1,
    1.27045825245236838258e0,
    3.64784832476320460504e0,
    5.76949722146069140550e0,
    4.63033784615654529590e0,
    1.42343711074968357734e0,
)
_TAIL_DENOMINATOR = (
    1.05075007164441684324e-9,
    5.47593808499534494600e-4,
    1.51986665636164571966e-2,
    1.48103976427480074590e-1,
    6.89767334985100004550e-1,
    1.67638483018380384940e0,
    2.05319162663775882187e0,
    1.0,
)


def normal_quantile(probs: np.ndarray) -> np.ndarray:
    """Compute standard normal quantiles, accurate to double precision for probabilities in [1e-10, 1 - 1e-10]."""
    offset = probs - 0.5
    r_central = 0.180625 - offset**2
    r_tail = np.sqrt(-np.log(np.minimum(probs, 1 - probs))) - 1.6
    central = (
        offset
        * np.polyval(_CENTRE_NUMERATOR, r_central)
        / np.polyval(_CENTRE_DENOMINATOR, r_central)
    )
    tail = (
        np.sign(offset)
        * np.polyval(_TAIL_NUMERATOR, r_tail)
        / np.polyval(_TAIL_DENOMINATOR, r_tail)
    )
    return np.where(r_central >= 0, central, tail)


def p_value(tail_fn: Callable[..., float], *args: Column | str) -> Column:
    """Compute a p-value per row with ``tail_fn``: null if any argument is null, 0 if below ``SMALLEST_P_VALUE``."""

    def compute_p_values(rows: pa.Array) -> pa.Array:
        p_values = [None if None in row else tail_fn(*row) for row in rows.to_pylist()]
        return pa.array(
            [0.0 if p is not None and p < SMALLEST_P_VALUE else p for p in p_values],
            pa.float64(),
        )

    return F.arrow_udf(compute_p_values, "double")(F.array(*args).cast("array<double>"))


def normal_two_sided(z: float) -> float:
    """Return twice the standard normal upper-tail probability, capped at 1."""
    return min(math.erfc(z / math.sqrt(2)), 1.0)


def chi_square_upper(statistic: float, dof: float) -> float:
    """Return the chi-square upper-tail probability for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_stat, is_odd = statistic / 2, int(dof) % 2
    shapes = (k + is_odd / 2 for k in range(int(dof) // 2))
    series = sum(
        math.exp(shape * math.log(half_stat) - half_stat - math.lgamma(shape + 1))
        for shape in shapes
    )
    return min(series + is_odd * math.erfc(math.sqrt(half_stat)), 1.0)


def correlation_two_sided(r: float, dof: float) -> float:
    """Return the two-sided t-test p-value for a Pearson correlation ``r`` with ``dof`` degrees of freedom."""
    r_squared = r * r
    if r_squared >= 1:
        return 0.0
    if r_squared == 0 or dof > 1e6:
        return normal_two_sided(math.sqrt(-(dof - 0.5) * math.log1p(-r_squared)))
    if r_squared < 3 / (dof + 5):
        return 1 - _incomplete_beta(0.5, dof / 2, r_squared)
    return _incomplete_beta(dof / 2, 0.5, 1 - r_squared)


def _incomplete_beta(a: float, b: float, x: float, n_terms: int = 2000) -> float:
    """Evaluate the regularized incomplete beta function as a continued fraction, for x below the mean."""
    fraction = 1.0
    for m in range(n_terms, 0, -1):
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd_term = (
            -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        )
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)
