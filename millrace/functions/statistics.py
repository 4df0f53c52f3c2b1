"""Correlation coefficients and their significance."""

import math

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    coalesce,
    covar_pop,
    exp,
    least,
    lit,
    log1p,
    sin,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zip_with,
)

from millrace.functions.numbers import (
    ColumnOrName,
    as_column,
    double_array_literal,
    finite_or_null,
    round_float_noise,
)

_QUADRATURE_NODES = 48


def spread(value: ColumnOrName) -> Column:
    """Aggregate function: return the population standard deviation, or null for a constant column.

    Constants are detected explicitly because rounding error can make their computed deviation slightly positive.
    """
    return when(F.min(value) < F.max(value), stddev_pop(value))


def pearson_from_moments(
    covariance: Column, x_stddev: Column, y_stddev: Column
) -> Column:
    """Compute the Pearson correlation from the covariance and standard deviations, or 0 if undefined."""
    return coalesce(
        round_float_noise(finite_or_null(try_divide(covariance, x_stddev * y_stddev))),
        lit(0.0),
    )


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of two columns, or 0 if either is constant.

    Both columns must be null in the same rows.
    """
    return pearson_from_moments(covar_pop(x, y), spread(x), spread(y))


def correlation_p_value(r: ColumnOrName, n_pairs: ColumnOrName) -> Column:
    """Compute the two-sided Student's t-test p-value of a correlation coefficient, or 1 for fewer than three pairs.

    With r = sin(a), the density of the angle a under the null hypothesis is proportional to cos(a) ** (n - 3). It is
    smooth and negligible beyond ten standard deviations, so a fixed Gauss-Legendre quadrature rule integrates it to
    about twelve digits for any n.
    """
    r, n_pairs = F.abs(r), as_column(n_pairs)
    nodes, weights = leggauss(_QUADRATURE_NODES)
    nodes, weights = double_array_literal((nodes + 1) / 2), double_array_literal(
        weights
    )
    upper_bound = least(lit(math.pi / 2), 10 / sqrt(n_pairs - 2))

    def density(angle: Column) -> Column:
        # Computing the cosine directly would lose precision for small angles, which a large exponent amplifies.
        return exp((n_pairs - 3) * log1p(-2 * sin(angle / 2) ** 2))

    def integrate_from(lower_bound: Column) -> Column:
        width = upper_bound - lower_bound
        terms = zip_with(
            nodes,
            weights,
            lambda node, weight: weight * density(lower_bound + width * node),
        )
        return width * aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    p_value = integrate_from(least(asin(r), upper_bound)) / integrate_from(lit(0.0))
    return when(n_pairs < 3, 1.0).when(r >= 1, 0.0).otherwise(p_value)
