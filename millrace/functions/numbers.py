"""Strict number parsing and safe arithmetic."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, replace, split, when

ColumnOrName = Column | str

# A plain cast would also accept "NaN", "12d" and hexadecimal floats. The possessive quantifiers keep matching linear.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

ROUNDING_SCALE = 9


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Uses two comparisons to allow predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def all_finite(values: Iterable[ColumnOrName]) -> Column:
    """Return true if no value is null, NaN or infinite."""
    return reduce(operator.and_, (F.abs(value) < math.inf for value in values))


def any_not_null(values: Iterable[ColumnOrName]) -> Column:
    """Return true if at least one value is not null."""
    return reduce(operator.or_, (as_column(value).isNotNull() for value in values))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, or return null. Exponents and surrounding spaces are allowed."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def repair_decimal_point(text: ColumnOrName) -> Column:
    """Replace a doubled decimal point, a common typo, with a single one."""
    return replace(text, lit(".."), lit("."))


def round_float_noise(value: ColumnOrName) -> Column:
    """Round off floating-point noise so that ties, ranks and thresholds do not depend on summation order."""
    return F.round(value, ROUNDING_SCALE)


def truncate_to_long(value: ColumnOrName) -> Column:
    """Truncate toward zero to a 64-bit integer, or return null on overflow."""
    value = as_column(value)
    return when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("bigint"))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers exactly, rounding toward negative infinity."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array of doubles that is a single node in the query plan, regardless of its length."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )
