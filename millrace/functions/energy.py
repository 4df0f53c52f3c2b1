"""Production and energy-per-ton formulas. Flow is in l/min, production in kg/min and power in kW."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, try_divide, when

from millrace.functions.numbers import (
    ColumnOrName,
    as_column,
    finite_or_null,
    round_float_noise,
)

# Fixed consistency (percent) of hardwood (LB) and softwood (NB) pulp, keyed by the pulp code in the refiner name.
PULP_CONSISTENCY = {"LB": 4.0, "NB": 4.3}

# In kWh per ton. Higher values come from a refiner idling with almost no flow and are not meaningful.
MAX_UNIT_POWER = 200


def get_pulp_consistency(refiner: ColumnOrName) -> Column:
    """Return the fixed pulp consistency for a refiner, or null if its name contains no known pulp code."""
    refiner = as_column(refiner)
    return coalesce(
        *[
            when(refiner.contains(pulp), percent)
            for pulp, percent in PULP_CONSISTENCY.items()
        ]
    )


def compute_production_rate(consistency: ColumnOrName, flow: ColumnOrName) -> Column:
    """Compute dry pulp production in kg/min from consistency (percent) and flow."""
    return as_column(consistency) / 100 * as_column(flow)


def tons_per_hour(production: ColumnOrName) -> Column:
    return as_column(production) * 60 * 0.001


def energy_per_ton(power: ColumnOrName, production: ColumnOrName) -> Column:
    """Compute the production line's kWh per ton, or null if undefined."""
    return finite_or_null(try_divide(power, tons_per_hour(production)))


def compute_unit_power(power: ColumnOrName, production: ColumnOrName) -> Column:
    """Compute a refiner motor's kWh per ton, or 0 if undefined or above ``MAX_UNIT_POWER``."""
    unit_power = round_float_noise(
        finite_or_null(try_divide(power, as_column(production) * 60 / 1000))
    )
    return when(unit_power <= MAX_UNIT_POWER, unit_power).otherwise(0.0)
