"""DuckDB SQL equivalent of the stored series join."""

from millrace.plans.line_sql import POWER_PRODUCTION_JOIN

ALIGNED_WITH_ENERGY = f"""
    SELECT * EXCLUDE (ratio), CASE WHEN isfinite(ratio) THEN ratio END AS kwh_per_ton
    FROM (SELECT *, power_m / (production * 60 * 0.001) AS ratio FROM ({POWER_PRODUCTION_JOIN}))
"""
