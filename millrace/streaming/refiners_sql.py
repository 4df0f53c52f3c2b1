"""DuckDB reference SQL for the final result of the streaming unit power job."""

from millrace.plans.refiners_sql import UNIT_POWER, energy_report_sql

HOURLY_UNIT_POWER = f"SELECT * EXCLUDE (mean_prod) FROM ({energy_report_sql(UNIT_POWER, 'hour', 'n_points')})"
