"""Compare every standard query that has an exact result with its reference SQL, on regular and edge-case data."""

import pytest

from millrace.plans import (
    bulk,
    bulk_sql,
    correlations,
    correlations_sql,
    dump,
    dump_sql,
    electricity,
    electricity_sql,
    feeds,
    feeds_sql,
    historian,
    historian_sql,
    line,
    line_exports,
    line_exports_sql,
    line_sql,
    machine_logs,
    machine_logs_sql,
    refiners,
    refiners_sql,
    tag_merge,
    tag_merge_sql,
    training_sets,
    training_sets_sql,
    wire_press,
    wire_press_sql,
)
from tests.support import assert_same_rows, data_dir, run_sql

REFERENCE_SQL = {
    historian.historian_cell_audit: historian_sql.HISTORIAN_CELL_AUDIT,
    machine_logs.log_store_merge: machine_logs_sql.LOG_STORE_MERGE,
    wire_press.wire_press_ingest: wire_press_sql.WIRE_PRESS_SAMPLES,
    bulk.analysis_table_means: bulk_sql.ANALYSIS_TABLE_MEANS,
    tag_merge.tag_merge_resume: tag_merge_sql.TWO_INCREMENTAL_RUNS,
    tag_merge.tag_merge_backfill: tag_merge_sql.BACKFILLED_ARCHIVE,
    tag_merge.tag_collisions: tag_merge_sql.TAG_COLLISIONS,
    tag_merge.tags_to_minute_means: tag_merge_sql.TAGS_TO_MINUTE_MEANS,
    feeds.tag_range_scan: feeds_sql.TAG_RANGE_SCAN,
    feeds.unknown_tags: feeds_sql.UNKNOWN_TAGS,
    feeds.tag_name_clean: feeds_sql.CLEAN_TAG_NAMES,
    feeds.feed_high_water_marks: feeds_sql.HIGH_WATER_MARKS,
    feeds.feed_gaps: feeds_sql.FEED_GAPS,
    feeds.late_readings: feeds_sql.LATE_READINGS,
    refiners.refiner_split: refiners_sql.REFINER_SPLIT,
    refiners.refiner_gap_fill: refiners_sql.INTERPOLATED_GAPS,
    refiners.refiner_production: refiners_sql.PRODUCTION,
    refiners.refiner_unit_power: refiners_sql.UNIT_POWER,
    refiners.refiner_grid_coverage: refiners_sql.GRID_COVERAGE,
    refiners.refiner_energy_from_sheets: refiners_sql.HOURLY_ENERGY_FROM_EXPORTS,
    refiners.filled_unit_power_daily: refiners_sql.DAILY_ENERGY_ON_FILLED_GRID,
    refiners.multi_field_scan: refiners_sql.MOTOR_POWER_SCAN,
    line.field_range_scan: line_sql.POWER_RANGE_SCAN,
    line.series_outer_align: line_sql.POWER_PRODUCTION_JOIN,
    line.row_count_guard: line_sql.PERIOD_COUNTS,
    line.production_measured: line_sql.MEASURED_PRODUCTION,
    line.line_kwh_per_ton: line_sql.ENERGY_PER_TON,
    line.kwh_per_ton_monthly: line_sql.MONTHLY_ENERGY_PER_TON,
    line.monthly_profile: line_sql.MONTHLY_PROFILE,
    line_exports.line_points_from_sheets: line_exports_sql.NAMED_LINE_POINTS,
    line.hourly_sum: line_sql.HOURLY_SUMS,
    line.hourly_power_production: line_sql.HOURLY_POWER_PRODUCTION,
    line.hourly_temperature_production: line_sql.HOURLY_TEMPERATURE_PRODUCTION,
    dump.dcs_minute_downsample: dump_sql.MINUTE_DOWNSAMPLE,
    dump.dcs_positional_slices: dump_sql.POSITIONAL_SLICES,
    correlations.feature_matrix_hourly: correlations_sql.HOURLY_FEATURE_MATRIX,
    correlations.line_power_correlation: correlations_sql.LINE_POWER_CORRELATION,
    correlations.dcs_steam_correlation: correlations_sql.STEAM_CORRELATION,
    correlations.top_features: correlations_sql.TOP_FEATURES,
    correlations.correlation_significance: correlations_sql.CORRELATION_SIGNIFICANCE,
    correlations.dcs_correlation_matrix: correlations_sql.CORRELATION_MATRIX,
    training_sets.power_training_table: training_sets_sql.POWER_TRAINING_TABLE,
    training_sets.minmax_scale_split: training_sets_sql.SCALED_MINUTES,
    training_sets.minmax_train_fit_inverse: training_sets_sql.HOURS_SCALED_BY_TRAINING,
    training_sets.lookback_windows: training_sets_sql.STEAM_WINDOW_CHECKSUMS,
    training_sets.lookback_windows_short: training_sets_sql.SHORT_POWER_WINDOWS,
    training_sets.tumbling_sequences: training_sets_sql.POWER_SEQUENCES,
    training_sets.persistence_rmse: training_sets_sql.PERSISTENCE_ERRORS,
    electricity.notification_rejects: electricity_sql.REJECTED_MESSAGES,
    electricity.main_load_heartbeat: electricity_sql.HEARTBEATS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_dir, query):
    expected_row_count = 0
    for folder in (data_dir("sf0.001"), odd_dir):
        expected = run_sql(REFERENCE_SQL[query], folder)
        assert_same_rows(query(spark, folder), expected)
        expected_row_count += expected.num_rows
    assert expected_row_count > 0
