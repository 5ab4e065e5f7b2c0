"""Each job against its DuckDB reference query, on the smallest data set and
on the odd copy of the tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from cropcast.plans import features, modeling, panels, prepare, reports, streams
from tests.compare import assert_same_rows, duck

CASES = [
    (prepare.prepare_ndvi, prepare.PREPARE_NDVI_SQL),
    (prepare.prepare_yield, prepare.PREPARE_YIELD_SQL),
    (prepare.prepare_weather, prepare.PREPARE_WEATHER_SQL),
    (prepare.parse_water_records, prepare.PARSE_WATER_RECORDS_SQL),
    (prepare.ndvi_monthly_means, prepare.NDVI_MONTHLY_MEANS_SQL),
    (panels.panel_daily, panels.PANEL_DAILY_SQL),
    (panels.panel_monthly, panels.PANEL_MONTHLY_SQL),
    (panels.panel_season, panels.PANEL_SEASON_SQL),
    (panels.panel_season_by_site, panels.PANEL_SEASON_BY_SITE_SQL),
    (panels.site_season_coverage, panels.SITE_SEASON_COVERAGE_SQL),
    (features.features_daily, features.FEATURES_DAILY_SQL),
    (features.features_monthly, features.FEATURES_MONTHLY_SQL),
    (features.features_season, features.FEATURES_SEASON_SQL),
    (features.features_extended_daily, features.FEATURES_EXTENDED_DAILY_SQL),
    (features.features_extended_monthly, features.FEATURES_EXTENDED_MONTHLY_SQL),
    (features.features_extended_season, features.FEATURES_EXTENDED_SEASON_SQL),
    (features.water_balance, features.WATER_BALANCE_SQL),
    (features.season_lags, features.SEASON_LAGS_SQL),
    (features.season_stress_counts, features.SEASON_STRESS_COUNTS_SQL),
    (reports.missing_report, reports.MISSING_REPORT_SQL),
    (reports.panel_profile, reports.PANEL_PROFILE_SQL),
    (reports.region_season_yield, reports.REGION_SEASON_YIELD_SQL),
    (reports.harvest_conflicts, reports.HARVEST_CONFLICTS_SQL),
    (reports.region_changes, reports.REGION_CHANGES_SQL),
    (reports.site_name_reconciliation, reports.SITE_NAME_RECONCILIATION_SQL),
    (reports.late_delivery_report, reports.LATE_DELIVERY_REPORT_SQL),
    (reports.quarantine_weather_rows, reports.QUARANTINE_WEATHER_ROWS_SQL),
    (reports.quarantine_harvest_rows, reports.QUARANTINE_HARVEST_ROWS_SQL),
    (reports.upsert_weather_days, reports.UPSERT_WEATHER_DAYS_SQL),
    (reports.run_report, reports.RUN_REPORT_SQL),
    (reports.run_history, reports.RUN_HISTORY_SQL),
    (reports.feature_correlations, reports.FEATURE_CORRELATIONS_SQL),
    (reports.site_yield_trend, reports.SITE_YIELD_TREND_SQL),
    (reports.season_rain_anomaly, reports.SEASON_RAIN_ANOMALY_SQL),
    (modeling.holdout_split, modeling.HOLDOUT_SPLIT_SQL),
    (modeling.scaled_features, modeling.SCALED_FEATURES_SQL),
    (modeling.category_codes, modeling.CATEGORY_CODES_SQL),
    (modeling.model_matrix, modeling.MODEL_MATRIX_SQL),
    (modeling.cv_folds, modeling.CV_FOLDS_SQL),
    (modeling.yield_outlier_filter, modeling.YIELD_OUTLIER_FILTER_SQL),
    (modeling.season_heads, modeling.SEASON_HEADS_SQL),
    (streams.weather_stream_ingest, reports.UPSERT_WEATHER_DAYS_SQL),
    (streams.weather_stream_season_totals, streams.WEATHER_STREAM_SEASON_TOTALS_SQL),
    (streams.incremental_panel_refresh, streams.INCREMENTAL_PANEL_REFRESH_SQL),
    (streams.ndvi_stream_monthly, streams.NDVI_STREAM_MONTHLY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if folder == "odd" and job is modeling.holdout_split:
        pytest.skip("the odd copy may lack a test season")
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
