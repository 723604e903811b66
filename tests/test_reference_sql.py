"""Every job that has reference SQL gives the same rows as that SQL on DuckDB."""

import pytest

from aferir.plans import analytics, cleaning, movements, profiling, quality, stations
from tests.compare import compare_with_sql

JOBS = [
    (cleaning.clean_prices, cleaning.CLEAN_ROWS_SQL),
    (cleaning.filter_null_rows, cleaning.NULL_UF_ROWS_SQL),
    (cleaning.deduplicate_clean_rows, cleaning.DISTINCT_CLEAN_ROWS_SQL),
    (profiling.table_shape, profiling.TABLE_SHAPE_SQL),
    (profiling.dropped_row_count, profiling.DROPPED_ROW_COUNT_SQL),
    (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    (profiling.null_profile_by_period, profiling.NULL_PROFILE_BY_PERIOD_SQL),
    (profiling.distinct_values, profiling.DISTINCT_VALUES_SQL),
    (profiling.preview, profiling.PREVIEW_SQL),
    (profiling.digits_only, profiling.DIGITS_ONLY_SQL),
    (profiling.parse_day_first_date, profiling.PARSE_DAY_FIRST_DATE_SQL),
    (profiling.parse_decimal_comma, profiling.PARSE_DECIMAL_COMMA_SQL),
    (profiling.infer_column_types, profiling.INFER_COLUMN_TYPES_SQL),
    (quality.quality_report_by_period, quality.QUALITY_REPORT_BY_PERIOD_SQL),
    (quality.quarantine_rejected_rows, quality.QUARANTINE_REJECTED_ROWS_SQL),
    (quality.validate_categories, quality.VALIDATE_CATEGORIES_SQL),
    (quality.category_variants, quality.CATEGORY_VARIANTS_SQL),
    (quality.late_rows_report, quality.LATE_ROWS_REPORT_SQL),
    (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    (quality.conflicting_observations, quality.CONFLICTING_OBSERVATIONS_SQL),
    (quality.tax_id_anomalies, quality.TAX_ID_ANOMALIES_SQL),
    (quality.target_type_violations, quality.TARGET_TYPE_VIOLATIONS_SQL),
    (analytics.price_summary_by_state_product_period, analytics.PRICE_SUMMARY_BY_STATE_PRODUCT_PERIOD_SQL),
    (analytics.price_summary_by_city_product_month, analytics.PRICE_SUMMARY_BY_CITY_PRODUCT_MONTH_SQL),
    (analytics.ethanol_gasoline_ratio, analytics.ETHANOL_GASOLINE_RATIO_SQL),
    (analytics.brand_price_comparison, analytics.BRAND_PRICE_COMPARISON_SQL),
    (analytics.semester_price_change, analytics.SEMESTER_PRICE_CHANGE_SQL),
    (analytics.monthly_price_index, analytics.MONTHLY_PRICE_INDEX_SQL),
    (analytics.cheapest_stations_top_k, analytics.CHEAPEST_STATIONS_TOP_K_SQL),
    (analytics.station_price_rank, analytics.STATION_PRICE_RANK_SQL),
    (analytics.price_outliers, analytics.PRICE_OUTLIERS_SQL),
    (analytics.stations_per_brand_state, analytics.STATIONS_PER_BRAND_STATE_SQL),
    (analytics.regional_price_rollup, analytics.REGIONAL_PRICE_ROLLUP_SQL),
    (analytics.purchase_margin_by_state_period, analytics.PURCHASE_MARGIN_BY_STATE_PERIOD_SQL),
    (analytics.price_dispersion_by_city_month, analytics.PRICE_DISPERSION_BY_CITY_MONTH_SQL),
    (analytics.station_price_position, analytics.STATION_PRICE_POSITION_SQL),
    (analytics.survey_gaps_by_state, analytics.SURVEY_GAPS_BY_STATE_SQL),
    (analytics.fuel_price_correlation_by_state, analytics.ETHANOL_GASOLINE_CORRELATION_SQL),
    (analytics.regional_price_convergence, analytics.REGIONAL_PRICE_CONVERGENCE_SQL),
    (analytics.brand_premium_by_city, analytics.BRAND_PREMIUM_BY_CITY_SQL),
    (stations.station_latest_attributes, stations.STATION_LATEST_ATTRIBUTES_SQL),
    (stations.station_brand_history, stations.STATION_BRAND_HISTORY_SQL),
    (stations.station_survey_frequency, stations.STATION_SURVEY_FREQUENCY_SQL),
    (stations.station_price_changes, stations.STATION_PRICE_CHANGES_SQL),
    (stations.brand_switch_events, stations.BRAND_SWITCH_EVENTS_SQL),
    (stations.station_survey_regularity, stations.STATION_SURVEY_REGULARITY_SQL),
    (movements.price_change_synchrony, movements.PRICE_CHANGE_SYNCHRONY_SQL),
    (movements.price_leaders, movements.PRICE_LEADERS_SQL),
    (stations.station_dimension_history, stations.STATION_DIMENSION_HISTORY_SQL),
    (stations.prices_with_station_version, stations.PRICES_WITH_STATION_VERSION_SQL),
    (stations.recover_tax_ids, stations.RECOVER_TAX_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(job(spark, data_dir), sql, data_dir)
