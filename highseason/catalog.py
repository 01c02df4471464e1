"""Registry of jobs that can be run by name."""

from highseason.plans import (
    dashboard,
    forecasting,
    handover,
    intake,
    load,
    quality,
    questions,
    refresh,
    reporting,
    seasonality,
    study,
    updates,
    views,
)
from highseason.streaming import downloads, releases

_JOBS = (
    intake.detect_file_encodings,
    intake.validate_export_files,
    intake.read_export_files,
    intake.read_any_export,
    intake.parse_locale_numbers,
    intake.parse_periods,
    intake.map_region_labels,
    intake.suggest_region_labels,
    intake.find_coarse_periods,
    intake.quarantine_export_rows,
    intake.reconcile_provinces,
    intake.approx_export_profile,
    load.build_hotel_fact,
    load.clean_arrivals,
    load.clean_spending,
    load.build_international_fact,
    load.build_date_dimension,
    load.build_region_dimension,
    load.load_star_from_files,
    refresh.refresh_and_publish,
    handover.publish_star,
    handover.publish_current_outputs,
    updates.update_star_from_files,
    updates.merge_files_into_hotel_fact,
    updates.merge_hotel_releases,
    updates.compare_load_with_stored,
    updates.release_history,
    updates.hotel_figures_as_of,
    updates.revision_sizes,
    quality.run_quality_checks,
    quality.market_total_mismatches,
    quality.check_published_averages,
    quality.find_repeated_fact_keys,
    quality.series_coverage,
    quality.total_coverage,
    views.hotel_view,
    views.international_view,
    views.sql_over_star,
    views.run_sql_script,
    questions.national_share,
    questions.seasonality_ranking,
    questions.recovery_index,
    questions.volume_vs_value,
    questions.length_of_stay,
    questions.recent_yoy,
    questions.growth_by_month,
    questions.answer_business_questions,
    study.region_context,
    study.seasonal_profile,
    study.peak_share_ranking,
    study.recovery_matrix,
    study.peak_vs_offpeak_growth,
    study.value_volume_index,
    study.market_mix,
    study.destination_study,
    seasonality.monthly_nights_crosstab,
    seasonality.fastest_growing_months,
    seasonality.seasonality_trend,
    seasonality.seasonal_concentration,
    seasonality.spend_growth_sources,
    seasonality.summer_saturation,
    seasonality.recovery_timing,
    seasonality.island_vs_mainland,
    seasonality.approx_peak_share_quantiles,
    seasonality.seasonal_shape_clusters,
    forecasting.regularize_monthly_series,
    forecasting.holdout_split,
    forecasting.seasonal_naive_forecast,
    forecasting.seasonal_naive_errors,
    forecasting.holt_winters_smoothing,
    forecasting.holt_winters_grid_search,
    forecasting.holt_winters_forecast,
    forecasting.backtest_forecast_models,
    forecasting.rolling_backtest,
    forecasting.forecast_next_year,
    dashboard.export_dashboard_data,
    dashboard.dashboard_period_choices,
    dashboard.kpi_summary,
    dashboard.kpi_card_texts,
    dashboard.compare_series,
    dashboard.compare_seasonal_profiles,
    dashboard.complete_year_index,
    dashboard.destination_table,
    reporting.import_report_model,
    reporting.evaluate_measures,
    reporting.measures_under_slicers,
    reporting.hotel_measures_by_quarter,
    reporting.growth_vs_base_year,
    reporting.prior_year_change,
    reporting.monthly_prior_year_change,
    reporting.season_share_measures,
    reporting.international_measures,
    reporting.share_of_national_nights,
    reporting.measures_at_all_grains,
    reporting.overview_report,
    reporting.seasonality_report,
    reporting.benchmark_report,
    downloads.stream_hotel_files,
    downloads.stream_international_files,
    releases.stream_current_figures,
    releases.stream_release_activity,
    releases.stream_market_reconciliation,
    releases.stream_year_to_date,
    releases.stream_decline_alerts,
)

JOBS = {job.__name__: job for job in _JOBS}
