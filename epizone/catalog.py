"""Registry of all jobs by name, in pipeline order."""

from epizone.plans import (
    anomalies,
    backtests,
    bulletins,
    context,
    ingest,
    landing,
    onset,
    panel,
    profiling,
    serving,
    training,
    travel,
    trends,
    updates,
)
from epizone.streaming import drops
from epizone.streaming import jobs as streams

_JOBS = (
    landing.landing_shape_check,
    landing.landing_header_names,
    landing.source_coverage,
    landing.landing_sheet_load,
    landing.landing_sitrep_load,
    landing.landing_response_load,
    landing.landing_static_load,
    landing.landing_density_load,
    landing.landing_matrix_load,
    landing.landing_bulletin_load,
    landing.landing_manifest,
    ingest.landing_ingest,
    ingest.daily_build_from_files,
    panel.sitrep_merge,
    panel.sitrep_clean,
    panel.quarantine_undated,
    panel.panel_csv_export,
    panel.forward_fill,
    panel.latest_per_zone,
    panel.zone_name_resolution,
    context.response_merge,
    context.response_clean,
    context.mobility_merge,
    context.mobility_clean,
    context.twin_check,
    context.population_merge,
    context.case_sheet_clean,
    travel.matrix_check,
    travel.alias_conflicts,
    travel.travel_edges,
    travel.nearest_other_active,
    travel.nearest_active,
    travel.nearest_active_by_route,
    travel.unmatched_active,
    travel.active_zones_by_date,
    travel.time_to_epicentre,
    trends.growth_ratio,
    trends.fastest_growing_zones,
    trends.top_zones,
    trends.daily_new_cases,
    trends.epidemic_curve,
    trends.fatality_trend,
    trends.daily_mean_trend,
    training.training_table,
    training.final_training_table,
    training.daily_build,
    profiling.panel_summary,
    profiling.reporting_coverage_approx,
    profiling.describe_metrics,
    profiling.metric_quartiles_approx,
    profiling.missingness_profile,
    profiling.join_coverage,
    profiling.cleaning_funnel,
    profiling.correlation_matrix,
    profiling.collinear_pairs,
    profiling.collinear_groups,
    profiling.feature_histograms,
    profiling.feature_density,
    anomalies.anomaly_features,
    anomalies.standardise_features,
    anomalies.anomaly_detection,
    anomalies.one_class_fit,
    anomalies.one_class_score,
    anomalies.one_class_sweep,
    anomalies.flagged_anomalies,
    anomalies.anomaly_followup,
    onset.days_since_first_case,
    onset.onset_dataset,
    onset.onset_label_calendar,
    onset.class_weights,
    onset.onset_forest,
    onset.onset_network,
    onset.onset_training,
    onset.onset_batch_predict,
    backtests.classification_report,
    backtests.average_precision,
    backtests.probability_metrics,
    serving.zone_snapshot_build,
    serving.status_check,
    serving.watchlist,
    serving.watchlist_export,
    serving.zone_lookup,
    serving.snapshot_query,
    serving.border_watchlist,
    serving.risk_bands,
    serving.map_outlines_clean,
    serving.map_enrich,
    bulletins.bulletin_counts,
    bulletins.bulletin_flags,
    bulletins.bulletin_zones,
    bulletins.bulletin_briefings,
    bulletins.latest_briefing,
    updates.incremental_append,
    updates.report_upsert,
    streams.stream_report_upsert,
    streams.stream_growth_refresh,
    streams.stream_proximity_refresh,
    streams.stream_epidemic_curve,
    streams.stream_risk_refresh,
    streams.stream_dashboard_refresh,
    streams.stream_briefings,
    drops.landing_panel_refresh,
    drops.stream_landing_watchlist,
)

JOBS = {job.__name__: job for job in _JOBS}
