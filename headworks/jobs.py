"""Registry of the jobs available from the CLI."""

from headworks.plans.models import (
    anomalies,
    baselines,
    briefing,
    bursts,
    clusters,
    comparison,
    demand,
    drought,
    severity,
    tankers,
    training_sets,
    water_use,
)
from headworks.plans.models import complaints as complaint_models
from headworks.plans.models import refresh as model_refresh
from headworks.plans.reports import (
    capacity,
    climate,
    complaints,
    disruptions,
    equity,
    infrastructure,
    lockdown,
    refresh,
    scorecard,
    supply,
    tariffs,
    water_loss,
)
from headworks.plans.warehouse import (
    archives,
    corrections,
    deliveries,
    dimensions,
    facts,
    preprocess,
    star_schema,
    training_tables,
    uploads,
)
from headworks.streaming import audit, matching, scoring
from headworks.streaming import supply as live_supply

JOBS_BY_AREA = {
    "warehouse": (
        archives.demand_archive,
        archives.supply_archive,
        archives.disruption_audit_log,
        corrections.supply_corrections_merge,
        corrections.fact_supply_refresh,
        deliveries.load_csv_delivery,
        deliveries.raw_table_profile,
        dimensions.dim_cities_build,
        dimensions.dim_wards_build,
        dimensions.dim_infrastructure_build,
        dimensions.dim_rainfall_build,
        facts.fact_demand_build,
        facts.fact_supply_build,
        facts.fact_disruptions_build,
        preprocess.preprocess_run,
        star_schema.star_schema_key_check,
        star_schema.star_schema_load,
        training_tables.ml_sample_build,
        training_tables.training_table_full,
        uploads.supply_csv_ingest,
    ),
    "reports": (
        capacity.population_demand_projection,
        capacity.source_capacity_gap,
        climate.monsoon_supply_months,
        climate.monsoon_deficit_correlation,
        climate.flood_disruption_join,
        climate.flood_year_impact,
        climate.flood_duration_t_test,
        complaints.complaint_ward_hotspots,
        complaints.complaint_month_heatmap,
        complaints.complaint_drivers,
        disruptions.disruption_cause_summary,
        disruptions.disruption_event_summary,
        disruptions.disruption_severity_counts,
        disruptions.disruption_best_practice,
        disruptions.disruption_monthly_summary,
        equity.slum_equity_wards,
        equity.slum_equity_gap,
        equity.lpcd_equity_gap_history,
        equity.approx_lpcd_box_plot,
        infrastructure.infra_health_map,
        infrastructure.infra_high_risk_wards,
        infrastructure.infra_city_summary,
        infrastructure.infra_material_condition_counts,
        lockdown.covid_demand_impact,
        lockdown.covid_period_demand,
        lockdown.covid_supply_comparison,
        refresh.reports_run,
        scorecard.city_health_scorecard,
        supply.city_supply_demand_gap,
        supply.city_source_lists,
        supply.approx_wards_affected,
        tariffs.tariff_equity,
        tariffs.tariff_first_slab_flags,
        water_loss.city_nrw_heatmap,
        water_loss.nrw_city_trend,
        water_loss.nrw_city_trend_wide,
        water_loss.nrw_ward_monthly_runs,
        water_loss.nrw_chronic_wards,
        water_loss.nrw_correlation_matrix,
    ),
    "models": (
        anomalies.supply_anomaly_detection,
        baselines.naive_forecast_metrics,
        baselines.demand_baseline_forecast,
        baselines.tanker_rule_metrics,
        baselines.tanker_score_auc,
        baselines.tanker_threshold_sweep,
        briefing.publish_fact_sheets,
        briefing.publish_briefings,
        briefing.operations_briefing_run,
        bursts.pipe_burst_risk,
        clusters.ward_access_clusters,
        clusters.ward_cluster_profiles,
        complaint_models.complaint_volume_model,
        complaint_models.complaint_volume_intervals,
        demand.city_demand_forecast,
        demand.demand_model_holdout,
        demand.demand_feature_importance,
        drought.drought_risk_scores,
        drought.drought_risk_forecast,
        severity.deficit_severity_classifier,
        tankers.tanker_features,
        tankers.tanker_schedule,
        training_sets.supply_class_balance,
        training_sets.supply_stratified_folds,
        training_sets.anomaly_oversampling,
        water_use.lpcd_forecast_by_ward_type,
        water_use.lpcd_model_holdout,
        water_use.lpcd_equity_alerts,
        comparison.learner_comparison,
        comparison.classifier_class_reports,
        model_refresh.models_run,
    ),
    "streaming": (
        audit.stream_disruption_audit,
        matching.stream_demand_supply_match,
        scoring.stream_tanker_scoring,
        live_supply.stream_supply_alerts,
        live_supply.stream_city_monthly_supply,
        live_supply.stream_ward_status,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
