"""Registry of the report queries available from the command line, keyed by name."""

from landfall.plans.diversity import correlations, origins, profiles
from landfall.plans.exploration import codes, entries
from landfall.plans.flows import daily, patterns
from landfall.plans.loading import deliveries
from landfall.plans.longitudinal import effects, panel
from landfall.plans.models import forecast, missing_values
from landfall.plans.persons import linking, matching, records
from landfall.plans.quality import arrival_checks, lake_checks, links, rejections

REPORTS = {
    query.__name__: query
    for query in (
        deliveries.ingest_sas_files,
        deliveries.check_monthly_deliveries,
        deliveries.sas_schema_drift,
        deliveries.scan_city_csv,
        deliveries.scan_airport_csv,
        lake_checks.lake_completeness_report,
        lake_checks.lake_uniqueness_report,
        lake_checks.null_audit,
        lake_checks.cardinality_gap,
        lake_checks.assert_unique_ids,
        rejections.cleaning_rule_rates,
        rejections.rejected_travellers,
        rejections.incomplete_dimension_rows,
        rejections.completeness_before_cleaning,
        arrival_checks.raw_arrival_profile,
        arrival_checks.repeated_record_report,
        arrival_checks.arrival_plausibility_audit,
        arrival_checks.approx_uniqueness_report,
        arrival_checks.port_month_anomalies,
        links.city_consistency_check,
        links.bridge_coverage,
        links.foreign_airport_links,
        links.suggest_city_matches,
        codes.distinct_code_values,
        codes.drop_placeholder_codes,
        codes.gender_counts,
        entries.sorted_business_entries,
        entries.preview_business_entries,
        entries.top_port_age_groups,
        profiles.port_profile,
        profiles.city_profile,
        profiles.port_city_table,
        profiles.feature_vectors,
        profiles.state_diversity_rollup,
        profiles.port_destination_profile,
        profiles.port_profile_unknown_origin,
        profiles.diversity_by_visa_class,
        profiles.approx_median_age,
        correlations.diversity_correlation,
        correlations.diversity_correlation_per_city,
        correlations.diversity_rank_correlation,
        correlations.correlation_permutation_test,
        correlations.diversity_regression,
        origins.port_origin_counts,
        origins.top_origins_per_port,
        origins.frequent_port_origin_pairs,
        origins.origin_profile,
        origins.origin_mix_drift,
        origins.size_corrected_diversity,
        origins.origin_diversity_intervals,
        origins.similar_ports,
        origins.cluster_ports_by_origin,
        daily.daily_port_flows,
        daily.travellers_present_by_day,
        patterns.stay_length_profile,
        patterns.visa_class_seasonality,
        records.dedupe_by_record_id,
        records.keep_latest_record,
        linking.link_repeat_entries,
        linking.person_level_diversity,
        matching.match_persons_without_ids,
        matching.person_match_accuracy,
        panel.city_year_profile,
        panel.port_year_panel,
        panel.yearly_diversity_correlation,
        effects.panel_fixed_effects,
        effects.diversity_diff_in_diff,
        effects.matched_port_effect,
        effects.city_propensity_scores,
        missing_values.impute_missing_age,
        missing_values.classify_business_visa,
        forecast.forecast_daily_arrivals,
    )
}
