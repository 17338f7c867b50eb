"""Compare every query expressible in SQL with its DuckDB statement on sample, edge-case and empty data."""

import pytest

from landfall.plans.diversity import correlations, origins, profiles
from landfall.plans.exploration import codes, entries
from landfall.plans.flows import daily, dashboard, patterns
from landfall.plans.loading import deliveries, extracts
from landfall.plans.longitudinal import effects, panel
from landfall.plans.merging import editions, feed
from landfall.plans.persons import linking, records
from landfall.plans.quality import arrival_checks, lake_checks, links, rejections
from landfall.statements import load_statement
from tests.comparing import assert_matches_sql

SAME_NAME_QUERIES = [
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
    correlations.diversity_correlation,
    correlations.diversity_correlation_per_city,
    correlations.diversity_rank_correlation,
    origins.port_origin_counts,
    origins.top_origins_per_port,
    origins.frequent_port_origin_pairs,
    origins.origin_profile,
    origins.origin_mix_drift,
    origins.size_corrected_diversity,
    origins.similar_ports,
    daily.daily_port_flows,
    daily.travellers_present_by_day,
    patterns.stay_length_profile,
    patterns.visa_class_seasonality,
    records.dedupe_by_record_id,
    records.keep_latest_record,
    linking.link_repeat_entries,
    linking.person_level_diversity,
    panel.city_year_profile,
    panel.port_year_panel,
    panel.yearly_diversity_correlation,
    effects.diversity_diff_in_diff,
    effects.matched_port_effect,
]

STATEMENTS = {query: query.__name__ for query in SAME_NAME_QUERIES} | {
    extracts.read_lake_partitions: "travellers_in_largest_state",
    deliveries.check_monthly_deliveries: "monthly_deliveries",
    deliveries.scan_city_csv: "city_csv_rows",
    deliveries.scan_airport_csv: "airport_csv_rows",
    feed.merge_arrival_feed: "merged_travellers",
    feed.refresh_port_profile: "refreshed_port_profile",
    editions.merge_city_years: "current_city_years",
    editions.merge_airport_edition: "merged_airports",
    codes.user_scalar_function: "airport_regions",
    profiles.user_group_aggregate: "origin_concentration",
    dashboard.daily_dashboard_load: "daily_figures",
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, on_all_data, query):
    sql = load_statement(STATEMENTS[query])
    on_all_data(
        lambda data_dir: assert_matches_sql(query(spark, data_dir), sql, data_dir)
    )
