"""Scalability tests that inspect Spark's physical plans and the distribution of data across tasks."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from landfall.operators.ordering import with_position
from landfall.plans.cleaning.arrivals import filter_by_year
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.diversity import origins, profiles
from landfall.plans.flows import daily, patterns
from landfall.plans.longitudinal import effects
from landfall.plans.persons import records
from landfall.plans.quality import arrival_checks, links
from landfall.runtime import default_options, materialize
from tests.comparing import list_data_files


def weighted_port_city_table(spark, data_dir) -> DataFrame:
    """Build the intermediate table used by the correlation queries, before it is materialized."""
    return profiles.build_weighted_analysis_table(Inputs(spark, data_dir).lake_tables())


SINGLE_SCAN_QUERIES = [
    profiles.port_profile,
    profiles.port_city_table,
    profiles.state_diversity_rollup,
    profiles.diversity_by_visa_class,
    weighted_port_city_table,
    origins.origin_profile,
    origins.origin_mix_drift,
    origins.top_origins_per_port,
    daily.daily_port_flows,
    daily.travellers_present_by_day,
    patterns.stay_length_profile,
    patterns.visa_class_seasonality,
    effects.diversity_diff_in_diff,
    records.dedupe_by_record_id,
    arrival_checks.raw_arrival_profile,
    arrival_checks.approx_uniqueness_report,
    links.bridge_coverage,
]

# Lower the thresholds so that a few thousand rows behave like terabytes would under the defaults.
SMALL_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES)
def test_arrivals_are_scanned_once_and_aggregated_before_any_shuffle(
    spark, sample_data, query
):
    plan = _get_executed_plan(query(spark, sample_data))
    (scan,) = re.finditer(r"FileScan parquet \[[^\]]*i94", plan)
    below_first_shuffle = plan[: scan.start()].rpartition("Exchange hashpartitioning")[
        2
    ]
    assert "partial_" in below_first_shuffle.splitlines()[1]
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    with default_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        profile_plan = _get_executed_plan(profiles.port_profile(spark, sample_data))
        year_filter_plan = _get_executed_plan(
            filter_by_year(Inputs(spark, sample_data).raw("arrivals"), 2016)
        )
    assert "GreaterThanOrEqual(i94visa,1.0), LessThan(i94visa,2.0)" in profile_plan
    assert (
        "struct<i94cit:double,i94port:string,i94bir:double,i94visa:double>"
        in profile_plan
    )
    assert (
        "GreaterThanOrEqual(i94yr,2016.0), LessThan(i94yr,2017.0)" in year_filter_plan
    )


@pytest.fixture
def skewed(spark):
    """Return skewed traveller data in which half the rows share the same port and record ID."""
    return spark.range(0, 80_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS cicid",
        "2016 AS year",
        "1 AS month",
        "if(id % 2 = 0, 'HOT', string(id % 7)) AS port",
        "hash(id) AS origin",
        "30 AS age",
        "'F' AS gender",
    )


def test_skewed_port_partition_is_written_by_multiple_tasks(spark, lake, skewed):
    with default_options(spark, SMALL_SCALE_CONF):
        lake.immigrants.append(skewed)
    assert (
        sum("port=HOT" in path.parts for path in list_data_files(Path(lake.root))) >= 4
    )
    assert lake.immigrants.read().count() == 80_000


def test_join_with_materialized_aggregate_uses_skew_join(spark, skewed):
    with default_options(spark, SMALL_SCALE_CONF):
        joined_df = skewed.join(
            materialize(skewed.groupBy("cicid").count()), "cicid", "left"
        )
        joined_df.toArrow()
    assert "skew=true" in _get_executed_plan(joined_df)


def test_duplicate_sort_keys_are_numbered_by_multiple_tasks(spark, skewed):
    with default_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_position(skewed, ["cicid"])
    partition_sizes_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 80_000 / 4
