"""Correlation and regression analysis of city and traveller features across ports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.correlation import (
    rank_correlation_matrix,
    weighted_correlation_matrix,
)
from landfall.operators.records import all_not_null
from landfall.operators.regression import fit_least_squares
from landfall.operators.resampling import permutation_test
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.diversity.profiles import (
    CITY_FEATURES,
    FEATURES,
    build_weighted_analysis_table,
)
from landfall.settings import Settings
from landfall.sources.lake import Lake


def analyse_lake(
    spark: SparkSession, settings: Settings, one_row_per_city: bool = False
) -> DataFrame:
    """Read the lake and compute the Pearson correlation matrix of the five features."""
    analysis_df = build_weighted_analysis_table(
        Lake(spark, settings.output_root).read(), one_row_per_city
    )
    return weighted_correlation_matrix(analysis_df, FEATURES, "weight")


def diversity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inputs to a temporary lake, then correlate city and traveller features."""
    lake = Inputs(spark, data_dir).stored_lake()
    return analyse_lake(spark, Settings(input_root=data_dir, output_root=lake.root))


def diversity_correlation_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix without weighting cities by their number of race rows."""
    analysis_df = build_weighted_analysis_table(
        Inputs(spark, data_dir).lake_tables(), one_row_per_city=True
    )
    return weighted_correlation_matrix(analysis_df, FEATURES, "weight")


def diversity_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation matrix, which is robust to a few very large ports."""
    analysis_df = build_weighted_analysis_table(Inputs(spark, data_dir).lake_tables())
    return rank_correlation_matrix(analysis_df, FEATURES, "weight")


def correlation_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of correlations among the two diversity indices and traveller volume."""
    features = ["race_diversity", "origins_diversity", "total_immigrants"]
    analysis_df = build_weighted_analysis_table(
        Inputs(spark, data_dir).lake_tables(), one_row_per_city=True
    )
    observations = analysis_df.select("port", "city", "state", *features).filter(
        all_not_null(features)
    )
    return permutation_test(observations, features)


def diversity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress origin concentration on race concentration, controlling for median ages and port size."""
    analysis_df = build_weighted_analysis_table(Inputs(spark, data_dir).lake_tables())
    observations = analysis_df.filter(all_not_null(CITY_FEATURES))
    observations = observations.withColumn(
        "log_total_immigrants", F.log("total_immigrants")
    )
    predictors = [*CITY_FEATURES, "immigrants_median_age", "log_total_immigrants"]
    return fit_least_squares(observations, "origins_diversity", predictors)
