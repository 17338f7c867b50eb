"""The yearly panel of ports and their cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.measures import herfindahl
from landfall.operators.correlation import correlation_matrix
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.diversity.profiles import (
    CITY_FEATURES,
    FEATURES,
    PORT_FEATURES,
    map_ports_to_cities,
    profile_ports,
)
from landfall.plans.merging.editions import (
    current_city_years,
    newest_revisions,
    to_revisions,
)


def profile_city_years(raw_revisions: DataFrame) -> DataFrame:
    """Aggregate the current revisions into one profile per city and year."""
    current = current_city_years(newest_revisions(to_revisions(raw_revisions)))
    return current.groupBy("year", "city", "state").agg(
        herfindahl("count").alias("race_diversity"),
        F.expr("min(median_age) AS residents_median_age"),
        F.expr("min(total_population) AS total_population"),
        F.expr("min(foreign_born) AS foreign_born"),
    )


def build_panel(
    travellers: DataFrame, airports: DataFrame, city_years: DataFrame
) -> DataFrame:
    """Left join each port's yearly profile to its city's profile for that year, if it maps to one city."""
    ports = profile_ports(travellers.filter("year IS NOT NULL"), ["year"])
    ports_with_city = ports.join(
        map_ports_to_cities(airports, city_years), "port", "left"
    )
    panel = ports_with_city.join(city_years, ["year", "city", "state"], "left")
    return panel.select("port", "year", *PORT_FEATURES, "city", "state", *CITY_FEATURES)


def city_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly city profiles with the previous calendar year's race concentration."""
    profiles = profile_city_years(Inputs(spark, data_dir).raw("city_years"))
    city_window = Window.partitionBy("city", "state").orderBy(
        F.col("year").cast("long")
    )
    previous = F.max("race_diversity").over(city_window.rangeBetween(-1, -1))
    return profiles.withColumn("previous_race_diversity", previous)


def port_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traveller features and city demographics for each port and year."""
    inputs = Inputs(spark, data_dir)
    city_years = profile_city_years(inputs.raw("city_years"))
    return build_panel(inputs.travellers, inputs.airports, city_years)


def yearly_diversity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one correlation matrix per year, weighting all ports equally."""
    matrices = correlation_matrix(
        port_year_panel(spark, data_dir), FEATURES, keys=["year"]
    )
    return matrices.withColumnRenamed("n_rows", "n_ports")
