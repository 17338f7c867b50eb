"""Port and city profiles, and the analysis table that joins them through airports.

The "diversity" columns are Herfindahl indices, so they measure concentration: 1 means a single
origin or race, and lower means more diverse.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.measures import herfindahl
from landfall.operators.correlation import assemble_features
from landfall.operators.custom import reduce_groups
from landfall.operators.profiles import (
    count_by,
    histograms,
    profile_histograms,
    sketch_median,
)
from landfall.operators.records import union_by_name
from landfall.plans.cleaning.arrivals import flag_invalid, filter_valid_origins
from landfall.plans.cleaning.dimensions import CITY_JOIN_CONDITION
from landfall.plans.cleaning.inputs import Inputs

CITY_FEATURES = ["race_diversity", "residents_median_age"]
PORT_FEATURES = ["total_immigrants", "origins_diversity", "immigrants_median_age"]
FEATURES = CITY_FEATURES + PORT_FEATURES
_LABEL_COLUMNS = ["port", "region", "municipality", "city", "state"]


def build_port_histograms(
    travellers: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Build origin and age histograms by non-null port and any extra grouping keys."""
    return histograms(
        travellers.where("port IS NOT NULL"), ["port", *extra_keys], "origin", "age"
    )


def profile_port_histograms(
    counts: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``build_port_histograms`` output into one row per group with the three port features."""
    profiles = profile_histograms(counts, ["port", *extra_keys], "origin", "age").drop(
        "n_categories"
    )
    return profiles.toDF("port", *extra_keys, *PORT_FEATURES)


def profile_ports(travellers: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute traveller count, origin concentration and lower median age for each non-null port."""
    return profile_port_histograms(
        build_port_histograms(travellers, extra_keys), extra_keys
    )


def profile_cities(cities: DataFrame, one_row_per_city: bool = False) -> DataFrame:
    """Compute each city's race concentration and median age, treating each input row as a category.

    By default a city keeps one row per race row, each with that row's median age, which weights it
    accordingly in downstream statistics. ``one_row_per_city`` takes the minimum median age instead.
    """
    per_city = cities.groupBy("city", "state").agg(
        herfindahl("count").alias("race_diversity"),
        F.min("median_age").alias("residents_median_age"),
    )
    if one_row_per_city:
        return per_city
    per_race = cities.join(per_city.drop("residents_median_age"), ["city", "state"])
    return per_race.withColumnRenamed("median_age", "residents_median_age").select(
        per_city.columns
    )


def join_ports_to_cities(
    ports: DataFrame, airports: DataFrame, cities: DataFrame
) -> DataFrame:
    """Join port and city profiles through every airport row that matches both exactly."""
    port_airports = airports.withColumnRenamed("iata_code", "port").join(ports, "port")
    return port_airports.join(cities, F.expr(CITY_JOIN_CONDITION))


def build_analysis_table(
    tables: Mapping[str, DataFrame], one_row_per_city: bool = False
) -> DataFrame:
    """Build the table of joined port and city features from the three lake tables."""
    city_profiles = profile_cities(tables["cities"], one_row_per_city)
    joined = join_ports_to_cities(
        profile_ports(tables["immigrants"]), tables["airports"], city_profiles
    )
    return joined.select(*_LABEL_COLUMNS, *FEATURES)


def build_weighted_analysis_table(
    tables: Mapping[str, DataFrame], one_row_per_city: bool = False
) -> DataFrame:
    """Return the distinct rows of ``build_analysis_table``, with their frequency as ``weight``.

    Duplicate airport and city rows are aggregated into counts first to avoid join fan-out.
    """
    airports = count_by(
        tables["airports"], *tables["airports"].columns, name="airport_rows"
    )
    city_profiles = profile_cities(tables["cities"], one_row_per_city)
    cities = count_by(city_profiles, *city_profiles.columns, name="city_rows")
    joined = join_ports_to_cities(profile_ports(tables["immigrants"]), airports, cities)
    return joined.selectExpr(
        *_LABEL_COLUMNS, *FEATURES, "airport_rows * city_rows AS weight"
    )


def map_ports_to_cities(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Map each ``port`` to one ``state`` and ``city``, taking the first match in sort order."""
    matched_airports = airports.join(cities, F.expr(CITY_JOIN_CONDITION), "left_semi")
    port_locations = matched_airports.groupBy("iata_code").agg(
        F.expr("min((region, municipality)) AS home")
    )
    return port_locations.select("iata_code", "home.*").toDF("port", "state", "city")


def roll_up_states(
    travellers: DataFrame, airports: DataFrame, cities: DataFrame
) -> DataFrame:
    """Aggregate travellers and residents by state and nationwide, then compute Herfindahl indices."""
    counts = travellers.groupingSets(
        [["port", "origin"], ["port"]], "port", "origin"
    ).count()
    visitors = counts.join(map_ports_to_cities(airports, cities), "port").selectExpr(
        "state",
        "origin",
        "int(origin IS NULL) AS ports",
        "if(origin IS NULL, 0, count) AS visitors",
    )
    residents = cities.selectExpr("state", "race", "double(count) AS residents")
    rollup_counts = (
        union_by_name([visitors, residents])
        .withColumn("state", F.expr("explode(array(state, NULL))"))
        .groupBy("state", "origin", "race")
        .agg(*(F.sum(name).alias(name) for name in ("ports", "visitors", "residents")))
    )
    national_placeholder = cities.sparkSession.sql("SELECT string(NULL) AS state")
    by_state = union_by_name([rollup_counts, national_placeholder]).groupBy("state")
    return by_state.agg(
        F.expr("coalesce(sum(ports), 0) AS n_ports"),
        F.expr("coalesce(sum(visitors), 0) AS total_immigrants"),
        herfindahl("visitors").alias("origins_diversity"),
        herfindahl("residents").alias("race_diversity"),
    ).selectExpr("if(state IS NULL, 'all', 'state') AS level", "*")


def profile_with_unknown_origin(
    business_entries: DataFrame, invalid_origins: DataFrame
) -> DataFrame:
    """Compute each port's concentration with and without a single category for null and invalid origins."""
    counts = count_by(
        business_entries.where("port IS NOT NULL AND age IS NOT NULL"), "port", "origin"
    )
    recoded_counts = (
        flag_invalid(counts, "origin", invalid_origins)
        .groupBy("port", F.expr("if(invalid_origin, NULL, origin) AS origin"))
        .agg(F.sum("n").alias("n"))
    )
    return recoded_counts.groupBy("port").agg(
        F.expr("sum(n) AS n_entries"),
        F.expr("sum(if(origin IS NULL, n, 0)) AS n_unknown"),
        herfindahl("n").alias("diversity_with_unknown"),
        herfindahl("n", "origin IS NOT NULL").alias("origins_diversity"),
    )


def profile_destinations(
    travellers: DataFrame, airports: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute each port's destination concentration and share of in-state destinations.

    Only states in the cities table count as known destinations, which excludes invalid codes.
    """
    counts = count_by(travellers.where("port IS NOT NULL"), "port", "destination")
    states = cities.selectExpr("state AS destination", "true AS known").distinct()
    routes = counts.join(states, "destination", "left").join(
        map_ports_to_cities(airports, cities), "port", "left"
    )
    return routes.groupBy("port", "state").agg(
        F.expr("sum(n) AS n_travellers"),
        F.expr("sum(if(known, n, 0)) AS n_known_destination"),
        F.expr(
            "sum(n * int(destination = state)) / sum(n) FILTER (WHERE known) AS share_in_state"
        ),
        herfindahl("n", "known").alias("destination_concentration"),
    )


def port_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business traveller count, origin concentration and median age for each port."""
    return profile_ports(Inputs(spark, data_dir).travellers)


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's race concentration and median age, with one row per input race row."""
    return profile_cities(Inputs(spark, data_dir).cities)


def port_city_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join port profiles to the profiles of their airports' cities."""
    return build_analysis_table(Inputs(spark, data_dir).lake_tables())


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a five-element feature array for each complete row of the analysis table."""
    return assemble_features(
        port_city_table(spark, data_dir), ["port", "city", "state"], FEATURES
    )


def state_diversity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traveller and resident diversity at state and national level."""
    inputs = Inputs(spark, data_dir)
    return roll_up_states(inputs.travellers, inputs.airports, inputs.cities)


def port_destination_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile destinations by port to check the assumption that port of entry is a proxy for destination."""
    inputs = Inputs(spark, data_dir)
    return profile_destinations(inputs.travellers, inputs.airports, inputs.cities)


def port_profile_unknown_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each port's concentration with unknown origins included and excluded."""
    inputs = Inputs(spark, data_dir)
    return profile_with_unknown_origin(inputs.business_entries, inputs.invalid_origins)


def diversity_by_visa_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ports by visa class, including each class's share of the port total."""
    inputs = Inputs(spark, data_dir)
    entries = filter_valid_origins(
        inputs.entries.where("age IS NOT NULL"), inputs.invalid_origins
    )
    share = F.col("total_immigrants") / F.sum("total_immigrants").over(
        Window.partitionBy("port")
    )
    return profile_ports(entries, ["visa"]).select(
        "port",
        "visa",
        "total_immigrants",
        share.alias("port_share"),
        *PORT_FEATURES[1:],
    )


def approx_median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each port's median traveller age with a quantile sketch (relative rank error 0.0001)."""
    medians = sketch_median(Inputs(spark, data_dir).travellers, ["port"], "age")
    return medians.toDF("port", "n_travellers", "immigrants_median_age")


def user_group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl index of each port's origins with a user-defined Python aggregation."""

    def sum_squared_shares(counts: pd.Series) -> float:
        return counts.div(counts.sum()).pow(2).sum()

    counts = count_by(Inputs(spark, data_dir).travellers, "port", "origin")
    indices = reduce_groups(
        counts, "port", "n", sum_squared_shares, "origins_diversity"
    )
    return indices.withColumnRenamed("n_values", "n_origins")
