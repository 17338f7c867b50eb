"""Data quality checks on the city table and the airport bridge that joins ports to cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import split_part
from landfall.functions.values import present_text
from landfall.operators.profiles import count_by
from landfall.operators.spelling import fuzzy_match_names
from landfall.plans.cleaning.dimensions import (
    CITY_JOIN_CONDITION,
    normalize_airport_columns,
)
from landfall.plans.cleaning.inputs import Inputs
from landfall.runtime import materialize

CITY_LEVEL_COLUMNS = [
    "median_age",
    "male_population",
    "female_population",
    "total_population",
    "foreign_born",
]
HOME_COUNTRY = "US"


def check_cities(cities: DataFrame) -> DataFrame:
    """Check that each city's rows are consistent and its population counts reconcile."""
    has_conflict = " OR ".join(
        f"min({name}) < max({name})" for name in CITY_LEVEL_COLUMNS
    )
    male_female_sum = "cast(male_population AS DECIMAL(20)) + female_population"
    return cities.groupBy("city", "state").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT race) AS n_races"),
        F.expr(f"({has_conflict}) IS TRUE AS rows_disagree"),
        F.expr(f"any({male_female_sum} <> total_population) IS TRUE AS sexes_mismatch"),
        F.expr("any(foreign_born > total_population) IS TRUE AS foreign_exceeds_total"),
        F.expr(
            "try_divide(sum(double(count)), min(total_population)) AS race_coverage"
        ),
    )


def count_bridge_matches(
    travellers: DataFrame, airports: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count the airport and city matches for each port. Inputs are aggregated before joining."""
    airport_counts = count_by(
        airports, "iata_code", "region", "municipality", name="airport_rows"
    )
    joined = airport_counts.join(
        count_by(cities, "city", "state"), F.expr(CITY_JOIN_CONDITION), "left"
    )
    match_counts = joined.groupBy(F.col("iata_code").alias("port")).agg(
        F.expr("sum(airport_rows) AS n_airport_rows"),
        F.expr("count(city) AS n_cities"),
        F.expr("sum(airport_rows * n) AS n_analysis_rows"),
    )
    ports = (
        count_by(travellers, "port", name="n_travellers")
        .join(match_counts, "port", "left")
        .fillna(0)
    )
    return ports.selectExpr(
        "*",
        """CASE WHEN port IS NULL THEN 'no_port'
                WHEN n_airport_rows = 0 THEN 'no_airport'
                WHEN n_cities = 0 THEN 'no_city'
                WHEN n_airport_rows > 1 THEN 'ambiguous'
                ELSE 'linked' END AS status""",
    )


def suggest_cities(
    travellers: DataFrame, airports: DataFrame, cities: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match each port's unmatched airport municipalities to cities in the same state."""
    distinct_airports = airports.withColumnRenamed("iata_code", "port").distinct()
    referenced_airports = distinct_airports.join(
        travellers.select("port").distinct(), "port"
    )
    unmatched = materialize(
        referenced_airports.join(cities, F.expr(CITY_JOIN_CONDITION), "left_anti")
    )
    suggestions = fuzzy_match_names(
        unmatched.selectExpr("region AS area", "municipality AS name"),
        cities.selectExpr("state AS area", "city AS name"),
        max_edits,
    ).toDF("region", "municipality", "suggested_city", "distance")
    joined = unmatched.join(suggestions, ["region", "municipality"], "left")
    return joined.select("port", *suggestions.columns)


def find_foreign_links(
    travellers: DataFrame, raw_airports: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find port-to-city matches that join through a foreign airport.

    Cleaning keeps only the second part of a region code, so ``ES-CA`` matches the state ``CA``. An
    airport's country is its ``iso_country``, falling back to the region prefix if that is missing.
    """
    country = F.coalesce(present_text("iso_country"), split_part("iso_region", "-", 0))
    airports = normalize_airport_columns(raw_airports).withColumn("country", country)
    foreign_airports = airports.filter(
        F.col("country") != HOME_COUNTRY
    ).withColumnRenamed("iata_code", "port")
    airport_counts = count_by(
        foreign_airports,
        "port",
        "country",
        "region",
        "municipality",
        name="airport_rows",
    )
    joined = airport_counts.join(
        count_by(cities, "city", "state"), F.expr(CITY_JOIN_CONDITION)
    )
    return joined.join(
        count_by(travellers, "port", name="n_travellers"), "port"
    ).selectExpr(
        "port",
        "country",
        "city",
        "state",
        "n_travellers",
        "airport_rows * n AS n_analysis_rows",
    )


def city_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cities whose demographics are inconsistent within or across rows."""
    return check_cities(Inputs(spark, data_dir).cities)


def bridge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ports the analysis joins drop or fan out, and how many travellers are affected."""
    inputs = Inputs(spark, data_dir)
    return count_bridge_matches(inputs.travellers, inputs.airports, inputs.cities)


def foreign_airport_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spurious analysis rows caused by a foreign region code matching a state code."""
    inputs = Inputs(spark, data_dir)
    return find_foreign_links(inputs.travellers, inputs.raw("airports"), inputs.cities)


def suggest_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest cities for ports that fail to match because of case, whitespace, accents or typos."""
    inputs = Inputs(spark, data_dir)
    return suggest_cities(inputs.travellers, inputs.airports, inputs.cities)
