"""Deterministic linkage of entries that share an admission or file number, directly or transitively.

A person is almost always a single file number plus the admission numbers that occur with it. File
numbers are connected only when they share an admission number, so the connected components graph
contains just those file numbers, each with an edge to the lowest one for that admission number.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.measures import herfindahl
from landfall.operators.components import connected_components
from landfall.operators.profiles import count_by
from landfall.operators.records import union_by_name
from landfall.plans.cleaning.inputs import Inputs
from landfall.runtime import materialize

# Admission number 0 is a placeholder.
_HAS_ADMNUM = "admnum <> 0"
_MISSING_ADMNUM = "admnum IS NULL OR admnum = 0"


class PersonLinks(NamedTuple):
    """Identifier-to-person mappings. A ``person`` is identified by one of their file numbers.

    ``admissions`` maps each ``admnum`` to its entry count ``n`` and its person, which is null if it
    never occurs with a file number. ``files`` maps each ``insnum`` linked to another to its person.
    """

    admissions: DataFrame
    files: DataFrame


def link_identifiers(entries: DataFrame) -> PersonLinks:
    """Link the admission and file numbers that belong to the same person."""
    id_pairs = entries.filter(_HAS_ADMNUM).select("admnum", "insnum")
    admissions = materialize(
        id_pairs.groupBy("admnum").agg(
            F.expr("count(*) AS n"),
            F.expr("min(insnum) AS insnum"),
            F.expr("min(insnum) < max(insnum) AS bridges"),
        )
    )
    shared_admissions = admissions.filter("bridges").selectExpr("admnum", "insnum AS a")
    edges = id_pairs.toDF("admnum", "b").join(materialize(shared_admissions), "admnum")
    person_lookup = materialize(connected_components(edges).toDF("insnum", "person"))
    return PersonLinks(
        _join_person_by_file_number(admissions, person_lookup).select(
            "admnum", "n", "person"
        ),
        person_lookup,
    )


def _join_person_by_file_number(df: DataFrame, person_lookup: DataFrame) -> DataFrame:
    """Add ``person`` by file number. The many rows with a null join key bypass the join."""
    joined = df.filter("insnum IS NOT NULL").join(person_lookup, "insnum", "left")
    return union_by_name(
        [
            joined.withColumn("person", F.nvl("person", "insnum")),
            df.filter("insnum IS NULL"),
        ]
    )


def summarise_persons(entries: DataFrame, links: PersonLinks) -> DataFrame:
    """Return each ``admnum`` with its person's id (their lowest ``admnum``), admission count and entry count."""
    linked = links.admissions.filter("person IS NOT NULL")
    missing_admnum_counts = count_by(
        entries.filter(_MISSING_ADMNUM).filter("insnum IS NOT NULL"), "insnum"
    )
    by_person = union_by_name(
        [linked, _join_person_by_file_number(missing_admnum_counts, links.files)]
    ).groupBy("person")
    totals = by_person.agg(
        F.expr("min(admnum) AS person_id"),
        F.expr("count(admnum) AS n_admissions"),
        F.expr("sum(n) AS n_entries"),
    )
    unlinked = links.admissions.filter("person IS NULL").selectExpr(
        "admnum", "admnum AS person_id", "1L AS n_admissions", "n AS n_entries"
    )
    return union_by_name(
        [unlinked, linked.join(materialize(totals), "person").select(unlinked.columns)]
    )


def compute_person_diversity(travellers: DataFrame, links: PersonLinks) -> DataFrame:
    """Compute each port's volume and origin concentration, by entries and by distinct persons."""
    visits = travellers.filter("port IS NOT NULL").select(
        "port", "origin", "admnum", "insnum"
    )
    linked = links.admissions.filter("person IS NOT NULL")
    with_admnum = visits.filter(_HAS_ADMNUM).join(linked, "admnum", "left")
    identified = union_by_name(
        [
            with_admnum,
            _join_person_by_file_number(visits.filter(_MISSING_ADMNUM), links.files),
        ]
    ).selectExpr(
        "port",
        "origin",
        "person",
        "nvl2(person, NULL, nullif(admnum, 0)) AS lone_number",
    )
    # Grouping sets find distinct persons per origin and per port (null origin) in a single pass.
    group_cols = ["port", "person", "lone_number"]
    visit_counts = identified.groupingSets(
        [[*group_cols, "origin"], group_cols], *group_cols, "origin"
    ).count()
    per_origin = visit_counts.groupBy("port", "origin").agg(
        F.expr("sum(count) AS entries"),
        F.expr("sum(if(person IS NULL AND lone_number IS NULL, count, 1)) AS persons"),
    )
    return per_origin.groupBy("port").agg(
        F.expr("sum(entries) FILTER (WHERE origin IS NULL) AS n_entries"),
        F.expr("sum(persons) FILTER (WHERE origin IS NULL) AS n_persons"),
        herfindahl("entries", "origin IS NOT NULL").alias("entry_diversity"),
        herfindahl("persons", "origin IS NOT NULL").alias("person_diversity"),
    )


def link_repeat_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every admission number to a person."""
    entries = Inputs(spark, data_dir).entries
    return summarise_persons(entries, link_identifiers(entries))


def person_level_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each port's volume and concentration before and after deduplicating returning travellers."""
    inputs = Inputs(spark, data_dir)
    links = link_identifiers(inputs.entries.filter("insnum IS NOT NULL"))
    return compute_person_diversity(inputs.travellers, links)
