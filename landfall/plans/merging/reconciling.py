"""Reconcile the stored travellers with their sources row by row, and repair any differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.records import union_by_name
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.merging.feed import (
    ProfileStore,
    get_latest_messages,
    messages_to_travellers,
)
from landfall.runtime import materialize
from landfall.schemas import (
    RECORD_KEY,
    TRAVELLER_PARTITION_COLUMNS,
    TRAVELLERS_SCHEMA,
    schema,
)
from landfall.sources.lake import Lake
from landfall.sources.table import Table

_DIFFERENCES_SCHEMA = StructType(
    [*TRAVELLERS_SCHEMA, *schema(n_missing="bigint", n_surplus="bigint")]
)
_COUNT_COLUMNS = ["n_expected", "n_stored", "n_missing", "n_surplus", "n_after"]


def traveller_differences_table(lake: Lake) -> Table:
    """Return the audit table of missing and surplus rows, with counts, from the latest reconciliation."""
    return lake.table("audit/traveller_differences.parquet", _DIFFERENCES_SCHEMA)


def build_expected_travellers(inputs: Inputs) -> DataFrame:
    """Build the expected table contents by applying the full feed to the travellers from all arrivals."""
    latest_messages = materialize(get_latest_messages(inputs.raw("arrival_feed")))
    unchanged = inputs.travellers.join(latest_messages, RECORD_KEY, "left_anti").select(
        TRAVELLERS_SCHEMA.names
    )
    return union_by_name(
        [unchanged, messages_to_travellers(latest_messages, inputs.invalid_origins)]
    )


def reconcile(lake: Lake, expected: DataFrame) -> DataFrame:
    """Repair the stored travellers to match ``expected``, and return before/after counts per port and year.

    Rows are compared on all columns with null-safe equality, and duplicates are counted. Differences are
    saved before any repair, and only partitions with differences are rewritten.
    """
    table = lake.immigrants
    audit_table = traveller_differences_table(lake)
    stored = table.read_for_update()
    deltas = union_by_name(
        [expected.selectExpr("*", "1 AS step"), stored.selectExpr("*", "-1 AS step")]
    )
    mismatches = (
        deltas.groupBy(TRAVELLERS_SCHEMA.names)
        .agg(F.sum("step").alias("net"))
        .filter("net <> 0")
    )
    audit_table.replace(
        mismatches.selectExpr(
            "*", "greatest(net, 0) n_missing", "greatest(-net, 0) n_surplus"
        )
    )

    differences = audit_table.read()
    counts_before = materialize(
        stored.groupBy(TRAVELLER_PARTITION_COLUMNS).agg(F.expr("count(*) AS n_stored"))
    )
    if affected_partitions := table.partitions_of(differences):
        table.replace(
            expected.filter(table.within(affected_partitions)),
            affected_partitions.__contains__,
        )
        ProfileStore(lake).recount(lambda: affected_partitions)

    rows_after = table.read_for_update().selectExpr("*", "1L AS n_after")
    counts = union_by_name([counts_before, differences, rows_after]).fillna(
        0, _COUNT_COLUMNS[1:]
    )
    counts = counts.withColumn("n_expected", F.expr("n_stored + n_missing - n_surplus"))
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return materialize(counts.groupBy(TRAVELLER_PARTITION_COLUMNS).agg(*totals))
