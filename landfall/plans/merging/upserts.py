"""Upsert rows into a table by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from landfall.operators.records import union_by_name
from landfall.sources.table import Table


def upsert(
    table: Table, incoming: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite the affected partitions with the deduplicated union of stored and incoming rows.

    ``deduplicate`` must return one row per key, and the key must determine the partition. If it is insensitive
    to row order and duplicates, the upsert is order-independent and idempotent, so failed batches can be retried.
    """
    affected_partitions = table.partitions_of(incoming)
    stored = table.read_for_update().filter(table.within(affected_partitions))
    table.replace(
        deduplicate(union_by_name([stored, incoming])), affected_partitions.__contains__
    )
