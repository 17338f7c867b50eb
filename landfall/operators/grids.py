"""Zero-fill combinations missing from aggregated counts, such as days without travellers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_axis(
    counts: DataFrame, keys: Sequence[str], axis: str, axis_values: Column
) -> DataFrame:
    """Return one row per group and element of the ``axis_values`` array, filling missing counts with zero.

    ``counts`` must have at most one row per group and ``axis`` value; all its other columns are counts.
    A row with a null axis value keeps its group in the output but is otherwise ignored. Other values
    of ``axis`` must be in ``axis_values``, which bounds the data collected per group.
    """
    measures = [name for name in counts.columns if name != axis and name not in keys]
    entry = F.when(F.isnotnull(axis), F.struct(axis, F.struct(*measures)))
    groups = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_found")
    )
    exploded = groups.select(*keys, "_found", F.explode(axis_values).alias(axis))
    filled_measures = [
        F.expr(f"coalesce(_found[{axis}].{name}, 0) AS {name}") for name in measures
    ]
    return exploded.select(*keys, axis, *filled_measures)
