"""Lake maintenance: yearly appends and reloads, resumable builds, and file compaction."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.profiles import count_by
from landfall.plans.cleaning.arrivals import filter_by_year, to_travellers
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.merging.feed import ProfileStore, reset_applied_messages
from landfall.runtime import materialize
from landfall.sources.lake import Lake
from landfall.sources.storage import Storage, join_path
from landfall.sources.table import Table

# Roughly 100 MB of traveller rows per file.
ROWS_PER_FILE = 10_000_000


def append_year(
    lake: Lake, raw: DataFrame, invalid_origins: DataFrame, year: int
) -> None:
    """Append a year's travellers, even if that year has already been loaded."""
    lake.immigrants.append(to_travellers(filter_by_year(raw, year), invalid_origins))
    _recompute_profiles(lake, year)


def reload_year(
    lake: Lake, raw: DataFrame, invalid_origins: DataFrame, year: int | None
) -> None:
    """Overwrite all of a year's partitions, including ports with no new rows. Other years are unchanged.

    This discards the feed's changes to that year, so its messages are marked as unapplied.
    """
    travellers = to_travellers(filter_by_year(raw, year), invalid_origins)
    reset_applied_messages(lake, year)
    lake.immigrants.replace(travellers, lambda partition: partition.year == year)
    _recompute_profiles(lake, year)


def _recompute_profiles(lake: Lake, year: int | None) -> None:
    ProfileStore(lake).recount(
        lambda: {part for part in lake.immigrants.partitions() if part.year == year}
    )


def get_distinct_years(travellers: DataFrame) -> list[int | None]:
    """Return the distinct years in ascending order, with null last."""
    years = [row.year for row in travellers.select("year").distinct().collect()]
    return sorted(years, key=lambda year: (year is None, year))


class BuildRecord:
    """Track completed build steps with one marker file per step under the lake root."""

    def __init__(self, lake: Lake, build_name: str = "initial"):
        self._storage = Storage(lake.spark, lake.root)
        self._folder = join_path(lake.root, "_builds", build_name)

    def years(self, travellers: DataFrame) -> list[int | None]:
        """Return the years to build. The first run saves them so restarts avoid scanning the source."""
        years_path = join_path(self._folder, "years.json")
        if not self._storage.exists(years_path):
            temp_path = f"{years_path}.{uuid.uuid4().hex}"
            self._storage.write_text(
                temp_path, json.dumps(get_distinct_years(travellers))
            )
            self._storage.move(temp_path, years_path)
        return json.loads(self._storage.read_text(years_path))

    def is_finished(self, step: str) -> bool:
        return self._storage.exists(join_path(self._folder, step))

    def finish(self, step: str) -> None:
        self._storage.write_text(join_path(self._folder, step), "")


def build_with_checkpoints(
    lake: Lake, inputs: Inputs, checkpoint: BuildRecord
) -> list[str]:
    """Build each year of travellers, then cities, then airports; return the steps that were run.

    Completed steps are skipped. The others overwrite their part of the lake, including any output
    from an earlier attempt, so a build can be stopped and restarted at any point.
    """
    raw = inputs.raw("arrivals")
    # Run one empty step if there are no travellers, so the table is still created.
    steps: dict[str, Callable[[], None]] = {
        f"immigrants-{year}": partial(
            reload_year, lake, raw, inputs.invalid_origins, year
        )
        for year in checkpoint.years(inputs.travellers) or [None]
    }
    steps["cities"] = partial(lake.cities.replace, inputs.cities)
    steps["airports"] = partial(lake.airports.replace, inputs.airports)

    pending_steps = [step for step in steps if not checkpoint.is_finished(step)]
    for step in pending_steps:
        steps[step]()
        checkpoint.finish(step)
    return pending_steps


def count_files(table: Table) -> DataFrame:
    """Return ``n_files`` and ``n_rows`` for each partition."""
    files = count_by(_read_with_file_metadata(table), *table.partition_by, "_file")
    return files.groupBy(table.partition_by).agg(
        F.expr("count(*) AS n_files"), F.expr("sum(n) AS n_rows")
    )


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact partitions that have more files than their row count requires, preserving every row.

    Large partitions are split into one task per output file. Rows are salted by source file and row
    index, which is deterministic across task retries. Returns ``count_files`` from before compaction.
    """
    table.recover()
    counts_before = materialize(count_files(table))
    with_targets = counts_before.withColumn(
        "_pieces", F.ceil(F.col("n_rows") / rows_per_file)
    )
    fragmented = with_targets.filter("n_files > _pieces")
    if partitions := table.partitions_of(fragmented):
        join_condition = " AND ".join(
            f"stored.{name} <=> plan.{name}" for name in table.partition_by
        )
        stored = (
            _read_with_file_metadata(table)
            .filter(table.within(partitions))
            .alias("stored")
        )
        rows = stored.join(fragmented.alias("plan"), F.expr(join_condition)).select(
            "stored.*", "_pieces"
        )
        n_rows = fragmented.agg(F.sum("n_rows")).first()[0]
        n_tasks = max(
            ceil(n_rows / rows_per_file), table.spark.sparkContext.defaultParallelism
        )
        salt = F.pmod(F.xxhash64("_file", "_row"), "_pieces")
        task_id = F.pmod(F.hash(*table.partition_by) + salt, n_tasks).cast("int")
        table.replace(
            rows.repartitionById(n_tasks, task_id),
            partitions.__contains__,
            arranged=True,
        )
    return counts_before


def _read_with_file_metadata(table: Table) -> DataFrame:
    return table.read().selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
