"""A table that is repeatedly overwritten by a streaming job."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql.types import StructType

from landfall.sources.lake import Lake
from landfall.sources.storage import join_path
from landfall.sources.table import Table

RETAINED_VERSIONS = 3


class LiveTable(Table):
    """A table under ``live/`` whose history does not grow with the number of micro-batches.

    Only the latest ``RETAINED_VERSIONS`` versions written and then replaced by this instance are kept.
    Pre-existing files are never deleted, so each restart leaves one extra version in the history.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(
            lake.spark, join_path(lake.root, "live", name), schema, partition_by
        )
        self._own_folders: set[str] = set()
        self._expendable: deque[str] = deque()

    def _swapped(self, change_dir: str, incoming_dirs: list[str]) -> None:
        pattern = join_path("old", *(f"{name}=*" for name in self.partition_by))
        archived_dirs = {
            subdir.partition("/")[2]
            for subdir in self._storage.find(change_dir, pattern)
        }
        if archived_dirs <= self._own_folders:
            self._expendable.append(change_dir)
        self._own_folders.update(incoming_dirs)
        while len(self._expendable) > RETAINED_VERSIONS:
            self._storage.remove(self._expendable.popleft())
