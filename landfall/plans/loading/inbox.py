"""Scheduled incremental ingestion: each run loads the new or changed SAS files in an inbox.

Travellers are stored separately from the yearly load because each row includes its source file path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.values import whole_number_equals
from landfall.operators.profiles import count_by
from landfall.operators.records import union_by_name
from landfall.plans.cleaning.arrivals import BUSINESS_VISA, to_travellers
from landfall.plans.loading.deliveries import missing_required_columns
from landfall.runtime import materialize
from landfall.schemas import (
    LOAD_SCHEMA,
    TRAVELLER_PARTITION_COLUMNS,
    TRAVELLERS_SCHEMA,
    schema,
)
from landfall.sources.lake import Lake
from landfall.sources.sas_files import (
    limit_arrow_batch_size,
    rebalance_files,
    try_decode_sas,
)

_TRAVELLERS_WITH_SOURCE_SCHEMA = StructType(
    [*TRAVELLERS_SCHEMA, *schema(file_path="string")]
)
_LEDGER_SCHEMA = schema(
    file_path="string",
    checksum="string",
    last_run="int",
    status="string",
    reason="string",
    n_records="bigint",
    n_rejected="bigint",
)
_QUARANTINE_SCHEMA = schema(
    file_path="string", last_run="int", status="string", reason="string"
)
_RUNS_SCHEMA = schema(run="int", n_files="bigint")


class Extraction:
    """The ingestion job and its tables: travellers, file ledger, quarantined files and run history."""

    def __init__(self, lake: Lake):
        self.travellers = lake.table(
            "inbox/business_travellers.parquet",
            _TRAVELLERS_WITH_SOURCE_SCHEMA,
            TRAVELLER_PARTITION_COLUMNS,
        )
        self.ledger = lake.table("inbox/files.parquet", _LEDGER_SCHEMA)
        self.set_aside = lake.table("inbox/bad_files.parquet", _QUARANTINE_SCHEMA)
        self.runs = lake.table("inbox/runs.parquet", _RUNS_SCHEMA)

    def run(self, inbox: DataFrame, invalid_origins: DataFrame) -> None:
        """Ingest the files in ``inbox`` (``file_path``, ``content``) with no matching checksum in the ledger.

        A valid file replaces all rows previously loaded from it. A file that is ``damaged``, or ``unloadable``
        due to a missing column, is quarantined with the reason and leaves the travellers unchanged. The ledger
        is written after the travellers, so the next run completes a failed one.
        """
        run_id = (self.runs.read_for_update().agg(F.max("run")).first()[0] or 0) + 1
        existing_ledger = self.ledger.read_for_update()
        checksums = inbox.select("file_path", F.sha2("content", 256).alias("checksum"))
        pending_files = materialize(
            checksums.join(existing_ledger, ["file_path", "checksum"], "left_anti")
        )

        if not pending_files.isEmpty() or not self.ledger.exists():
            with limit_arrow_batch_size(inbox.sparkSession):
                decoded = materialize(
                    try_decode_sas(
                        rebalance_files(inbox, wanted=pending_files), LOAD_SCHEMA
                    )
                )
            checks = materialize(_validate_files(decoded))
            valid_files = checks.filter("status = 'loaded'")
            travellers = to_travellers(
                decoded.join(valid_files, "file_path", "left_semi"), invalid_origins
            )
            self._store(
                travellers.select(_TRAVELLERS_WITH_SOURCE_SCHEMA.names), valid_files
            )

            file_stats = checks.join(
                count_by(travellers, "file_path"), "file_path", "left"
            )
            entries = file_stats.join(pending_files, "file_path").withColumns(
                {
                    "last_run": F.lit(run_id),
                    "n_rejected": F.expr("n_business - nvl(n, 0)"),
                }
            )
            ledger = materialize(
                union_by_name(
                    [
                        existing_ledger.join(pending_files, "file_path", "left_anti"),
                        entries,
                    ]
                )
            )
            self.set_aside.replace(ledger.filter("status <> 'loaded'"))
            self.ledger.replace(ledger)
        self.runs.append(
            pending_files.selectExpr(f"{run_id} AS run", "count(*) AS n_files")
        )

    def report(self) -> DataFrame:
        """Return every file in the ledger with its stored row count. Quarantined files have null counts."""
        stored_counts = count_by(self.travellers.read(), "file_path")
        return (
            self.ledger.read()
            .join(stored_counts, "file_path", "left")
            .selectExpr(
                "file_path",
                "last_run",
                "status",
                "n_records",
                "n_rejected",
                "if(status = 'loaded', nvl(n, 0), NULL) AS n_stored",
            )
        )

    def _store(self, incoming: DataFrame, files: DataFrame) -> None:
        """Overwrite only the partitions with existing rows from these files, and append to the others."""
        table = self.travellers
        stored = self.travellers.read_for_update()
        stale_partitions = table.partitions_of(
            stored.join(files, "file_path", "left_semi")
        )
        if stale_partitions:
            merged = union_by_name(
                [stored.join(files, "file_path", "left_anti"), incoming]
            )
            table.replace(
                merged.filter(table.within(stale_partitions)),
                stale_partitions.__contains__,
            )
        table.append(incoming.filter(~table.within(stale_partitions)))


def _validate_files(decoded: DataFrame) -> DataFrame:
    """Return each file's ``status``, with a ``reason`` if invalid or ``n_records`` and ``n_business`` if valid."""
    files = decoded.groupBy("file_path").agg(
        F.min("error").alias("error"),
        missing_required_columns(F.split(F.min("layout"), ",")).alias("lacking"),
        F.expr("count_if(record_no > 0) AS n_records"),
        F.count_if(whole_number_equals("i94visa", BUSINESS_VISA)).alias("n_business"),
    )
    reason_sql = (
        "nvl(error, if(size(lacking) > 0, 'Lacks ' || array_join(lacking, ', '), NULL))"
    )
    return files.withColumn("reason", F.expr(reason_sql)).selectExpr(
        "file_path",
        "nvl2(error, 'damaged', nvl2(reason, 'unloadable', 'loaded')) AS status",
        "reason",
        "nvl2(reason, NULL, n_records) AS n_records",
        "nvl2(reason, NULL, n_business) AS n_business",
    )
