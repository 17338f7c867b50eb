"""The command line: ``python -m landfall <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.correlation import pivot_matrix
from landfall.operators.quality import assert_unique
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.diversity.correlations import analyse_lake
from landfall.plans.diversity.profiles import FEATURES
from landfall.plans.flows.dashboard import load_dashboard
from landfall.plans.loading.inbox import Extraction
from landfall.plans.loading.load import run_load
from landfall.plans.loading.upkeep import BuildRecord, build_with_checkpoints, compact
from landfall.plans.merging.feed import merge_feed
from landfall.plans.merging.reconciling import build_expected_travellers, reconcile
from landfall.plans.quality.lake_checks import check_lake
from landfall.reports import REPORTS
from landfall.runtime import get_session
from landfall.schemas import LOAD_SCHEMA, RAW_FEED_SCHEMA
from landfall.settings import Settings
from landfall.sources.deliveries import open_deliveries
from landfall.sources.lake import Lake
from landfall.streaming.arrivals import stream_port_profiles, stream_travellers
from landfall.streaming.feed_counts import stream_flows, stream_quality
from landfall.streaming.stays import stream_stays
from landfall.streaming.streams import read_parquet_stream

_MAX_DISPLAY_ROWS = 50


class Commands:
    """One method per command. Those that produce a report return it."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.settings = Settings.from_file(options.settings)
        self.inputs = Inputs(spark, self.settings.input_root)
        self.lake = Lake(spark, self.settings.output_root)

    def load(self) -> DataFrame:
        """Load the year's deliveries into the lake and check it."""
        return run_load(self.spark, self.settings, self.options.reload)

    def extract(self) -> DataFrame:
        """Load the SAS files that are new or changed since the last run, and account for every file."""
        extraction = Extraction(self.lake)
        inbox = open_deliveries(self.spark, self.settings.input_root)
        extraction.run(inbox.sas_files(), self.inputs.invalid_origins)
        return extraction.report()

    def build(self) -> None:
        """Build the lake from raw tables year by year, resuming where a run stopped."""
        build_with_checkpoints(
            self.lake, self.inputs, BuildRecord(self.lake, self.options.name)
        )

    def check(self) -> DataFrame:
        """Report the lake's completeness and uniqueness."""
        tables = self.lake.read()
        for table, *columns in self.options.require_unique:
            assert_unique(tables[table], columns)
        return check_lake(tables)

    def analyse(self) -> DataFrame:
        """Correlate the features of the lake's cities and travellers."""
        matrix = analyse_lake(self.spark, self.settings, self.options.one_row_per_city)
        return pivot_matrix(matrix, FEATURES)

    def merge_feed(self) -> None:
        """Merge the arrival feed into the stored travellers."""
        merge_feed(
            self.lake, self.inputs.raw("arrival_feed"), self.inputs.invalid_origins
        )

    def reconcile(self) -> DataFrame:
        """Compare the stored travellers with the arrivals and the feed, and repair them."""
        return reconcile(self.lake, build_expected_travellers(self.inputs))

    def compact(self) -> DataFrame:
        """Merge the traveller table's small files."""
        return compact(self.lake.immigrants)

    def dashboard(self) -> None:
        """Publish the dashboard figures of a day or a range of days."""
        first = self.options.first_day
        last = self.options.last_day or self.options.first_day
        feed = self.inputs.raw("arrival_feed")
        load_dashboard(self.lake, feed, self.inputs.invalid_origins, first, last)

    def stream(self) -> None:
        """Keep a live table current from the files that arrive in a folder."""
        job = self.options.job
        lake = self.lake
        every = self.options.every
        schema = (
            LOAD_SCHEMA if job in ("travellers", "port-profiles") else RAW_FEED_SCHEMA
        )
        rows = read_parquet_stream(self.spark, self.options.folder, schema)
        match job:
            case "travellers":
                query = stream_travellers(
                    rows, self.inputs.invalid_origins, lake, every
                )
            case "port-profiles":
                query = stream_port_profiles(
                    rows, self.inputs.invalid_origins, lake, every
                )
            case "feed-quality":
                query = stream_quality(rows, self.inputs.invalid_origins, lake, every)
            case "state-flows":
                query = stream_flows(rows, lake.airports.read(), lake, every)
            case "stays":
                query = stream_stays(rows, lake, every)
        query.awaitTermination()

    def report(self) -> DataFrame:
        """Run one of the reports on the raw tables under the input root."""
        return REPORTS[self.options.name](self.spark, self.settings.input_root)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per method of ``Commands``, whose docstring is its help."""
    parser = argparse.ArgumentParser(
        prog="landfall", description="Build, check and analyse a lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(method, reports: bool = False) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        sub.set_defaults(method=method, output=None)
        sub.add_argument(
            "--settings", default="landfall.ini", help="INI file with a [lake] section"
        )
        if reports:
            sub.add_argument(
                "--output", help="write the whole report to this new Parquet folder"
            )
        return sub

    command(Commands.load, reports=True).add_argument(
        "--reload",
        action="store_true",
        help="replace the year and the dimensions; do not append",
    )
    command(Commands.extract, reports=True)
    command(Commands.build).add_argument(
        "--name", default="initial", help="a new name starts over"
    )
    command(Commands.check, reports=True).add_argument(
        "--require-unique",
        nargs="+",
        action="append",
        default=[],
        metavar=("TABLE COLUMN", "COLUMN"),
        help="fail if this key repeats",
    )
    command(Commands.analyse, reports=True).add_argument(
        "--one-row-per-city",
        action="store_true",
        help="do not weight cities by their race rows",
    )
    command(Commands.merge_feed)
    command(Commands.reconcile, reports=True)
    command(Commands.compact, reports=True)

    dashboard = command(Commands.dashboard)
    dashboard.add_argument("first_day", type=date.fromisoformat)
    dashboard.add_argument("last_day", type=date.fromisoformat, nargs="?")

    stream = command(Commands.stream)
    jobs = ["travellers", "port-profiles", "feed-quality", "state-flows", "stays"]
    stream.add_argument("job", choices=jobs)
    stream.add_argument("folder")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    command(Commands.report, reports=True).add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command, and print or store the report that it returns."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    report = options.method(Commands(get_session(), options))
    if options.output:
        report.write.parquet(options.output)
    elif report is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
