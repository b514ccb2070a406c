"""Run a job, a stream or a named query from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from seamwise.functions.urls import DEFAULT_BASE_URL
from seamwise.jobs import bundles, datasets, ingest, modelling, planning
from seamwise.jobs.refresh import refresh_series
from seamwise.jobs.store import chunk_store, reference_store
from seamwise.operators.requests import manifest_documents, validate_requests
from seamwise.operators.shape_clusters import N_CLUSTERS
from seamwise.options import (
    MANIFEST_FILE,
    REFERENCE_FILE,
    ScaleMode,
    StitchOptions,
    WeekLabel,
    ZeroPolicy,
)
from seamwise.plans.catalog import named_queries
from seamwise.session import build_session
from seamwise.sinks.tables import write_table
from seamwise.sources.folders import read_bundle_folder, read_export_folder
from seamwise.sources.tables import SCHEMAS, read_tables, stream_table
from seamwise.streaming import downloads, intake, series

OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder that holds the input tables as NAME.parquet",
    },
    "--out": {
        "required": True,
        "help": "folder in which the outputs get their subfolders",
    },
    "--quality-out": {
        "help": "folder for the JSON quality reports; none are written without it"
    },
    "--locale": {"help": "locale of the exports; en-US writes slash dates month first"},
    "--manifest-name": {
        "default": MANIFEST_FILE,
        "help": "file name of the manifests in folders",
    },
    "--reference-name": {
        "default": REFERENCE_FILE,
        "help": "file name of the full-range exports in folders",
    },
    "--zero-policy": {
        "choices": get_args(ZeroPolicy),
        "default": "mask",
        "help": "how zeros enter seam ratios",
    },
    "--scale-mode": {
        "choices": get_args(ScaleMode),
        "default": "chain",
        "help": "how ratios become scales",
    },
    "--week-label": {
        "choices": get_args(WeekLabel),
        "default": "end",
        "help": "which Sunday dates a week",
    },
    "--base-url": {
        "default": DEFAULT_BASE_URL,
        "help": "address of the page that offers the exports",
    },
    "--start": {"required": True, "help": "first day of the range, as year-month-day"},
    "--end": {"required": True, "help": "last day of the range"},
    "--terms": {"required": True, "help": "up to five terms, separated by commas"},
    "--chunk-days": {"type": int, "help": "length of the windows"},
    "--overlap-days": {"type": int, "help": "days that neighbouring windows share"},
    "--geo": {"help": "code of a country or region; worldwide without it"},
    "--chunk-folder": {"help": "folder in the chunks' file names"},
    "--packed": {
        "action": "store_true",
        "help": "write documents as JSON Lines instead of a file each",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail unless every bundle passes the hard checks",
    },
    "--loaded-before": {"help": "take only rows loaded before this UTC time"},
    "--test-from": {
        "required": True,
        "help": "hold out the visual checks from this UTC time on",
    },
    "--model": {"required": True, "help": "output folder of train-seams"},
    "--clusters": {"type": int, "default": N_CLUSTERS, "help": "number of clusters"},
    "--every": {
        "help": "keep running at an interval such as '5 minutes', instead of stopping when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most input files to take up in one batch",
    },
    "--save": {
        "help": "folder to write the result to, instead of showing its first rows"
    },
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of the names that `list` prints",
    },
}

# Mutually exclusive bundle sources; exactly one is required.
BUNDLE_SOURCE_OPTIONS = {
    "--data": "folder that holds the tables bundles.parquet and export_files.parquet",
    "--folders": "folder with one working folder per bundle",
    "--folder": "a single working folder",
}

TABLE_JOB_OPTIONS = ("--data", "--out")
FOLDER_JOB_OPTIONS = ("--out", "--locale", "--manifest-name", "--reference-name")
STREAM_OPTIONS = (*TABLE_JOB_OPTIONS, "--every", "--files-per-batch")
REQUEST_OPTIONS = (
    "--start",
    "--end",
    "--terms",
    "--chunk-days",
    "--overlap-days",
    "--geo",
    "--chunk-folder",
)
METHOD_OPTIONS = ("--zero-policy", "--scale-mode", "--week-label")


@dataclass(frozen=True)
class Call:
    """Context for a CLI invocation, providing the parsed arguments and access to the input tables."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def options(self) -> StitchOptions:
        return StitchOptions(
            self.args.zero_policy, self.args.scale_mode, self.args.week_label
        )

    def tables(self, *names: str) -> list[DataFrame]:
        if self.args.data:
            return read_tables(self.spark, self.args.data, *names)
        return [self._scan(name) for name in names]

    def streams(self, *names: str) -> list[DataFrame]:
        return [
            stream_table(self.spark, self.args.data, name, self.args.files_per_batch)
            for name in names
        ]

    def _scan(self, name: str) -> DataFrame:
        args = self.args
        root = args.folder or args.folders
        is_single_bundle = bool(args.folder)
        if name == "bundles":
            return read_bundle_folder(
                self.spark,
                root,
                args.manifest_name,
                args.reference_name,
                is_single_bundle,
            )
        if name == "export_files":
            return read_export_folder(self.spark, root, args.locale, is_single_bundle)
        return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)


COMMANDS: dict[str, tuple[Callable[[Call], None], tuple[str, ...]]] = {}


def command(*options: str) -> Callable:
    """Register a function as a subcommand with the given options, using its docstring as the help text."""

    def register(handler: Callable[[Call], None]) -> Callable[[Call], None]:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


@command(*TABLE_JOB_OPTIONS, "--base-url", "--packed")
def plan(call: Call) -> None:
    """Write a JSON manifest of overlapping windows for every valid request."""
    planning.write_manifests(
        *call.tables("plan_requests"),
        call.args.out,
        call.args.base_url,
        call.args.packed,
    )


@command(*REQUEST_OPTIONS, "--locale", "--base-url")
def plan_one(call: Call) -> None:
    """Print the manifest for a single request, to be saved as chunks.json in its working folder."""
    args = call.args
    raw_request = {
        "start_text": args.start,
        "end_text": args.end,
        "terms_text": args.terms,
        "chunk_days": args.chunk_days,
        "overlap_days": args.overlap_days,
        "geo": args.geo,
        "hl": args.locale,
        "out_dir": args.chunk_folder,
    }
    request = validate_requests(
        call.spark.createDataFrame([raw_request], SCHEMAS["plan_requests"]).coalesce(1)
    )
    manifest = (
        manifest_documents(request, args.base_url)
        .selectExpr("to_json(manifest)")
        .first()
    )
    if manifest is None:
        sys.exit(f"the request can't be planned: {request.first().status}")
    print(manifest[0])


@command(*TABLE_JOB_OPTIONS, "--base-url")
def worklist(call: Call) -> None:
    """List all downloads required by the requests."""
    planning.write_worklist(
        *call.tables("plan_requests"), call.args.out, call.args.base_url
    )


@command(*TABLE_JOB_OPTIONS)
def batch_terms(call: Call) -> None:
    """Split each request into batches of at most five terms that share an anchor term."""
    planning.write_term_batches(*call.tables("plan_requests"), call.args.out)


@command(*FOLDER_JOB_OPTIONS)
def resolve_paths(call: Call) -> None:
    """Match each manifest entry and reference to a file by normalized path."""
    ingest.record_resolved_paths(*call.tables("bundles", "export_files"), call.args.out)


@command(*FOLDER_JOB_OPTIONS)
def ingest_exports(call: Call) -> None:
    """Load new CSV exports into a long-format table."""
    ingest.ingest_exports(*call.tables("export_files"), call.args.out)


@command(*FOLDER_JOB_OPTIONS)
def ingest_manifests(call: Call) -> None:
    """Load JSON manifests into a table of chunks."""
    ingest.ingest_manifests(*call.tables("bundles"), call.args.out)


@command(*FOLDER_JOB_OPTIONS, "--strict")
def validate(call: Call) -> None:
    """Check whether each bundle can be stitched."""
    bundles.validate_bundles(
        *call.tables("bundles", "export_files"), call.args.out, call.args.strict
    )


@command(*FOLDER_JOB_OPTIONS, "--quality-out", "--strict", "--packed", *METHOD_OPTIONS)
def stitch_bundles(call: Call) -> None:
    """Build calibrated daily CSV files and quality reports from manifests and exports."""
    args = call.args
    inputs = call.tables("bundles", "export_files")
    bundles.stitch_bundles(
        *inputs, args.out, args.quality_out, call.options, args.strict, args.packed
    )


@command(*FOLDER_JOB_OPTIONS, *METHOD_OPTIONS)
def package(call: Call) -> None:
    """Package each stitched bundle as a self-contained folder."""
    bundles.package_bundles(
        *call.tables("bundles", "export_files", "geos"), call.args.out, call.options
    )


@command(*FOLDER_JOB_OPTIONS)
def publish_singles(call: Call) -> None:
    """Publish bundles that are fully covered by a single export."""
    bundles.publish_single_downloads(
        *call.tables("bundles", "export_files", "geos"), call.args.out
    )


@command(*FOLDER_JOB_OPTIONS, "--packed")
def file_provenance(call: Call) -> None:
    """Record provenance for each usable export."""
    bundles.record_file_provenance(
        *call.tables("export_files", "geos"), call.args.out, call.args.packed
    )


@command(*FOLDER_JOB_OPTIONS, "--packed", *METHOD_OPTIONS)
def bundle_provenance(call: Call) -> None:
    """Record provenance for each stitched bundle."""
    inputs = call.tables("bundles", "export_files", "geos")
    bundles.record_bundle_provenance(
        *inputs, call.args.out, call.options, call.args.packed
    )


@command(*TABLE_JOB_OPTIONS)
def store_chunks(call: Call) -> None:
    """Upsert a batch of chunk rows into the chunk store, keeping the latest downloads."""
    chunk_store(call.spark, call.args.out).apply(*call.tables("chunk_readings"))


@command(*TABLE_JOB_OPTIONS)
def store_references(call: Call) -> None:
    """Upsert a batch of full-range rows into the reference store, keeping the latest downloads."""
    reference_store(call.spark, call.args.out).apply(*call.tables("weekly_readings"))


@command(*TABLE_JOB_OPTIONS, *METHOD_OPTIONS)
def stitch(call: Call) -> None:
    """Stitch each dataset's chunks without calibration."""
    datasets.stitch_datasets(
        *call.tables("chunk_readings"), call.args.out, call.options
    )


@command(*TABLE_JOB_OPTIONS, *METHOD_OPTIONS)
def calibrate(call: Call) -> None:
    """Stitch each dataset's chunks and calibrate them against its reference series."""
    datasets.calibrate_datasets(
        *call.tables("chunk_readings", "weekly_readings"), call.args.out, call.options
    )


@command(*TABLE_JOB_OPTIONS, *METHOD_OPTIONS)
def diagnose(call: Call) -> None:
    """Report all errors and warnings from stitching and calibration."""
    inputs = call.tables("datasets", "chunk_readings", "weekly_readings")
    datasets.diagnose_datasets(*inputs, call.args.out, call.options)


@command(*TABLE_JOB_OPTIONS, *METHOD_OPTIONS)
def publish_strict(call: Call) -> None:
    """Publish only the datasets that pass all blocking checks."""
    datasets.publish_strict(
        *call.tables("datasets", "chunk_readings", "weekly_readings"),
        call.args.out,
        call.options,
    )


@command(*TABLE_JOB_OPTIONS, "--loaded-before", *METHOD_OPTIONS)
def refresh(call: Call) -> None:
    """Incrementally refresh a series table, recomputing only datasets with new rows."""
    inputs = call.tables("chunk_readings", "weekly_readings")
    refresh_series(*inputs, call.args.out, call.args.loaded_before, call.options)


@command(*TABLE_JOB_OPTIONS)
def covariates(call: Call) -> None:
    """Build the modelling table of targets and calibrated terms."""
    inputs = call.tables(
        "daily_targets", "datasets", "chunk_readings", "weekly_readings"
    )
    modelling.write_covariates(*inputs, call.args.out)


@command(*TABLE_JOB_OPTIONS, "--test-from")
def train_seams(call: Call) -> None:
    """Train and save a classifier for faulty seams, using manual reviews as labels."""
    modelling.train_seam_model(
        *call.tables("chunk_readings", "seam_reviews"),
        call.args.out,
        call.args.test_from,
    )


@command(*TABLE_JOB_OPTIONS, "--model")
def score_seams(call: Call) -> None:
    """Score every seam with a saved model."""
    modelling.score_new_seams(
        *call.tables("chunk_readings"), call.args.model, call.args.out
    )


@command(*TABLE_JOB_OPTIONS, "--clusters")
def cluster(call: Call) -> None:
    """Cluster series by their day-of-week profile."""
    modelling.cluster_weekday_shapes(
        *call.tables("chunk_readings"), call.args.out, call.args.clusters
    )


@command(*STREAM_OPTIONS)
def stream_exports(call: Call) -> None:
    """Stream new downloads into the export values table."""
    downloads.start_export_ingest(
        *call.streams("export_files"), call.args.out, call.args.every
    ).awaitTermination()


@command(*STREAM_OPTIONS)
def stream_readiness(call: Call) -> None:
    """Track which bundles have all required files."""
    inputs = call.streams("export_files") + call.tables("bundles")
    downloads.start_readiness(
        *inputs, call.args.out, call.args.every
    ).awaitTermination()


@command(*STREAM_OPTIONS, *METHOD_OPTIONS)
def stream_series(call: Call) -> None:
    """Update calibrated series as new readings arrive."""
    inputs = call.streams("chunk_readings", "weekly_readings")
    series.start_calibrated_series(
        *inputs, call.args.out, call.args.every, call.options
    ).awaitTermination()


@command(*STREAM_OPTIONS)
def stream_alerts(call: Call) -> None:
    """Raise and clear alerts for short overlaps and anomalous ratios."""
    series.start_seam_alerts(
        *call.streams("chunk_readings"), call.args.out, call.args.every
    ).awaitTermination()


@command(*STREAM_OPTIONS)
def stream_intake(call: Call) -> None:
    """Monitor ingestion volume, late arrivals and invalid readings per download day."""
    intake.start_intake_monitor(
        *call.streams("chunk_readings"), call.args.out, call.args.every
    ).awaitTermination()


@command("name", "--data", "--save")
def query(call: Call) -> None:
    """Run a named query."""
    result = named_queries()[call.args.name](call.spark, call.args.data)
    if call.args.save:
        write_table(result, call.args.save, call.args.name)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seamwise", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, where spark-submit doesn't give one"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="Describe the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if set(FOLDER_JOB_OPTIONS) <= set(options):
            source_group = subparser.add_mutually_exclusive_group(required=True)
            for option, help_text in BUNDLE_SOURCE_OPTIONS.items():
                source_group.add_argument(option, help=help_text)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, handler in named_queries().items():
            print(f"{name:32}{inspect.getdoc(handler)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        handler(Call(build_session(args.master), args))
    except bundles.FaultyBundlesError as error:
        print(f"faulty bundles: {error}", file=sys.stderr)
        return 1
    return 0
