"""Batch jobs for `bundles` and `export_files` rows, loaded from either tables or folders.

Each job is idempotent: it fully overwrites its outputs, so rerunning after an interruption leaves no partial
or duplicate data.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.jobs.run import StitchRun, stitch_run
from seamwise.operators.bundles import (
    bundle_chunks,
    bundle_exports,
    bundle_outcomes,
    bundle_reference,
    bundle_terms,
    rekey_by_bundle,
    failed_single_exports,
    quality_reports,
    single_exports,
    single_series,
    filter_stitchable_exports,
)
from seamwise.operators.diagnostics import BLOCKING_CODES, noise_findings
from seamwise.operators.file_checks import current_exports, with_profile
from seamwise.operators.provenance import (
    bundle_provenance,
    export_columns,
    file_provenance,
    series_columns,
)
from seamwise.options import (
    DEFAULT_OPTIONS,
    PROVENANCE_SUFFIX,
    SERIES_FILE,
    StitchOptions,
)
from seamwise.scratch import cached, materialize
from seamwise.sinks.documents import write_documents
from seamwise.sinks.markdown import bundle_markdown, file_markdown
from seamwise.sinks.packages import read_packages, write_packages
from seamwise.sinks.quality_json import write_quality_json
from seamwise.sinks.tables import run_concurrently, write_table, write_tables
from seamwise.sinks.wide_csv import csv_documents, write_wide_csv
from seamwise.sources.exports import deduplicate_files


class FaultyBundlesError(RuntimeError):
    """Raised in strict mode if any bundle fails a blocking check."""


@dataclass(frozen=True)
class BundleRun(StitchRun):
    """A stitch run over valid bundles, with their parsed exports (`sound`) and validation outcomes for all bundles."""

    sound: DataFrame
    outcomes: DataFrame

    @property
    def bundle_series(self) -> DataFrame:
        return rekey_by_bundle(self.series).drop("is_calibrated")

    @property
    def warnings(self) -> DataFrame:
        return rekey_by_bundle(
            self.findings.unionByName(noise_findings(self.stitching))
        )

    @property
    def reports(self) -> DataFrame:
        return quality_reports(self.stitching, self.calibration)

    def provenance(
        self, bundles: DataFrame, geos: DataFrame, options: StitchOptions
    ) -> DataFrame:
        columns = series_columns(self.sound, self.calibration)
        return bundle_provenance(
            bundles, self.sound, self.reports, columns, geos, options
        )


@contextmanager
def bundle_run(
    bundles: DataFrame, files: DataFrame, options: StitchOptions = DEFAULT_OPTIONS
) -> Iterator[BundleRun]:
    """Parse each required file once, validate all bundles, then stitch and calibrate the valid ones."""
    exports = materialize(bundle_exports(bundles, files))
    outcomes = materialize(bundle_outcomes(exports))
    valid_exports = filter_stitchable_exports(exports, outcomes)
    with stitch_run(
        bundle_chunks(valid_exports), bundle_reference(valid_exports), options
    ) as run:
        yield BundleRun(run.scaled, run.compared, valid_exports, outcomes)


def validate_bundles(
    bundles: DataFrame, files: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Write and return the `outcomes` table. If `strict`, raise after writing if any bundle is invalid."""
    outcomes = write_table(
        bundle_outcomes(bundle_exports(bundles, files)), folder, "outcomes"
    )
    if strict:
        _raise_on_failures(_get_failure_codes(outcomes))
    return outcomes


def stitch_bundles(
    bundles: DataFrame,
    files: DataFrame,
    series_folder: str,
    quality_folder: str | None = None,
    options: StitchOptions = DEFAULT_OPTIONS,
    strict: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Build and return calibrated daily series for all valid bundles. Outputs in `series_folder`:

    series     one row per bundle, term and date
    csv        the same data as one wide-format CSV file per bundle
    outcomes   each bundle's validation result: ok or its failure code
    warnings   short overlaps, noisy ratios, seams and terms that couldn't be measured, etc.

    If `quality_folder` is set, write one JSON report per bundle to its `quality` subfolder. If `strict`, invalid
    bundles, short overlaps and noisy ratios are recorded and then fail the run before any series is written.
    If `packed`, write the CSV documents and reports as JSON Lines instead of individual files.
    """
    with bundle_run(bundles, files, options) as run:

        def write_diagnostics() -> dict[str, DataFrame]:
            return write_tables(
                series_folder, outcomes=run.outcomes, warnings=run.warnings
            )

        # Each step builds its own query plan so that executors can start before all plans are built.
        series = run.bundle_series
        steps = [
            lambda: write_table(series, series_folder, "series"),
            lambda: write_wide_csv(
                series, bundle_terms(run.sound), series_folder, packed
            ),
        ]
        if strict:
            blocking_warnings = write_diagnostics()["warnings"].filter(
                F.col("code").isin(*BLOCKING_CODES)
            )
            _raise_on_failures(
                _get_failure_codes(run.outcomes).unionByName(
                    blocking_warnings.select("code")
                )
            )
        else:
            steps.append(write_diagnostics)
        if quality_folder:
            steps.append(
                lambda: write_quality_json(run.reports, quality_folder, packed)
            )
        return run_concurrently(bundles.sparkSession, *steps)[0]


def publish_single_downloads(
    bundles: DataFrame, files: DataFrame, geos: DataFrame, folder: str
) -> DataFrame:
    """Publish bundles that are fully covered by a single export and return their series. Outputs in `folder`:

    single_series       one row per bundle, term and date, with values as exported
    single_provenance   one provenance record per published bundle
    single_failures     bundles whose file is missing or unreadable
    """
    with cached(single_exports(bundles, files)) as exports:
        return write_tables(
            folder,
            single_series=single_series(exports),
            single_provenance=file_provenance(exports.filter("fault IS NULL"), geos),
            single_failures=failed_single_exports(exports),
        )["single_series"]


def record_file_provenance(
    files: DataFrame, geos: DataFrame, folder: str, packed: bool = False
) -> DataFrame:
    """Write and return the `file_provenance` table, and render each record as Markdown in `file_documents`."""
    lineage = file_provenance(current_exports(files), geos, "hl", export_columns())
    records = write_table(lineage, folder, "file_provenance")
    documents = records.select("file_id", file_markdown())
    write_documents(
        documents, folder, "file_documents", f"export{PROVENANCE_SUFFIX}", packed
    )
    return records


def record_bundle_provenance(
    bundles: DataFrame,
    files: DataFrame,
    geos: DataFrame,
    folder: str,
    options: StitchOptions = DEFAULT_OPTIONS,
    packed: bool = False,
) -> DataFrame:
    """Write and return the `bundle_provenance` table, and render each record as Markdown in `bundle_documents`."""
    with bundle_run(bundles, files, options) as run:
        records = write_table(
            run.provenance(bundles, geos, options), folder, "bundle_provenance"
        )
    documents = records.select("bundle_id", bundle_markdown())
    write_documents(
        documents,
        folder,
        "bundle_documents",
        SERIES_FILE.replace(".csv", PROVENANCE_SUFFIX),
        packed,
    )
    return records


def package_bundles(
    bundles: DataFrame,
    files: DataFrame,
    geos: DataFrame,
    folder: str,
    options: StitchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Package each valid bundle in its own folder and return one row per written document. Outputs in `folder`:

    packages   one folder per bundle, with its manifest, downloads, series, quality report and provenance documents
    left_out   excluded bundles that have a manifest, with their failure codes
    """
    with bundle_run(bundles, files, options) as run:
        exports = file_provenance(
            with_profile(run.sound), geos, "hl", export_columns(), "chunk_idx"
        )
        file_contents = deduplicate_files(files.select("file_id", "csv_text"))
        records = materialize(run.provenance(bundles, geos, options))
        series = csv_documents(run.bundle_series, bundle_terms(run.sound))
        write_packages(
            exports.join(file_contents.hint("merge"), "file_id"),
            records,
            series,
            folder,
        )
        write_table(run.outcomes.filter("outcome != 'ok'"), folder, "left_out")
    return read_packages(bundles.sparkSession, folder)


def _get_failure_codes(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("outcome != 'ok'").select(F.col("outcome").alias("code"))


def _raise_on_failures(failures: DataFrame) -> None:
    """Raise FaultyBundlesError with a count per failure code if there are any failures."""
    counts = sorted(failures.groupBy("code").count().collect())
    if counts:
        raise FaultyBundlesError(", ".join(f"{count} {code}" for code, count in counts))
