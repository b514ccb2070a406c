"""Jobs for datasets whose exports arrive as `chunk_readings` and `weekly_readings` rows.

Each job fully overwrites its outputs, so rerunning it after a failure leaves no partial or duplicate data.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.jobs.run import StitchRun, stitch_run
from seamwise.keys import DATASET_KEY, SERIES_KEY
from seamwise.operators.diagnostics import (
    delivery_findings,
    noise_findings,
    withheld_datasets,
)
from seamwise.operators.readings import current_chunks, current_reference
from seamwise.operators.stitching import (
    merge_mean,
    runaway_series,
    scale_chunks,
    stitch_quality,
)
from seamwise.options import DEFAULT_OPTIONS, StitchOptions
from seamwise.scratch import cached, materialize
from seamwise.sinks.tables import write_table, write_tables


def stitch_datasets(
    chunk_rows: DataFrame, folder: str, options: StitchOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Stitch every dataset without calibration and return the series. Writes these tables to `folder`:

    stitched         one row per dataset, term and date, sorted by date within each series
    stitch_quality   median, spread and count of the steps between consecutive scales, per series
    runaway_series   series excluded because their cumulative scale diverged
    """
    with cached(
        scale_chunks(current_chunks(chunk_rows), options).drop("pair_ratios")
    ) as scaled:
        return write_tables(
            folder,
            stitched=_sort_series_by_date(merge_mean(scaled)),
            stitch_quality=stitch_quality(scaled),
            runaway_series=runaway_series(scaled),
        )["stitched"]


def calibrate_datasets(
    chunk_rows: DataFrame,
    weekly_rows: DataFrame,
    folder: str,
    options: StitchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stitch and calibrate every dataset and return the series. Writes these tables to `folder`:

    series                one row per dataset, term and date, sorted by date within each series
    stitch_quality        median, spread and count of seam ratios per series
    calibration_quality   calibration scalar and weekly correlation per series
    no_shared_terms       datasets that have no term in common with their reference
    """
    with stitch_run(
        current_chunks(chunk_rows), current_reference(weekly_rows), options
    ) as run:
        stitched_ids = (
            run.scaled.filter("NOT has_run_away").select(*DATASET_KEY).distinct()
        )
        return write_tables(
            folder,
            series=_sort_series_by_date(run.series),
            stitch_quality=run.stitching,
            calibration_quality=run.calibration,
            no_shared_terms=stitched_ids.join(
                run.calibration.select(*DATASET_KEY).distinct(),
                DATASET_KEY,
                "left_anti",
            ),
        )["series"]


def diagnose_datasets(
    datasets: DataFrame,
    chunk_rows: DataFrame,
    weekly_rows: DataFrame,
    folder: str,
    options: StitchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write and return the `findings` table: all delivery, stitching and calibration errors and warnings."""
    with stitch_run(
        current_chunks(chunk_rows), current_reference(weekly_rows), options
    ) as run:
        return write_table(_union_findings(run, datasets), folder, "findings")


def publish_strict(
    datasets: DataFrame,
    chunk_rows: DataFrame,
    weekly_rows: DataFrame,
    folder: str,
    options: StitchOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish only the datasets that pass every blocking check, all-or-nothing per dataset. Writes to `folder`:

    published     calibrated series of the datasets that passed
    withheld      all findings for the datasets that failed, with the most severe as `outcome`
    publication   one row per dataset with its outcome and summary statistics of its rows in `published`

    Returns `publication`, which is written last and serves as the run's completion marker.
    """
    with stitch_run(
        current_chunks(chunk_rows), current_reference(weekly_rows), options
    ) as run:
        findings = materialize(
            _union_findings(run, datasets).unionByName(noise_findings(run.stitching))
        )
        withheld = write_table(
            findings.join(withheld_datasets(findings), DATASET_KEY), folder, "withheld"
        )
        withheld_outcomes = withheld.select(*DATASET_KEY, "outcome").distinct()
        filtered_run = replace(
            run, compared=run.compared.join(withheld_outcomes, DATASET_KEY, "left_anti")
        )
        published = write_table(
            _sort_series_by_date(filtered_run.series), folder, "published"
        )
    summary = published.groupBy(*DATASET_KEY, F.lit("published").alias("outcome")).agg(
        F.count_distinct("term").alias("n_terms"),
        F.count("*").alias("n_rows"),
        F.sum("index_value").alias("value_sum"),
    )
    publication = summary.unionByName(
        withheld_outcomes, allowMissingColumns=True
    ).fillna(0, ["n_terms", "n_rows"])
    return write_table(publication, folder, "publication")


def _union_findings(run: StitchRun, datasets: DataFrame) -> DataFrame:
    return run.findings.unionByName(delivery_findings(datasets, run.scaled))


def _sort_series_by_date(series: DataFrame) -> DataFrame:
    """Sort each series by date. Stitching leaves each series in one partition, so no global sort is needed."""
    return series.sortWithinPartitions(*SERIES_KEY, "obs_date")
