"""Jobs for feature preparation, model training and scoring."""

from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from seamwise.filesystem import join_path
from seamwise.keys import CHUNK_KEY, DATASET_KEY, SERIES_KEY
from seamwise.operators.calibration import stitch_and_calibrate
from seamwise.operators.covariates import covariate_legend, covariate_table
from seamwise.operators.readings import current_chunks, current_reference
from seamwise.operators.seam_faults import (
    fit_fault_model,
    evaluate_on_test_set,
    label_seams,
    score_seams,
    seam_features,
)
from seamwise.operators.shape_clusters import (
    N_CLUSTERS,
    cluster_shapes,
    cluster_sizes,
    weekday_shapes,
)
from seamwise.operators.targets import current_targets, target_datasets
from seamwise.scratch import materialize
from seamwise.sinks.tables import (
    repartition_and_sort_by_key,
    replacing,
    run_concurrently,
    write_table,
    write_tables,
)

_MODEL_DIR = "seam_model"


def write_covariates(
    target_rows: DataFrame,
    datasets: DataFrame,
    chunk_rows: DataFrame,
    weekly_rows: DataFrame,
    folder: str,
) -> DataFrame:
    """Build and return the covariate table, stitching only datasets with a target. Writes these tables to `folder`:

    covariates         one row per dataset and target date, sorted by date within each dataset
    covariate_legend   each dataset's mapping of value columns to terms, and its share formula
    """
    dataset_ids = target_datasets(target_rows)
    calibrated = stitch_and_calibrate(
        current_chunks(chunk_rows, dataset_ids),
        current_reference(weekly_rows, dataset_ids),
    )
    covariates = covariate_table(current_targets(target_rows), datasets, calibrated)
    return write_tables(
        folder,
        covariates=repartition_and_sort_by_key(covariates, "dataset_id", "obs_date"),
        covariate_legend=covariate_legend(
            datasets.join(dataset_ids, DATASET_KEY, "left_semi")
        ),
    )["covariates"]


def train_seam_model(
    chunk_rows: DataFrame, reviews: DataFrame, folder: str, test_from: str
) -> DataFrame:
    """Train the fault model on manual reviews made before `test_from` and return all seam scores. Writes to `folder`:

    seam_model           the fitted model, which is constant unless the training data contains both classes
    seam_scores          one row per seam with its split, verdict and score
    seam_model_quality   ranking quality on the test set of seams reviewed later
    """
    labelled = materialize(
        label_seams(seam_features(current_chunks(chunk_rows)), reviews, test_from)
    )
    model = fit_fault_model(labelled)
    scored = score_seams(labelled, model).select(
        *CHUNK_KEY, "split_name", "verdict", "fault_score"
    )

    def save_model() -> None:
        with replacing(chunk_rows.sparkSession, folder, _MODEL_DIR) as path:
            model.save(path)

    def write_metrics() -> None:
        write_table(evaluate_on_test_set(scored), folder, "seam_model_quality")

    write_scores = partial(write_table, scored, folder, "seam_scores")
    return run_concurrently(
        chunk_rows.sparkSession, write_scores, save_model, write_metrics
    )[0]


def score_new_seams(chunk_rows: DataFrame, model_folder: str, folder: str) -> DataFrame:
    """Write and return the `seam_scores` table, using the model that `train_seam_model` saved in `model_folder`."""
    model = LogisticRegressionModel.load(join_path(model_folder, _MODEL_DIR))
    return write_table(
        score_seams(seam_features(current_chunks(chunk_rows)), model),
        folder,
        "seam_scores",
    )


def cluster_weekday_shapes(
    chunk_rows: DataFrame, folder: str, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Cluster series by day-of-week profile and return the assignments. Writes these tables to `folder`:

    cluster_members   one row per series with its cluster and distance to the centroid
    cluster_centres   one row per cluster with its centroid and size
    """
    clustered = cluster_shapes(weekday_shapes(current_chunks(chunk_rows)), n_clusters)
    return write_tables(
        folder,
        cluster_members=clustered.select(*SERIES_KEY, "cluster_id", "centre_distance"),
        cluster_centres=cluster_sizes(clustered),
    )["cluster_members"]
