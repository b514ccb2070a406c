"""Train a classifier on manual review labels to detect seams with a level shift."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamwise.functions.arrays import array_mean, array_median, array_stddev
from seamwise.functions.stats import round_metric
from seamwise.functions.text import first_matching_label
from seamwise.keys import CHUNK_KEY, SERIES_KEY
from seamwise.operators.stitching import measure_seams
from seamwise.options import BELOW_ONE_VALUE

SMOOTH, STEPPED = "smooth", "stepped"

# Stepped seams are rare, so regularize the coefficients to limit overfitting.
REGULARIZATION = 0.05

FEATURES = (
    "is_unmeasured",
    "unmeasured_share",
    "thinness",
    "least_spread",
    "worst_error",
    "disagreement",
    "rescaling",
    "blind_step",
    "rarity",
)


def seam_features(chunks: DataFrame) -> DataFrame:
    """Compute the `FEATURES` for each seam, aggregated over the terms of the later chunk.

    is_unmeasured, unmeasured_share   whether no term has a valid pair, and the fraction of terms without one
    thinness                          high when there are few valid pairs
    least_spread                      minimum per-term standard deviation of log ratios; high for a misaligned chunk
    worst_error                       maximum standard error of a term's log ratio
    disagreement                      range of log ratios across terms, which should agree as an export has one scale
    rescaling                         how far the ratio is from 1
    blind_step                        largest level shift among terms with no ratio to correct it
    rarity                            inverse of the lowest term level; low values are coarsely quantized
    """
    level = (
        F.greatest(array_mean(F.map_values("readings")), F.lit(0.0)) + BELOW_ONE_VALUE
    )
    term_stats = (
        measure_seams(chunks)
        .withColumns({"level": level, "log_ratios": F.transform("pair_ratios", F.ln)})
        .withColumn(
            "prev_level",
            F.lag("level").over(Window.partitionBy(*SERIES_KEY).orderBy("chunk_idx")),
        )
        .filter("prev_chunk_idx IS NOT NULL")
        .withColumns(
            {
                "log_ratio": array_median(F.col("log_ratios")),
                "spread": array_stddev(F.col("log_ratios")),
            }
        )
    )
    is_unmeasured = F.col("n_valid") == 0
    return term_stats.groupBy(*CHUNK_KEY).agg(
        F.bool_and(is_unmeasured).cast("double").alias("is_unmeasured"),
        F.avg(is_unmeasured.cast("double")).alias("unmeasured_share"),
        (1 / F.sqrt(1 + F.sum("n_valid"))).alias("thinness"),
        _sqrt_transform(F.min("spread")).alias("least_spread"),
        _sqrt_transform(F.max(F.try_divide("spread", F.sqrt("n_valid")))).alias(
            "worst_error"
        ),
        _sqrt_transform(F.max("log_ratio") - F.min("log_ratio")).alias("disagreement"),
        _sqrt_transform(F.min(F.abs("log_ratio"))).alias("rescaling"),
        _sqrt_transform(
            F.max(F.when(is_unmeasured, F.abs(F.ln("level") - F.ln("prev_level"))))
        ).alias("blind_step"),
        (1 / F.min("level")).alias("rarity"),
    )


def label_seams(seams: DataFrame, reviews: DataFrame, test_start: str) -> DataFrame:
    """Add each seam's latest smooth or stepped `verdict`, and its `split_name`.

    The split is train if reviewed before `test_start`, test if on or after it, and unlabelled without a verdict.
    """
    latest_review = F.max(F.struct("reviewed_at", "review_id", "verdict"))
    verdicts = (
        reviews.filter(F.col("verdict").isin(SMOOTH, STEPPED))
        .groupBy(*CHUNK_KEY)
        .agg(
            latest_review["verdict"].alias("verdict"),
            latest_review["reviewed_at"].alias("reviewed_at"),
        )
    )
    is_train = F.col("reviewed_at") < F.lit(test_start).cast("timestamp_ntz")
    split_name = first_matching_label(
        {"unlabelled": F.col("verdict").isNull(), "train": is_train}, "test"
    )
    return (
        seams.join(verdicts, CHUNK_KEY, "left")
        .withColumn("split_name", split_name)
        .drop("reviewed_at")
    )


def fit_fault_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the train split. If either class is missing, the model scores every seam 0.5."""
    training = labelled.filter("split_name = 'train'").select(
        _feature_vector(), _label()
    )
    if training.select("label").distinct().count() < 2:
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES))).alias(
            "features"
        )
        training = labelled.sparkSession.range(2).select(
            zero_vector, F.col("id").alias("label")
        )
    return LogisticRegression(regParam=REGULARIZATION, tol=1e-5).fit(training)


def score_seams(seams: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace the `FEATURES` columns with `fault_score`, the predicted probability that the seam is stepped."""
    passthrough_cols = [name for name in seams.columns if name not in FEATURES]
    scored = model.transform(seams.select(*passthrough_cols, _feature_vector()))
    return scored.select(
        *passthrough_cols,
        round_metric(vector_to_array(F.col("probability"))[1]).alias("fault_score"),
    )


def evaluate_on_test_set(scored: DataFrame) -> DataFrame:
    """Return one row with the test split's class counts and ROC AUC. The AUC is null if either class is missing."""
    test_set = scored.filter("split_name = 'test'")
    count_exprs = [
        F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
        for verdict in (SMOOTH, STEPPED)
    ]
    counts = test_set.agg(*count_exprs)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fault_score", numBins=0)
    auc = (
        evaluator.evaluate(test_set.select("fault_score", _label()))
        if all(counts.first())
        else None
    )
    return counts.withColumn("area_under_roc", F.lit(auc).cast("double"))


def _sqrt_transform(value: Column) -> Column:
    """Take the square root to reduce the influence of outliers on the fit. Nulls become 0."""
    return F.zeroifnull(F.sqrt(value))


def _feature_vector() -> Column:
    return array_to_vector(F.array(*FEATURES)).alias("features")


def _label() -> Column:
    return (F.col("verdict") == STEPPED).cast("double").alias("label")
