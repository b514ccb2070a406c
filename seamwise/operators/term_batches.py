"""Split requests that exceed the per-export term limit into batches.

All batches of a request share one anchor term, used to normalize their downloads to a common scale. The anchor is
the request's most frequently requested term in its geo, which also links them to as many other requests as possible.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.operators.hot_groups import with_group_totals
from seamwise.operators.places import place
from seamwise.operators.requests import route_resolution
from seamwise.options import MAX_TERMS

_MAX_NON_ANCHOR_TERMS = MAX_TERMS - 1


def term_batches(requests: DataFrame) -> DataFrame:
    """Split each request's terms into batches. Expects requests validated without a term limit."""
    routed = route_resolution(requests).select(
        "request_id", place(), F.array_distinct("terms").alias("terms"), "n_downloads"
    )
    request_terms = routed.select("request_id", "geo", F.explode("terms").alias("term"))
    anchors = (
        with_group_totals(
            request_terms, ["geo", "term"], "request_id", {"demand": (F.sum, F.lit(1))}
        )
        .groupBy("request_id")
        .agg(F.min(F.struct(-F.col("demand"), "term"))["term"].alias("anchor_term"))
    )
    batch_starts = F.sequence(
        F.lit(1), F.greatest(F.size("others"), F.lit(1)), F.lit(_MAX_NON_ANCHOR_TERMS)
    )
    batches = F.transform(
        batch_starts,
        lambda start: F.concat(
            F.array("anchor_term"), F.slice("others", start, _MAX_NON_ANCHOR_TERMS)
        ),
    )
    return (
        routed.join(anchors, "request_id")
        .withColumn("others", F.array_remove("terms", F.col("anchor_term")))
        .select(
            "request_id",
            "anchor_term",
            "n_downloads",
            F.posexplode_outer(batches).alias("batch_no", "batch"),
        )
        .select(
            "request_id",
            "batch_no",
            "anchor_term",
            F.array_join("batch", ",").alias("terms"),
            F.size("batch").alias("n_terms"),
            "n_downloads",
        )
    )


def batch_requests(batches: DataFrame, requests: DataFrame) -> DataFrame:
    """Convert batches to `plan_requests` rows, keyed by a hash of `original_request_id` and `batch_no`."""
    batch_cols = {
        "original_request_id": F.col("request_id"),
        "request_id": F.xxhash64("request_id", "batch_no"),
        "terms_text": F.col("terms"),
    }
    return (
        requests.join(batches.select("request_id", "batch_no", "terms"), "request_id")
        .withColumns(batch_cols)
        .drop("terms")
    )
