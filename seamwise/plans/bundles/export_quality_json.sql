-- uses: bundle_calibration
SELECT *
FROM (
    SELECT bundle_id, term, coalesce(median(ratio) FILTER (chunk_idx > 0), 1) AS median_ratio,
        coalesce(round(stddev_pop(ratio) FILTER (chunk_idx > 0), 9), 0) AS std_ratio, count(*) - 1 AS n_joins
    FROM bundle_seams GROUP BY bundle_id, term
)
FULL JOIN bundle_calibration USING (bundle_id, term)
