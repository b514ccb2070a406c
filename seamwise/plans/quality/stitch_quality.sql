-- uses: seam_ratios
SELECT dataset_id, term, coalesce(median(ratio), 1) AS median_ratio,
    coalesce(round(stddev_pop(ratio), 9), 0) AS std_ratio, count(ratio) AS n_joins
FROM first_chunk_terms LEFT JOIN seam_ratios USING (dataset_id, term)
GROUP BY ALL
