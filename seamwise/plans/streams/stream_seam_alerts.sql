-- uses: stitch_quality
SELECT dataset_id, term, count(*) FILTER (n_overlap < 3) AS n_short, count(*) FILTER (n_valid = 0) AS n_unmeasured,
    std_ratio
FROM seam_ratios JOIN stitch_quality USING (dataset_id, term)
GROUP BY dataset_id, term, std_ratio
HAVING n_short > 0 OR n_unmeasured > 0 OR std_ratio > 0.15
