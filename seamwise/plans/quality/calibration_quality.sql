-- uses: shared_terms, weekly_alignment
SELECT dataset_id, term, count(a) AS n_weeks, coalesce(median(b / a), 1) AS scalar,
    CASE WHEN max(a) - min(a) > 1e-9 * max(a) AND max(b) - min(b) > 1e-9 * max(b) THEN round(corr(a, b), 9) END
        AS daily_weekly_corr
FROM shared_terms
LEFT JOIN (
    SELECT dataset_id, term, stitched_mean AS a, ref_value AS b FROM weekly_alignment WHERE week_ratio IS NOT NULL
) USING (dataset_id, term)
WHERE in_chunks AND in_reference
GROUP BY dataset_id, term
