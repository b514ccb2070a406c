-- uses: shared_terms, stitch_chunks, upsample_weekly
SELECT dataset_id, term, count(a) AS n_days,
    CASE WHEN max(a) - min(a) > 1e-9 * max(abs(a)) AND max(b) - min(b) > 1e-9 * max(abs(b))
        THEN round(corr(a, b), 9) END AS daily_corr
FROM shared_terms
LEFT JOIN (
    SELECT dataset_id, term, index_value AS a, ref_value AS b
    FROM stitch_chunks JOIN upsample_weekly USING (dataset_id, term, obs_date)
    WHERE index_value IS NOT NULL AND ref_value IS NOT NULL
) USING (dataset_id, term)
WHERE in_chunks AND in_reference
GROUP BY dataset_id, term
