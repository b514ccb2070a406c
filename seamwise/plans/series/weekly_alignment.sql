-- uses: stitch_chunks, upsample_weekly
SELECT dataset_id, term, week_end, count(index_value) AS n_days, avg(index_value) AS stitched_mean, ref_value,
    CASE WHEN ref_value > 0 AND stitched_mean > 0 THEN ref_value / stitched_mean END AS week_ratio
FROM stitch_chunks JOIN upsample_weekly USING (dataset_id, term, obs_date)
GROUP BY dataset_id, term, week_end, ref_value
