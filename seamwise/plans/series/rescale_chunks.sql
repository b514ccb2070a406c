-- uses: seam_ratios
SELECT dataset_id, term, chunk_idx, obs_date, index_value, coalesce(s.scale, 1) AS scale,
    index_value * coalesce(s.scale, 1) AS scaled_value
FROM current_readings LEFT JOIN seam_ratios s USING (dataset_id, term, chunk_idx)
