-- uses: calibration_quality
SELECT dataset_id, term, obs_date, s.index_value * coalesce(scalar, 1) AS index_value,
    coalesce(n_weeks, 0) > 0 AS is_calibrated
FROM stitch_chunks s LEFT JOIN calibration_quality USING (dataset_id, term)
