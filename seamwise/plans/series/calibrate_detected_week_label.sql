-- uses: detect_week_label, calibrate_week_start
WITH labels AS (
    SELECT dataset_id, if(round(sum(start_corr - end_corr), 9) > 1e-6, 'start', 'end') AS week_label
    FROM detect_week_label GROUP BY dataset_id
), chosen AS (
    SELECT dataset_id, term, week_label, if(week_label = 'start', opening.scalar, closing.scalar) AS fitted
    FROM calibration_quality closing
    JOIN labels USING (dataset_id)
    JOIN (SELECT DISTINCT dataset_id, term, scalar FROM calibrate_week_start) opening USING (dataset_id, term)
)
SELECT dataset_id, term, obs_date, s.index_value * coalesce(fitted, 1) AS index_value, coalesce(fitted, 1) AS scalar,
    week_label
FROM stitch_chunks s LEFT JOIN chosen USING (dataset_id, term)
