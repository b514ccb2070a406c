-- uses: calibration_quality, sunday_weeks
SELECT dataset_id, term, daily_weekly_corr AS end_corr, start_corr,
    CASE
        WHEN round(start_corr - end_corr, 9) > 1e-6 THEN 'start'
        WHEN round(end_corr - start_corr, 9) > 1e-6 THEN 'end'
        ELSE 'unknown'
    END AS week_label
FROM calibration_quality
LEFT JOIN (
    SELECT dataset_id, term,
        CASE WHEN max(a) - min(a) > 1e-9 * max(a) AND max(b) - min(b) > 1e-9 * max(b) THEN round(corr(a, b), 9) END
            AS start_corr
    FROM sunday_weeks GROUP BY dataset_id, term
) USING (dataset_id, term)
