-- uses: stitch_quality, calibration_quality, daily_reference_correlation
SELECT * EXCLUDE (grades), grades[1] AS weekly_grade, grades[2] AS daily_grade
FROM (
    SELECT dataset_id, term, std_ratio, daily_weekly_corr, daily_corr,
        CASE WHEN std_ratio < 0.10 THEN 'typical' WHEN std_ratio > 0.15 THEN 'noisy' ELSE 'borderline' END
            AS ratio_grade,
        [
            CASE
                WHEN r IS NULL THEN 'unknown'
                WHEN r < 0.3 THEN 'suspect'
                WHEN r BETWEEN 0.5 AND 0.8 THEN 'expected'
                WHEN r > 0.95 THEN 'no_new_information'
                ELSE 'borderline'
            END
            FOR r IN [daily_weekly_corr, daily_corr]
        ] AS grades
    FROM stitch_quality
    LEFT JOIN calibration_quality USING (dataset_id, term)
    LEFT JOIN daily_reference_correlation USING (dataset_id, term)
)
