-- uses: calibration_quality
SELECT dataset_id, term, n_weeks,
    round(regr_slope(ln(week_ratio / scalar), week_end - DATE '2000-01-01') * 365, 9) AS drift_per_year,
    round(max(abs(ln(week_ratio / scalar))), 9) AS max_residual
FROM weekly_alignment JOIN calibration_quality USING (dataset_id, term)
WHERE week_ratio IS NOT NULL AND n_weeks >= 2
GROUP BY ALL
