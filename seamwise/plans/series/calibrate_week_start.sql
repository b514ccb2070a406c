-- uses: sunday_weeks
SELECT dataset_id, term, obs_date, s.index_value * coalesce(fitted, 1) AS index_value, coalesce(fitted, 1) AS scalar
FROM stitch_chunks s
LEFT JOIN (SELECT dataset_id, term, median(b / a) AS fitted FROM sunday_weeks GROUP BY ALL) USING (dataset_id, term)
