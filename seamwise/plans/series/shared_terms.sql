-- uses: current_readings, current_weekly_reference
SELECT dataset_id, term, c.present IS NOT NULL AS in_chunks, r.present IS NOT NULL AS in_reference
FROM (SELECT DISTINCT dataset_id, term, true AS present FROM current_readings) c
FULL JOIN (SELECT DISTINCT dataset_id, term, true AS present FROM current_weekly_reference) r USING (dataset_id, term)
