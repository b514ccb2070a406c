-- uses: current_weekly_reference
SELECT dataset_id, term, week_end - unnest([0, 1, 2, 3, 4, 5, 6]) AS obs_date, week_end, ref_value
FROM current_weekly_reference
