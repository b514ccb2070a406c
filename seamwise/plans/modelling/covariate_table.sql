-- uses: current_targets, calibrate_series
WITH wide AS (
    SELECT dataset_id, obs_date,
        max(index_value) FILTER (term = terms[1]) AS value_1,
        max(index_value) FILTER (term = terms[2]) AS value_2,
        max(index_value) FILTER (term = terms[3]) AS value_3,
        max(index_value) FILTER (term = terms[4]) AS value_4,
        max(index_value) FILTER (term = terms[5]) AS value_5,
        list_sum([value_1, value_2, value_3, value_4, value_5]) AS total
    FROM calibrate_series JOIN datasets USING (dataset_id)
    WHERE is_calibrated
    GROUP BY dataset_id, obs_date
)
SELECT * EXCLUDE (total), CASE WHEN total > 0 THEN value_1 / total END AS first_share
FROM current_targets LEFT JOIN wide USING (dataset_id, obs_date)
