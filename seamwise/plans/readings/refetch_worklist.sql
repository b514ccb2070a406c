-- uses: expand_windows, current_readings
SELECT dataset_id, chunk_idx, start_date, end_date,
    CAST(end_date - start_date + 1
        - count(DISTINCT obs_date) FILTER (index_value IS NOT NULL AND obs_date BETWEEN start_date AND end_date)
        AS INTEGER) AS n_missing_days,
    if(count(obs_date) = 0, 'missing', 'incomplete') AS reason
FROM expand_windows LEFT JOIN current_readings USING (dataset_id, chunk_idx)
GROUP BY dataset_id, chunk_idx, start_date, end_date
HAVING n_missing_days > 0
