-- uses: current_readings
SELECT dataset_id, chunk_idx, min(obs_date) AS first_date,
    lag(chunk_idx) OVER (PARTITION BY dataset_id ORDER BY chunk_idx) AS prev_chunk_idx
FROM current_readings
GROUP BY dataset_id, chunk_idx
