-- uses: chunk_order
WITH days AS (
    SELECT DISTINCT dataset_id, chunk_idx, obs_date FROM current_readings
)
SELECT c.dataset_id, c.chunk_idx, prev_chunk_idx, count(prev.obs_date) AS n_shared_dates, n_shared_dates < 3 AS is_short
FROM chunk_order c
JOIN days own USING (dataset_id, chunk_idx)
LEFT JOIN days prev
    ON prev.dataset_id = c.dataset_id AND prev.chunk_idx = prev_chunk_idx AND prev.obs_date = own.obs_date
WHERE prev_chunk_idx IS NOT NULL
GROUP BY 1, 2, 3
