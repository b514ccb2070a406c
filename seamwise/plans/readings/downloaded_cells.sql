-- uses: decode_values
SELECT dataset_id, chunk_idx, fetched_at, term, obs_date, avg(DISTINCT index_value) AS index_value
FROM chunk_readings LEFT JOIN decode_values USING (raw_value)
WHERE obs_date IS NOT NULL
GROUP BY ALL
