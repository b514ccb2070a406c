-- uses: downloaded_cells
SELECT dataset_id, chunk_idx, term, obs_date, index_value
FROM downloaded_cells
NATURAL JOIN (SELECT dataset_id, chunk_idx, max(fetched_at) AS fetched_at FROM chunk_readings GROUP BY ALL)
