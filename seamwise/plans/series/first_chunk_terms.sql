-- uses: chunk_order
SELECT DISTINCT dataset_id, term
FROM current_readings JOIN chunk_order USING (dataset_id, chunk_idx)
WHERE prev_chunk_idx IS NULL
