-- uses: current_readings
SELECT dataset_id, term, obs_date, index_value, if(index_value IS NULL, NULL, chunk_idx) AS source_chunk_idx
FROM current_readings
QUALIFY row_number() OVER (PARTITION BY dataset_id, term, obs_date ORDER BY index_value IS NULL, chunk_idx DESC) = 1
