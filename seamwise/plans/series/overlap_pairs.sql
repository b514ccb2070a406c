-- uses: chunk_order
SELECT own.dataset_id, own.term, own.chunk_idx, own.obs_date,
    prev.index_value AS prev_value, own.index_value AS own_value,
    CASE WHEN prev_value > 0 AND own_value > 0 THEN prev_value / own_value END AS pair_ratio
FROM current_readings own
JOIN chunk_order USING (dataset_id, chunk_idx)
JOIN current_readings prev ON prev.dataset_id = own.dataset_id AND prev.chunk_idx = prev_chunk_idx
    AND prev.term = own.term AND prev.obs_date = own.obs_date
