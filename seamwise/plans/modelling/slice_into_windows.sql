-- uses: target_windows
SELECT dataset_id, chunk_idx, obs_date, units, index_value FROM target_windows WHERE overlap_days = 15
