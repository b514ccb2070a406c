-- uses: recovery_errors
SELECT dataset_id, n_chunks, n_days, stitched_error, naive_error FROM recovery_errors WHERE overlap_days = 15
