-- uses: recovery_errors
SELECT overlap_days, count(*) AS n_series, CAST(sum(n_chunks) AS BIGINT) AS n_chunks, avg(stitched_error) AS mean_error,
    median(stitched_error) AS median_error, max(stitched_error) AS max_error
FROM recovery_errors
GROUP BY overlap_days
