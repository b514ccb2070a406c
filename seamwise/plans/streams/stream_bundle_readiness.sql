-- uses: needed_exports
SELECT bundle_id, count(DISTINCT file_path) AS n_needed, count(DISTINCT file_id) AS n_arrived,
    count(DISTINCT file_id) FILTER (gives_rows) AS n_usable, n_usable = n_needed AS is_ready
FROM needed_exports
GROUP BY bundle_id
HAVING max(chunk_idx) >= 0
