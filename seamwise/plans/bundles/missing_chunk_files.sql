-- uses: needed_exports
SELECT bundle_id, chunk_idx, file_path, url,
    max(chunk_idx) OVER whole > 0
        AND bool_and(chunk_idx = -1 OR (chunk_idx = 0) = (file_id IS NOT NULL)) OVER whole AS only_first_arrived
FROM needed_exports
WINDOW whole AS (PARTITION BY bundle_id)
QUALIFY file_id IS NULL
