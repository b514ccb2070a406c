-- uses: needed_exports
WITH strays AS (
    SELECT * FROM current_exports c ANTI JOIN needed_exports USING (bundle_id, file_path)
    WHERE c.status = 'ok' AND c.resolution <> 'weekly'
)
SELECT n.bundle_id, chunk_idx, n.file_path AS wanted_path, count(s.file_id) AS n_candidates,
    first(s.file_id ORDER BY s.downloaded_at DESC, s.file_id DESC) AS stray_file_id,
    first(s.file_path ORDER BY s.downloaded_at DESC, s.file_id DESC) AS stray_path
FROM needed_exports n
LEFT JOIN strays s ON s.bundle_id = n.bundle_id AND s.first_date = start_date AND s.last_date = end_date
WHERE n.file_id IS NULL AND chunk_idx >= 0
GROUP BY 1, 2, 3
