SELECT *,
    row_number() OVER (PARTITION BY bundle_id, file_path ORDER BY downloaded_at DESC, file_id DESC) = 1 AS is_current
FROM (SELECT DISTINCT * FROM export_files)
