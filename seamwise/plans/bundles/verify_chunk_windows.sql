-- uses: needed_exports
SELECT bundle_id, chunk_idx, file_id, first_date, last_date,
    CASE
        WHEN file_id IS NULL THEN 'missing'
        WHEN status <> 'ok' OR n_dated = 0 THEN 'unreadable'
        WHEN resolution = 'weekly' THEN 'weekly'
        WHEN start_date IS NULL OR end_date IS NULL THEN 'no_window'
        WHEN first_date < start_date OR last_date > end_date THEN 'wrong_window'
        WHEN first_date > start_date OR last_date < end_date THEN 'partial'
        ELSE 'ok'
    END AS verdict
FROM needed_exports
WHERE chunk_idx >= 0
