-- uses: stitch_export_bundles
WITH ranges AS (
    SELECT bundle_id, min(obs_date) AS series_first, max(obs_date) AS series_last,
        count(DISTINCT obs_date) AS n_dates, count(DISTINCT term) AS n_terms
    FROM stitch_export_bundles GROUP BY bundle_id
)
SELECT bundle_id, chunk_idx, file_id, file_path, original_name, source_url,
    CAST(downloaded_at AS DATE) AS download_date, first_date AS chunk_first, last_date AS chunk_last,
    reference_file_id, series_first, series_last, n_dates, ranges.n_terms, notes.exogeneity AS exogeneity_note
FROM needed_exports
JOIN ranges USING (bundle_id)
JOIN bundles USING (bundle_id)
JOIN (SELECT bundle_id, file_id AS reference_file_id FROM needed_exports WHERE chunk_idx = -1) USING (bundle_id)
WHERE chunk_idx >= 0
