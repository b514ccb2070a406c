-- uses: needed_exports
SELECT n.bundle_id, file_id, resolution, term, obs_date, index_value
FROM needed_exports n JOIN ingest_export_files USING (file_id)
WHERE chunk_idx = -1
