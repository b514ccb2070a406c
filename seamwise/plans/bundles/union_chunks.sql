-- uses: needed_exports
SELECT n.bundle_id, chunk_idx, line_no, term_pos, term, obs_date, index_value
FROM needed_exports n JOIN ingest_export_files USING (file_id)
WHERE chunk_idx >= 0
