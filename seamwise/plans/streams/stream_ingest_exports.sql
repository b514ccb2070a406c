-- uses: current_exports
SELECT bundle_id, file_path, line_no, term_pos, file_id, term, obs_date, index_value
FROM ingest_export_files JOIN current_exports USING (file_id, bundle_id)
