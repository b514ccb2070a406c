-- uses: audit_export_files
SELECT f.* EXCLUDE (csv_text), a.* EXCLUDE (file_id, is_current),
    file_id IN (SELECT file_id FROM ingest_export_files) AS gives_rows
FROM unique_files f JOIN audit_export_files a USING (file_id)
WHERE f.is_current
