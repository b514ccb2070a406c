-- uses: read_manifest_entries, current_exports
-- Each bundle's chunks and, as chunk -1, its reference, with the current file at that path.
SELECT needed.*, current_exports.* EXCLUDE (bundle_id, file_path)
FROM (
    SELECT * FROM read_manifest_entries
    UNION ALL
    SELECT bundle_id, -1, reference_path, NULL, NULL, NULL FROM bundles
) needed
LEFT JOIN current_exports USING (bundle_id, file_path)
