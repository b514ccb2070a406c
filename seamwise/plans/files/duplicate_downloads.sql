-- uses: current_exports
WITH contents AS (
    SELECT file_id, list(term || chr(10) || obs_date || coalesce(CAST(index_value AS VARCHAR), '')) AS triples
    FROM ingest_export_files GROUP BY file_id
)
SELECT file_id, bundle_id, file_path, min(file_id) OVER copies AS first_file_id, count(*) OVER copies AS n_files
FROM contents JOIN current_exports USING (file_id)
WINDOW copies AS (PARTITION BY list_sort(list_distinct(triples)))
QUALIFY n_files > 1
