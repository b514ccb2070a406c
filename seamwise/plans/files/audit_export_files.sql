-- uses: ingest_export_files
WITH steps AS (
    SELECT file_id, obs_date - lag(obs_date) OVER (PARTITION BY file_id ORDER BY obs_date) AS step
    FROM (SELECT DISTINCT file_id, obs_date FROM body_lines)
), profiles AS (
    SELECT file_id, CAST(len(header) - 1 AS INTEGER) AS n_terms, coalesce(dated, 0) AS n_dated,
        coalesce(n_lines - dated, 0) AS n_dropped, coalesce(null_cells, 0) AS n_null_cells,
        first_date, last_date, peak, CASE step WHEN 1 THEN 'daily' WHEN 7 THEN 'weekly' ELSE 'other' END AS resolution
    FROM file_headers
    LEFT JOIN (
        SELECT file_id, count(*) AS n_lines, count(obs_date) AS dated,
            min(obs_date) AS first_date, max(obs_date) AS last_date
        FROM body_lines GROUP BY file_id
    ) USING (file_id)
    LEFT JOIN (
        SELECT file_id, count(*) - count(index_value) AS null_cells, max(index_value) AS peak
        FROM ingest_export_files GROUP BY file_id
    ) USING (file_id)
    LEFT JOIN (SELECT file_id, min(step) AS step FROM steps GROUP BY file_id) USING (file_id)
    WHERE NOT has_wide_line
)
SELECT file_id,
    CASE
        WHEN file_id NOT IN (SELECT file_id FROM file_lines) THEN 'empty'
        WHEN header IS NULL THEN 'no_header'
        WHEN has_wide_line THEN 'wide_line'
        ELSE 'ok'
    END AS status,
    is_current, n_terms, n_dated, n_dropped, n_null_cells, first_date, last_date, peak, resolution
FROM unique_files LEFT JOIN file_headers USING (file_id) LEFT JOIN profiles USING (file_id)
