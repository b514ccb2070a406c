-- uses: current_exports, audit_source_urls
SELECT file_id, bundle_id, file_path, source_url, CAST(downloaded_at AS DATE) AS download_date,
    fetch_method, original_name, coalesce(listed, '') AS terms,
    CASE WHEN source_url IS NULL THEN NULL WHEN coalesce(geo, '') = '' THEN 'worldwide' ELSE coalesce(geo_name, geo) END
        AS geography,
    first_date, last_date, n_dated, resolution,
    concat_ws(',',
        if(coalesce(source_url, '') = '', 'source_url', NULL),
        if(coalesce(fetch_method, '') = '', 'fetch_method', NULL),
        if(coalesce(original_name, '') = '', 'original_name', NULL)
    ) AS missing_fields
FROM current_exports
JOIN audit_source_urls USING (file_id)
LEFT JOIN geos USING (geo)
LEFT JOIN (
    SELECT file_id, string_agg(term, ',' ORDER BY term_pos) AS listed FROM normalize_terms GROUP BY file_id
) USING (file_id)
WHERE n_dated > 0
