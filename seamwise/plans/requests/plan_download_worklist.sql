-- uses: route_resolution
SELECT request_id, 0 AS download_no, CASE WHEN needs_stitching THEN 'reference' ELSE 'single' END AS kind,
    start_date, end_date,
    'https://index.example/explore?date=' || start_date || '%20' || end_date || parameters AS url,
    CASE WHEN needs_stitching THEN folder || '/reference_weekly.csv' END AS file_path
FROM accepted_requests JOIN route_resolution USING (request_id)
UNION ALL
SELECT request_id, chunk_idx + 1, 'chunk', start_date, end_date, url, file_path
FROM plan_chunk_manifests JOIN route_resolution USING (request_id)
WHERE needs_stitching
