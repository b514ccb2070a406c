-- uses: accepted_requests, plan_chunk_manifests
SELECT request_id, CAST(end_date - start_date + 1 AS INTEGER) AS n_days,
    CASE WHEN n_days <= 7 THEN 'hourly' WHEN n_days < 90 THEN 'daily' ELSE 'weekly' END AS native_resolution,
    CASE WHEN lower(trim(wanted)) = 'weekly' THEN 'weekly' ELSE 'daily' END AS wanted_resolution,
    wanted_resolution = 'daily' AND n_days >= 90 AS needs_stitching,
    CAST(CASE WHEN needs_stitching THEN n_windows + 1 ELSE 1 END AS INTEGER) AS n_downloads
FROM accepted_requests
JOIN (SELECT request_id, count(*) AS n_windows FROM plan_chunk_manifests GROUP BY request_id) USING (request_id)
