-- uses: plan_chunk_manifests
SELECT request_id,
    coalesce(CAST(to_json(
        list(
            {'index': chunk_idx, 'start': m.start_date, 'end': m.end_date, 'url': url, 'filename': file_path}
            ORDER BY chunk_idx
        ) FILTER (chunk_idx IS NOT NULL)
    ) AS VARCHAR), '[]') AS manifest
FROM audit_requests LEFT JOIN plan_chunk_manifests m USING (request_id)
WHERE status = 'ok'
GROUP BY request_id
