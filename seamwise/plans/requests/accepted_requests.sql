-- uses: audit_requests
SELECT a.*, geo, wanted, submitted_at, rtrim(coalesce(out_dir, 'data/chunks'), '/') AS folder,
    replace(
        CASE WHEN geo <> '' THEN '&geo=' || url_encode(geo) ELSE '' END
            || '&q=' || url_encode(terms) || '&hl=' || url_encode(coalesce(hl, 'en-GB')),
        '%2F', '/'
    ) AS parameters
FROM audit_requests a JOIN plan_requests USING (request_id)
WHERE status = 'ok' AND start_date <= end_date
