-- uses: plan_chunk_manifests
WITH seams AS (
    SELECT request_id, chunk_idx, start_date,
        lag(end_date) OVER (PARTITION BY request_id ORDER BY chunk_idx) AS earlier_end
    FROM plan_chunk_manifests
)
SELECT request_id, chunk_idx, period_id, period_name,
    CAST(greatest(0, least(last_date, earlier_end) - greatest(first_date, start_date) + 1) AS INTEGER) AS shared_days,
    first_date < start_date OR last_date > earlier_end AS is_cut
FROM seams
JOIN plan_requests r USING (request_id)
LEFT JOIN geos g ON g.geo = r.geo
JOIN volatile_periods p ON first_date <= earlier_end AND last_date >= start_date
WHERE first_date <= last_date AND (p.geo IS NULL OR p.geo = r.geo OR p.geo = g.parent_geo)
