-- uses: bundle_seams
SELECT bundle_id, term, obs_date, avg(index_value * coalesce(scale, 1)) AS index_value
FROM union_chunks LEFT JOIN bundle_seams USING (bundle_id, term, chunk_idx)
WHERE bundle_id IN (SELECT bundle_id FROM validate_bundles WHERE outcome = 'ok')
GROUP BY ALL
