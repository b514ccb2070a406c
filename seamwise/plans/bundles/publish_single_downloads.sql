-- uses: reference_values
SELECT bundle_id, term, obs_date, avg(index_value) AS index_value, resolution, file_id
FROM reference_values JOIN bundles USING (bundle_id)
WHERE manifest_json IS NULL
GROUP BY ALL
