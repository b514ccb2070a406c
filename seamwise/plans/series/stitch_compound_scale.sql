-- uses: compound_scale
SELECT dataset_id, term, obs_date, avg(index_value * c.compound_scale) AS index_value
FROM current_readings JOIN compound_scale c USING (dataset_id, term, chunk_idx)
WHERE c.compound_scale IS NOT NULL
GROUP BY ALL
