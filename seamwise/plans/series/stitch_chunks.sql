-- uses: rescale_chunks
SELECT dataset_id, term, obs_date, avg(scaled_value) AS index_value, count(scaled_value) AS n_chunks
FROM rescale_chunks
GROUP BY ALL
