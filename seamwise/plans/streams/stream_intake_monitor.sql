-- uses: decode_values
SELECT CAST(fetched_at AS DATE) AS fetch_date, count(*) AS n_rows,
    count(DISTINCT (dataset_id, chunk_idx, fetched_at)) AS n_downloads,
    count(*) FILTER (loaded_at > fetched_at + INTERVAL 24 HOURS) AS n_late,
    count(*) - count(obs_date) AS n_undated, count(*) - count(index_value) AS n_undecoded
FROM chunk_readings LEFT JOIN decode_values USING (raw_value)
GROUP BY fetch_date
