-- uses: stitch_chunks
SELECT dataset_id, term, CAST(row_number() OVER (PARTITION BY dataset_id, term ORDER BY obs_date) AS INTEGER) AS row_no,
    obs_date, index_value
FROM stitch_chunks
