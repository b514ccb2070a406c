-- uses: stitch_chunks, merge_latest_chunk
WITH days AS (
    SELECT dataset_id, term, chunk_idx, first_date AS seam_date,
        first_date + CAST(unnest(range(-7, 7)) AS INTEGER) AS obs_date
    FROM seam_ratios JOIN chunk_order USING (dataset_id, chunk_idx)
)
SELECT dataset_id, term, chunk_idx, seam_date,
    avg(s.index_value) FILTER (obs_date >= seam_date) / nullif(avg(s.index_value) FILTER (obs_date < seam_date), 0)
        AS stitched_jump,
    avg(n.index_value) FILTER (obs_date >= seam_date) / nullif(avg(n.index_value) FILTER (obs_date < seam_date), 0)
        AS naive_jump
FROM days
LEFT JOIN stitch_chunks s USING (dataset_id, term, obs_date)
LEFT JOIN merge_latest_chunk n USING (dataset_id, term, obs_date)
GROUP BY dataset_id, term, chunk_idx, seam_date
