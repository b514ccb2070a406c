-- uses: seam_ratios
WITH RECURSIVE scales AS (
    SELECT dataset_id, term, chunk_idx, CAST(1 AS DOUBLE) AS scale
    FROM first_chunk_terms JOIN chunk_order USING (dataset_id)
    WHERE prev_chunk_idx IS NULL
    UNION ALL
    SELECT s.dataset_id, s.term, r.chunk_idx, if(n_valid = 0, s.scale, s.scale * s.scale * ratio)
    FROM scales s
    JOIN seam_ratios r ON r.dataset_id = s.dataset_id AND r.term = s.term AND r.prev_chunk_idx = s.chunk_idx
    WHERE s.scale BETWEEN 1e-100 AND 1e100
)
SELECT dataset_id, term, chunk_idx, coalesce(r.scale, 1) AS chain_scale,
    CASE WHEN bool_and(coalesce(s.scale, 1) BETWEEN 1e-100 AND 1e100) OVER (PARTITION BY dataset_id, term)
        THEN coalesce(s.scale, 1) END AS compound_scale
FROM (SELECT DISTINCT dataset_id, term, chunk_idx FROM current_readings)
LEFT JOIN scales s USING (dataset_id, term, chunk_idx)
LEFT JOIN seam_ratios r USING (dataset_id, term, chunk_idx)
