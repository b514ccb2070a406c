-- uses: seam_ratios
WITH floored AS (
    SELECT dataset_id, term, chunk_idx,
        median(if(prev_value = 0, 0.5, prev_value) / if(own_value = 0, 0.5, own_value)) AS floored_ratio
    FROM overlap_pairs
    WHERE prev_value >= 0 AND own_value >= 0
    GROUP BY ALL
), scales AS (
    SELECT dataset_id, term, chunk_idx,
        product(floored_ratio) OVER (PARTITION BY dataset_id, term ORDER BY chunk_idx) AS scale
    FROM seam_ratios LEFT JOIN floored USING (dataset_id, term, chunk_idx)
)
SELECT dataset_id, term, obs_date, avg(index_value * coalesce(scale, 1)) AS index_value
FROM current_readings LEFT JOIN scales USING (dataset_id, term, chunk_idx)
GROUP BY ALL
