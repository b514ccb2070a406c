-- uses: first_chunk_terms, overlap_pairs
SELECT *, product(ratio) OVER (PARTITION BY dataset_id, term ORDER BY chunk_idx) AS scale
FROM (
    SELECT dataset_id, term, chunk_idx, prev_chunk_idx, count(obs_date) AS n_overlap, count(pair_ratio) AS n_valid,
        coalesce(median(pair_ratio), 1) AS ratio
    FROM first_chunk_terms
    JOIN chunk_order USING (dataset_id)
    LEFT JOIN overlap_pairs USING (dataset_id, term, chunk_idx)
    WHERE prev_chunk_idx IS NOT NULL
    GROUP BY ALL
)
