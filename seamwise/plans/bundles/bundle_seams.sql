-- uses: validate_bundles
-- Every chunk of every sound bundle, for each term of its chunk 0.
WITH ratios AS (
    SELECT own.bundle_id, own.term, own.chunk_idx,
        coalesce(median(prev.index_value / own.index_value) FILTER (prev.index_value > 0 AND own.index_value > 0), 1)
            AS ratio
    FROM union_chunks own
    LEFT JOIN union_chunks prev ON prev.bundle_id = own.bundle_id AND prev.term = own.term
        AND prev.obs_date = own.obs_date AND prev.chunk_idx = own.chunk_idx - 1
    WHERE own.bundle_id IN (SELECT bundle_id FROM validate_bundles WHERE outcome = 'ok')
    GROUP BY 1, 2, 3
)
SELECT *, product(ratio) OVER in_order AS scale
FROM ratios
WINDOW in_order AS (PARTITION BY bundle_id, term ORDER BY chunk_idx)
QUALIFY min(chunk_idx) OVER in_order = 0
