-- uses: chunk_order
WITH shifted AS (
    SELECT *, unnest([-3, -2, -1, 0, 1, 2, 3]) AS shift
    FROM current_readings JOIN chunk_order USING (dataset_id, chunk_idx)
), spreads AS (
    SELECT own.dataset_id, own.chunk_idx, shift, count(*) AS n_pairs,
        round(stddev_pop(ln(prev.index_value / own.index_value)), 9) AS spread
    FROM shifted own
    JOIN current_readings prev ON prev.dataset_id = own.dataset_id AND prev.chunk_idx = prev_chunk_idx
        AND prev.term = own.term AND prev.obs_date = own.obs_date + shift
    WHERE prev.index_value > 0 AND own.index_value > 0
    GROUP BY 1, 2, 3
    HAVING n_pairs >= 5
)
SELECT dataset_id, chunk_idx, unshifted_spread, shift AS best_shift, spread AS best_spread, n_pairs
FROM spreads NATURAL JOIN (SELECT dataset_id, chunk_idx, spread AS unshifted_spread FROM spreads WHERE shift = 0)
QUALIFY row_number() OVER (PARTITION BY dataset_id, chunk_idx ORDER BY spread, abs(shift), shift) = 1
