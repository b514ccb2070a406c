-- uses: calibrate_series, stitch_diagnostics, stitch_quality
WITH reasons AS (
    SELECT dataset_id, code FROM stitch_diagnostics
    UNION SELECT dataset_id, 'noisy_ratios' FROM stitch_quality WHERE std_ratio > 0.15
    UNION SELECT dataset_id, 'published' FROM datasets
    UNION SELECT dataset_id, 'published' FROM current_readings
), outcomes AS (
    SELECT dataset_id, arg_min(code, list_position(
        ['no_chunks', 'missing_chunk', 'missing_term', 'no_shared_terms', 'short_overlap', 'noisy_ratios', 'published'],
        code
    )) AS outcome
    FROM reasons GROUP BY dataset_id
)
SELECT o.dataset_id, outcome, count(DISTINCT term) AS n_terms, count(term) AS n_rows, sum(index_value) AS value_sum
FROM outcomes o
LEFT JOIN (SELECT *, 'published' AS outcome FROM calibrate_series) USING (dataset_id, outcome)
GROUP BY ALL
