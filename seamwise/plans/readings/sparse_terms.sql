-- uses: current_readings
SELECT dataset_id, term, count(index_value) AS n_values, avg(CAST(index_value = 0 AS INTEGER)) AS zero_share,
    avg(CAST(index_value > 0 AND index_value < 1 AS INTEGER)) AS below_one_share,
    median(index_value) AS median_value, median(index_value) <= 5 AS is_sparse
FROM current_readings
GROUP BY dataset_id, term
