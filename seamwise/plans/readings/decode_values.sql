SELECT raw_value,
    try_cast(regexp_extract(replace(raw_value, '<1', '0.5'), '^\s*([+-]?\d+(\.\d+)?)\s*$', 1) AS DOUBLE) AS index_value,
    count(*) AS n_rows
FROM chunk_readings
GROUP BY raw_value
