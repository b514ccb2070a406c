-- uses: stitch_chunks
WITH days AS (
    SELECT dataset_id, term, obs_date, index_value / avg(index_value) OVER same_week AS relative_value
    FROM stitch_chunks
    WINDOW same_week AS (PARTITION BY dataset_id, term, date_trunc('week', obs_date))
    QUALIFY count(index_value) OVER same_week = 7 AND avg(index_value) OVER same_week > 0
)
SELECT dataset_id, term, CAST(isodow(obs_date) AS INTEGER) AS iso_weekday, count(*) AS n_weeks,
    avg(relative_value) AS mean_relative, round(stddev_pop(relative_value), 9) AS std_relative
FROM days
GROUP BY ALL
