-- uses: calibrate_series
SELECT dataset_id, term, obs_date, sum(index_value) OVER same_day AS day_total,
    count(index_value) OVER same_day AS n_terms, CASE WHEN day_total > 0 THEN index_value / day_total END AS term_share
FROM calibrate_series
WHERE is_calibrated
WINDOW same_day AS (PARTITION BY dataset_id, obs_date)
