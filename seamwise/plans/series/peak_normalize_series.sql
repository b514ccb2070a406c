-- uses: calibrate_series
SELECT dataset_id, term, obs_date, max(c.index_value) OVER (PARTITION BY dataset_id) AS peak,
    100 * c.index_value / peak AS index_value
FROM calibrate_series c
WHERE is_calibrated
