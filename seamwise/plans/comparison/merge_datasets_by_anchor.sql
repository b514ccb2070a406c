-- uses: calibrate_series
WITH placed AS (
    SELECT coalesce(geo, '') AS geo, dataset_id, term, obs_date, index_value
    FROM calibrate_series JOIN datasets USING (dataset_id)
    WHERE is_calibrated AND index_value IS NOT NULL
), anchors AS (
    SELECT geo, term FROM placed GROUP BY geo, term
    QUALIFY row_number() OVER (PARTITION BY geo ORDER BY count(DISTINCT dataset_id) DESC, term) = 1
), anchored AS (
    SELECT * FROM placed JOIN anchors USING (geo, term) WHERE index_value > 0
), bases AS (
    SELECT dataset_id FROM anchored GROUP BY geo, dataset_id
    QUALIFY row_number() OVER (PARTITION BY geo ORDER BY count(*) DESC, dataset_id) = 1
), factors AS (
    SELECT own.dataset_id, term AS anchor_term, median(base.index_value / own.index_value) AS factor
    FROM anchored own JOIN (SELECT * FROM anchored NATURAL JOIN bases) base USING (geo, term, obs_date)
    GROUP BY ALL
)
SELECT geo, term, obs_date, anchor_term, avg(index_value * factor) AS index_value, count(*) AS n_datasets
FROM placed JOIN factors USING (dataset_id)
GROUP BY ALL
