-- uses: current_targets, stitch_chunks, upsample_weekly
WITH days AS (
    SELECT dataset_id, term, isodow(obs_date) AS weekday, units AS y, ref_value AS w, index_value AS d,
        row_number() OVER (whole ORDER BY obs_date) <= count(*) OVER whole * 4 // 5 AS is_train
    FROM stitch_chunks
    JOIN upsample_weekly USING (dataset_id, term, obs_date)
    JOIN current_targets USING (dataset_id, obs_date)
    WHERE index_value IS NOT NULL AND ref_value IS NOT NULL
    WINDOW whole AS (PARTITION BY dataset_id, term)
), weekdays AS (
    SELECT dataset_id, term, weekday, avg(y) AS mean_y, avg(w) AS mean_w, avg(d) AS mean_d,
        regr_sxy(y, w) AS wy, regr_sxx(y, w) AS ww, max(w) - min(w) > 1e-9 * max(abs(w)) AS w_varies,
        regr_sxy(y, d) AS dy, regr_sxx(y, d) AS dd, max(d) - min(d) > 1e-9 * max(abs(d)) AS d_varies
    FROM days WHERE is_train GROUP BY dataset_id, term, weekday
), slopes AS (
    SELECT dataset_id, term, if(bool_or(w_varies), sum(wy) / sum(ww), 0) AS w_slope,
        if(bool_or(d_varies), sum(dy) / sum(dd), 0) AS d_slope
    FROM weekdays GROUP BY dataset_id, term HAVING count(*) = 7
)
SELECT dataset_id, term, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
    round(sqrt(avg((y - mean_y) ^ 2) FILTER (NOT is_train)), 9) AS rmse_base,
    round(sqrt(avg((y - mean_y - w_slope * (w - mean_w)) ^ 2) FILTER (NOT is_train)), 9) AS rmse_weekly,
    round(sqrt(avg((y - mean_y - d_slope * (d - mean_d)) ^ 2) FILTER (NOT is_train)), 9) AS rmse_daily
FROM days JOIN weekdays USING (dataset_id, term, weekday) JOIN slopes USING (dataset_id, term)
GROUP BY dataset_id, term
HAVING n_train >= 56
