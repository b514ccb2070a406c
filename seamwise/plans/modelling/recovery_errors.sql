-- uses: target_windows, weekly_peak_index
WITH exported AS (
    SELECT dataset_id, overlap_days, obs_date, units,
        dense_rank() OVER (PARTITION BY dataset_id, overlap_days ORDER BY chunk_idx) AS place,
        CASE WHEN index_value > 0 AND index_value < 1 THEN 0.5 ELSE floor(index_value + 0.5) END AS shown
    FROM target_windows
), scales AS (
    SELECT dataset_id, overlap_days, place,
        product(coalesce(median(before / shown) FILTER (before > 0 AND shown > 0), 1))
            OVER (PARTITION BY dataset_id, overlap_days ORDER BY place) AS scale
    FROM exported
    NATURAL LEFT JOIN (SELECT dataset_id, overlap_days, obs_date, place + 1 AS place, shown AS before FROM exported)
    GROUP BY dataset_id, overlap_days, place
), merged AS (
    SELECT dataset_id, overlap_days, obs_date + CAST(7 - isodow(obs_date) AS INTEGER) AS week_end, units,
        max(place) AS last_place, avg(shown * scale) AS stitched, arg_max(shown, place) AS naive
    FROM exported NATURAL JOIN scales
    GROUP BY dataset_id, overlap_days, obs_date, units
), scalars AS (
    SELECT dataset_id, overlap_days, max(mean_units) AS peak,
        coalesce(median(index_value / a) FILTER (index_value > 0 AND a > 0), 1) AS stitched_scalar,
        coalesce(median(index_value / b) FILTER (index_value > 0 AND b > 0), 1) AS naive_scalar
    FROM (SELECT dataset_id, overlap_days, week_end, avg(stitched) AS a, avg(naive) AS b FROM merged GROUP BY ALL)
    JOIN weekly_peak_index USING (dataset_id, week_end)
    GROUP BY dataset_id, overlap_days
)
SELECT dataset_id, overlap_days, max(last_place) AS n_chunks, count(truth) AS n_days,
    round(avg(abs(stitched * stitched_scalar - truth) / truth), 9) AS stitched_error,
    round(avg(abs(naive * naive_scalar - truth) / truth), 9) AS naive_error
FROM (
    SELECT *, CASE WHEN units > 0 THEN 100 * CAST(units AS DOUBLE) / peak END AS truth
    FROM merged JOIN scalars USING (dataset_id, overlap_days)
    WHERE peak > 0
)
GROUP BY dataset_id, overlap_days
