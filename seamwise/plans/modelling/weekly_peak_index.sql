-- uses: current_targets
SELECT *, CASE WHEN max(mean_units) OVER whole > 0 THEN 100 * mean_units / max(mean_units) OVER whole END AS index_value
FROM (
    SELECT dataset_id, obs_date + CAST(7 - isodow(obs_date) AS INTEGER) AS week_end, count(*) AS n_days,
        avg(units) AS mean_units
    FROM current_targets GROUP BY ALL
)
WINDOW whole AS (PARTITION BY dataset_id)
