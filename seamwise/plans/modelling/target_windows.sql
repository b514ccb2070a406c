-- uses: current_targets
-- The 75-day windows of each target under every overlap width.
WITH spans AS (
    SELECT dataset_id, min(obs_date) AS first_day, max(obs_date) AS last_day, unnest([3, 7, 15, 30]) AS overlap_days
    FROM current_targets GROUP BY dataset_id
), offsets AS (
    SELECT *, CAST(unnest(range(0, last_day - first_day + 1, 75 - overlap_days)) AS INTEGER) AS days_in FROM spans
), sliced AS (
    SELECT dataset_id, overlap_days, days_in // (75 - overlap_days) AS chunk_idx, obs_date, units,
        max(units) OVER (PARTITION BY dataset_id, overlap_days, days_in) AS peak
    FROM offsets JOIN current_targets USING (dataset_id)
    WHERE (days_in = 0 OR first_day + days_in + overlap_days - 1 < last_day)
        AND obs_date - first_day BETWEEN days_in AND days_in + 74
)
SELECT * EXCLUDE (peak), CASE WHEN peak > 0 THEN 100 * CAST(units AS DOUBLE) / peak END AS index_value FROM sliced
