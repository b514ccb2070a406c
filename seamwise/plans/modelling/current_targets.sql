SELECT dataset_id, obs_date, units
FROM daily_targets
WHERE units IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset_id, obs_date ORDER BY recorded_at DESC, units DESC) = 1
