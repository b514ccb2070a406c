WITH newest AS (
    SELECT *, regexp_extract(replace(raw_value, '<1', '0.5'), '^\s*([+-]?\d+(\.\d+)?)\s*$', 1) AS number
    FROM weekly_readings
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY dataset_id)
)
SELECT dataset_id, term, ref_date, avg(DISTINCT try_cast(number AS DOUBLE)) AS index_value
FROM newest
WHERE ref_date IS NOT NULL
GROUP BY ALL
