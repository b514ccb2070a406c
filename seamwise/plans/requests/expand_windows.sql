WITH offsets AS (
    SELECT *, CAST(unnest(range(0, end_date - start_date + 1, chunk_days - overlap_days)) AS INTEGER) AS days_in
    FROM datasets
    WHERE chunk_days > 0 AND chunk_days > overlap_days
)
SELECT dataset_id, days_in // (chunk_days - overlap_days) AS chunk_idx, o.start_date + days_in AS start_date,
    least(o.start_date + days_in + chunk_days - 1, o.end_date) AS end_date
FROM offsets o
WHERE days_in = 0 OR o.start_date + days_in + overlap_days - 1 < o.end_date
