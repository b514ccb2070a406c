-- uses: accepted_requests
WITH offsets AS (
    SELECT *, CAST(unnest(range(0, end_date - start_date + 1, chunk_days - overlap_days)) AS INTEGER) AS days_in
    FROM accepted_requests
), windows AS (
    SELECT request_id, days_in // (chunk_days - overlap_days) AS chunk_idx, start_date + days_in AS first_day,
        least(start_date + days_in + chunk_days - 1, end_date) AS last_day, parameters, folder
    FROM offsets
    WHERE days_in = 0 OR start_date + days_in + overlap_days - 1 < end_date
)
SELECT request_id, chunk_idx, first_day AS start_date, last_day AS end_date,
    'https://index.example/explore?date=' || first_day || '%20' || last_day || parameters AS url,
    folder || printf('/chunk_%02d_', chunk_idx) || first_day || '_' || last_day || '.csv' AS file_path
FROM windows
