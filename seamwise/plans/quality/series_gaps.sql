-- uses: stitch_chunks
WITH calendar AS (
    SELECT dataset_id, term, start_date + CAST(unnest(range(end_date - start_date + 1)) AS INTEGER) AS obs_date
    FROM (SELECT *, unnest(list_distinct(terms)) AS term FROM datasets)
), lacking AS (
    SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY dataset_id, term ORDER BY obs_date) AS INTEGER) AS run
    FROM calendar
    ANTI JOIN (SELECT * FROM stitch_chunks WHERE index_value IS NOT NULL) USING (dataset_id, term, obs_date)
)
SELECT dataset_id, term, min(obs_date) AS gap_start, max(obs_date) AS gap_end, CAST(count(*) AS INTEGER) AS n_days
FROM lacking
GROUP BY dataset_id, term, run
