-- uses: downloaded_cells
WITH numbered AS (
    SELECT * FROM downloaded_cells NATURAL JOIN (
        SELECT *,
            CAST(row_number() OVER (PARTITION BY dataset_id, chunk_idx ORDER BY fetched_at) AS INTEGER) AS download_no
        FROM (SELECT DISTINCT dataset_id, chunk_idx, fetched_at FROM chunk_readings)
    )
), newer AS (
    SELECT dataset_id, chunk_idx, download_no, term, obs_date, index_value AS b FROM numbered
), older AS (
    SELECT dataset_id, chunk_idx, download_no + 1 AS download_no, term, obs_date, index_value AS a FROM numbered
), pairs AS (
    SELECT *, median(a / b) OVER (PARTITION BY dataset_id, chunk_idx, download_no, term) AS ratio
    FROM newer NATURAL JOIN older
    WHERE a > 0 AND b > 0
)
SELECT dataset_id, chunk_idx, download_no, term, count(a) AS n_pairs, max(ratio) AS level_ratio,
    round(avg(abs(a - ratio * b)), 9) AS mean_revision
FROM (SELECT * EXCLUDE (obs_date, b) FROM newer INTERSECT SELECT * EXCLUDE (obs_date, a) FROM older)
NATURAL LEFT JOIN pairs
GROUP BY ALL
