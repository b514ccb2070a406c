-- uses: stitch_chunks
WITH pairs AS (
    SELECT x.dataset_id, x.term, x.obs_date, x.index_value AS a, y.index_value AS b
    FROM stitch_chunks x
    JOIN stitch_chunks y ON y.dataset_id = x.dataset_id AND y.term = x.term AND y.obs_date = x.obs_date + 1
    WHERE x.index_value IS NOT NULL AND y.index_value IS NOT NULL
)
SELECT dataset_id, term, count(a) AS n_pairs,
    CASE WHEN max(a) - min(a) > 1e-9 * max(abs(a)) AND max(b) - min(b) > 1e-9 * max(abs(b))
        THEN round(corr(a, b), 9) END AS autocorr,
    avg(CAST(abs(a - b) <= 1e-9 * greatest(abs(a), abs(b)) AS INTEGER)) FILTER (isodow(obs_date) < 7) AS flat_share
FROM (SELECT DISTINCT dataset_id, term FROM stitch_chunks) LEFT JOIN pairs USING (dataset_id, term)
GROUP BY dataset_id, term
