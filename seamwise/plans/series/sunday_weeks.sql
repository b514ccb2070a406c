-- uses: stitch_chunks, reference_cells
-- The Sunday-to-Saturday weeks in which both means are above 0.
SELECT *
FROM (
    SELECT dataset_id, term, date_trunc('week', obs_date + 1) AS week, avg(index_value) AS a
    FROM stitch_chunks GROUP BY ALL
) NATURAL JOIN (
    SELECT dataset_id, term, date_trunc('week', ref_date + 1) AS week, avg(index_value) AS b
    FROM reference_cells GROUP BY ALL
)
WHERE a > 0 AND b > 0
