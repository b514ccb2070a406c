-- uses: reference_cells
SELECT dataset_id, term, ref_date + CAST(7 - isodow(ref_date) AS INTEGER) AS week_end, avg(index_value) AS ref_value
FROM reference_cells
GROUP BY ALL
