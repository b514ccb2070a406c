-- uses: stitch_export_bundles
WITH places AS (
    SELECT bundle_id, term, row_number() OVER (PARTITION BY bundle_id ORDER BY min([chunk_idx, term_pos])) AS place,
        if(regexp_matches(term, '[,"]'), '"' || replace(term, '"', '""') || '"', term) AS cell
    FROM union_chunks GROUP BY bundle_id, term
), headers AS (
    SELECT bundle_id, 'date,' || string_agg(cell, ',' ORDER BY place) AS header_line FROM places GROUP BY bundle_id
)
SELECT bundle_id, CAST(row_number() OVER (PARTITION BY bundle_id ORDER BY obs_date) AS INTEGER) AS row_no,
    header_line, obs_date,
    max(index_value) FILTER (place = 1) AS value_1,
    max(index_value) FILTER (place = 2) AS value_2,
    max(index_value) FILTER (place = 3) AS value_3,
    max(index_value) FILTER (place = 4) AS value_4,
    max(index_value) FILTER (place = 5) AS value_5
FROM stitch_export_bundles JOIN places USING (bundle_id, term) JOIN headers USING (bundle_id)
GROUP BY bundle_id, header_line, obs_date
