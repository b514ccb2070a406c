-- uses: body_lines, normalize_terms
SELECT file_id, line_no, term_pos, bundle_id, term, obs_date,
    CASE WHEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?') THEN CAST(cell AS DOUBLE) END AS index_value
FROM (
    SELECT *, replace(cells[term_pos + CASE WHEN term_pos + 1 < date_no THEN 1 ELSE 2 END], '<1', '0.5') AS cell
    FROM body_lines JOIN normalize_terms USING (file_id) JOIN unique_files USING (file_id)
    WHERE obs_date IS NOT NULL
)
