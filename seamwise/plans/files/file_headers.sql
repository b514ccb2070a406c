-- uses: file_lines
WITH candidates AS (
    SELECT file_id, line_no AS header_no, raw_cells AS header,
        list_position([lower(cell) IN ('day', 'week', 'date') FOR cell IN cells], true) AS date_no,
        coalesce(lag(line_no) OVER in_file, 0) AS line_before,
        coalesce(max(len(cells)) OVER (in_file ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) > len(cells)
            AS has_wide_line
    FROM file_lines
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT * FROM candidates
WHERE date_no > 0 AND line_before <= 3
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY header_no) = 1
