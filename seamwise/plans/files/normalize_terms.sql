-- uses: file_headers
WITH named AS (
    SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY cell_no) - 1 AS INTEGER) AS term_pos,
        cell AS header, regexp_replace(split_part(cell, ':', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS term
    FROM (SELECT *, unnest(header) AS cell, generate_subscripts(header, 1) AS cell_no FROM file_headers)
    WHERE cell_no <> date_no AND NOT has_wide_line
)
SELECT *, count(*) OVER (PARTITION BY file_id, term) > 1 AS is_collision FROM named
