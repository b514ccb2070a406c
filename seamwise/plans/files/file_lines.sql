-- uses: unique_files
-- The lines that aren't blank, split into cells.
WITH lines AS (
    SELECT file_id, unnest(texts) AS line, CAST(generate_subscripts(texts, 1) AS INTEGER) AS line_no
    FROM (
        SELECT file_id, string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS texts
        FROM unique_files
    )
)
SELECT file_id, line_no,
    [
        CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS raw_cells,
    [regexp_replace(cell, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') FOR cell IN raw_cells] AS cells
FROM lines
WHERE regexp_matches(line, '[^\s\p{Z}]')
