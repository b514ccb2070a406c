-- uses: file_headers
SELECT file_id, line_no, cells, date_no, cells[date_no] AS date_text,
    CAST(CASE
        WHEN contains(date_text, '0000') THEN NULL
        WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(date_text, '%Y-%m-%d')
        WHEN NOT regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') THEN NULL
        WHEN hl = 'en-US' THEN try_strptime(date_text, '%m/%d/%Y')
        ELSE try_strptime(date_text, '%d/%m/%Y')
    END AS DATE) AS obs_date
FROM file_lines JOIN file_headers USING (file_id) JOIN unique_files USING (file_id)
WHERE line_no > header_no AND NOT has_wide_line
