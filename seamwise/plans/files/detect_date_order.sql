-- uses: body_lines
WITH counted AS (
    SELECT file_id, count(*) AS n_slash, count(try_strptime(date_text, '%d/%m/%Y')) AS n_day_first,
        count(try_strptime(date_text, '%m/%d/%Y')) AS n_month_first
    FROM body_lines
    WHERE regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}')
    GROUP BY file_id
)
SELECT counted.*,
    CASE sign(n_day_first - n_month_first) WHEN 1 THEN 'day_first' WHEN -1 THEN 'month_first' ELSE 'ambiguous' END
        AS detected_order,
    CASE WHEN hl = 'en-US' THEN 'month_first' ELSE 'day_first' END AS locale_order,
    detected_order NOT IN ('ambiguous', locale_order) AS is_conflict
FROM counted JOIN unique_files USING (file_id)
