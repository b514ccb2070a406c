-- uses: split_terms
WITH listed AS (
    SELECT request_id, string_agg(term, ',' ORDER BY term_pos) AS terms, count(*) AS n_terms
    FROM split_terms GROUP BY request_id
), settings AS (
    SELECT request_id,
        CASE WHEN regexp_full_match(start_text, '\d{4}-\d\d?-\d\d?') AND start_text NOT LIKE '0000%'
            THEN try_cast(start_text AS DATE) END AS start_date,
        CASE WHEN regexp_full_match(end_text, '\d{4}-\d\d?-\d\d?') AND end_text NOT LIKE '0000%'
            THEN try_cast(end_text AS DATE) END AS end_date,
        coalesce(chunk_days, 75) AS chunk_days, coalesce(overlap_days, 15) AS overlap_days,
        coalesce(terms, '') AS terms, CAST(coalesce(n_terms, 0) AS INTEGER) AS n_terms
    FROM plan_requests LEFT JOIN listed USING (request_id)
)
SELECT request_id,
    CASE
        WHEN n_terms = 0 THEN 'no_terms'
        WHEN n_terms > 5 THEN 'too_many_terms'
        WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
        WHEN chunk_days <= overlap_days THEN 'overlap_too_long'
        WHEN chunk_days >= 90 THEN 'chunk_too_long'
        WHEN overlap_days < 0 THEN 'negative_overlap'
        ELSE 'ok'
    END AS status,
    start_date, end_date, chunk_days, overlap_days, terms, n_terms
FROM settings
