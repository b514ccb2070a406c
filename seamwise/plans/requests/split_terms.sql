SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY piece_no) - 1 AS INTEGER) AS term_pos, term
FROM (
    SELECT request_id, regexp_replace(unnest(pieces), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS term,
        generate_subscripts(pieces, 1) AS piece_no
    FROM (SELECT request_id, string_split(terms_text, ',') AS pieces FROM plan_requests)
)
WHERE term <> ''
