-- uses: unique_files
WITH pieces AS (
    SELECT file_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT file_id, string_split(regexp_extract(source_url, '\?(.*)', 1), '&') AS parts FROM unique_files)
), parameters AS (
    SELECT file_id, split_part(piece, '=', 1) AS name, piece[len(name) + 2:] AS undecoded,
        url_decode(regexp_replace(replace(replace(undecoded, '+', ' '), '%', '%25'), '%25([0-9A-Fa-f]{2})', '%\1', 'g'))
            AS decoded
    FROM pieces
    WHERE contains(piece, '=')
    QUALIFY row_number() OVER (PARTITION BY file_id, name ORDER BY piece_no) = 1
), asked AS (
    SELECT f.file_id, source_url, d.undecoded AS raw_range, g.decoded AS geo,
        try_cast(d.decoded[1:10] AS DATE) AS first_day, try_cast(d.decoded[12:] AS DATE) AS last_day,
        coalesce(regexp_full_match(d.decoded, '\d{4}-\d\d-\d\d \d{4}-\d\d-\d\d')
            AND year(first_day) > 0 AND year(last_day) > 0, false) AS has_range,
        coalesce(d.decoded = 'all' OR d.decoded LIKE 'today%', false) AS is_preset,
        coalesce(len([term FOR term IN string_split(q.decoded, ',') IF regexp_matches(term, '\S')]), 0) AS n_terms
    FROM unique_files f
    LEFT JOIN parameters d ON d.file_id = f.file_id AND d.name = 'date'
    LEFT JOIN parameters g ON g.file_id = f.file_id AND g.name = 'geo'
    LEFT JOIN parameters q ON q.file_id = f.file_id AND q.name = 'q'
)
SELECT file_id, if(has_range, first_day, NULL) AS start_date, if(has_range, last_day, NULL) AS end_date,
    geo, CAST(n_terms AS INTEGER) AS n_terms,
    CASE WHEN source_url IS NULL THEN 'no_url' ELSE concat_ws(',',
        if(is_preset, 'preset_range', NULL),
        if(NOT has_range AND NOT is_preset, 'bad_range', NULL),
        if(contains(raw_range, '+'), 'plus_for_space', NULL),
        if(geo = '', 'empty_geo', NULL),
        if(n_terms = 0, 'no_terms', NULL),
        if(n_terms > 5, 'too_many_terms', NULL)
    ) END AS findings
FROM asked
