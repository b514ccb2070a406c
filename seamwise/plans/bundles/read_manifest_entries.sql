WITH elements AS (
    SELECT bundle_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS chunk_idx, unnest(items) AS item
    FROM (
        SELECT bundle_id, CASE WHEN json_valid(manifest_json) THEN json_extract(manifest_json, '$[*]') END AS items
        FROM bundles
    )
), texts AS (
    SELECT bundle_id, chunk_idx,
        [
            CASE WHEN json_type(item, '$.' || name) = 'VARCHAR' THEN json_extract_string(item, '$.' || name) END
            FOR name IN ['filename', 'path', 'start', 'end', 'url']
        ] AS fields
    FROM elements
)
SELECT bundle_id, chunk_idx, coalesce(fields[1], fields[2]) AS file_path,
    CASE WHEN regexp_full_match(fields[3], '\d{4}-\d\d-\d\d') THEN try_cast(fields[3] AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(fields[4], '\d{4}-\d\d-\d\d') THEN try_cast(fields[4] AS DATE) END AS end_date,
    fields[5] AS url
FROM texts
QUALIFY bool_and(file_path IS NOT NULL) OVER (PARTITION BY bundle_id)
