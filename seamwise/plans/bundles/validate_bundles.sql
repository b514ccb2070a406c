-- uses: union_chunks, reference_values
WITH chunk_terms AS (
    SELECT DISTINCT bundle_id, chunk_idx, term FROM union_chunks
), faults(bundle_id, gravity, outcome, chunk_idx) AS (
    SELECT bundle_id, 1, if(regexp_full_match(manifest_json, '\s*\[\s*\]\s*'), 'no_chunks', 'bad_manifest'), NULL
    FROM bundles ANTI JOIN read_manifest_entries USING (bundle_id)
    UNION ALL
    SELECT bundle_id, 2, 'missing_chunk', chunk_idx FROM needed_exports WHERE chunk_idx >= 0 AND file_id IS NULL
    UNION ALL
    SELECT bundle_id, 3, 'unreadable_chunk', chunk_idx FROM needed_exports WHERE chunk_idx >= 0 AND NOT gives_rows
    UNION ALL
    SELECT bundle_id, 4, 'duplicate_cell', chunk_idx FROM union_chunks
    GROUP BY bundle_id, chunk_idx, term, obs_date HAVING count(*) > 1
    UNION ALL
    SELECT bundle_id, 5, 'missing_term', chunk_idx
    FROM (SELECT bundle_id, term FROM chunk_terms WHERE chunk_idx = 0)
    JOIN read_manifest_entries USING (bundle_id)
    ANTI JOIN chunk_terms USING (bundle_id, chunk_idx, term)
    UNION ALL
    SELECT bundle_id, 6, if(file_id IS NULL, 'missing_reference', 'unreadable_reference'), NULL
    FROM needed_exports WHERE chunk_idx = -1 AND gives_rows IS NOT TRUE
    UNION ALL
    SELECT bundle_id, 7, 'ok', NULL FROM chunk_terms SEMI JOIN reference_values USING (bundle_id, term)
    UNION ALL
    SELECT bundle_id, 8, 'no_shared_terms', NULL FROM bundles
)
SELECT bundle_id, outcome, chunk_idx
FROM faults JOIN bundles USING (bundle_id)
WHERE manifest_json IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bundle_id ORDER BY gravity, chunk_idx) = 1
