-- uses: refetch_worklist, overlap_audit, calibration_quality
SELECT dataset_id, 'error' AS severity, 'no_chunks' AS code, CAST(NULL AS INTEGER) AS chunk_idx, NULL AS term
FROM datasets ANTI JOIN chunk_order USING (dataset_id)
UNION ALL
SELECT dataset_id, 'error', 'missing_chunk', chunk_idx, NULL FROM refetch_worklist WHERE reason = 'missing'
UNION ALL
SELECT dataset_id, 'error', 'missing_term', chunk_idx, term
FROM seam_ratios ANTI JOIN current_readings USING (dataset_id, chunk_idx, term)
UNION ALL
SELECT DISTINCT dataset_id, 'error', 'no_shared_terms', NULL, NULL
FROM chunk_order ANTI JOIN calibration_quality USING (dataset_id)
UNION ALL
SELECT dataset_id, 'warning', 'short_overlap', chunk_idx, NULL FROM overlap_audit WHERE is_short
UNION ALL
SELECT dataset_id, 'warning', 'no_valid_overlap', chunk_idx, term FROM seam_ratios WHERE n_valid = 0
UNION ALL
SELECT dataset_id, 'warning', 'late_term', NULL, term
FROM shared_terms ANTI JOIN first_chunk_terms USING (dataset_id, term) WHERE in_chunks
UNION ALL
SELECT dataset_id, 'warning', 'not_in_reference', NULL, term FROM shared_terms WHERE NOT in_reference
UNION ALL
SELECT dataset_id, 'warning', 'no_valid_week', NULL, term FROM calibration_quality WHERE n_weeks = 0
