-- uses: bundle_calibration
SELECT bundle_id, term, obs_date, s.index_value * coalesce(scalar, 1) AS index_value
FROM stitched_bundles s LEFT JOIN bundle_calibration USING (bundle_id, term)
