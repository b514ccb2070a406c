-- uses: stitched_bundles
WITH own AS (
    SELECT bundle_id, term, date_trunc('week', obs_date) AS week, avg(index_value) AS a
    FROM stitched_bundles GROUP BY ALL
), wanted AS (
    SELECT bundle_id, term, date_trunc('week', obs_date) AS week, avg(index_value) AS b
    FROM reference_values GROUP BY ALL
), fitted AS (
    SELECT bundle_id, term, median(b / a) AS fitted_scalar,
        CASE WHEN max(a) - min(a) > 1e-9 * max(a) AND max(b) - min(b) > 1e-9 * max(b) THEN round(corr(a, b), 9) END
            AS daily_weekly_corr
    FROM own JOIN wanted USING (bundle_id, term, week)
    WHERE a > 0 AND b > 0
    GROUP BY bundle_id, term
)
SELECT bundle_id, term, coalesce(fitted_scalar, 1) AS scalar, daily_weekly_corr
FROM (SELECT bundle_id, term FROM own INTERSECT SELECT bundle_id, term FROM wanted)
LEFT JOIN fitted USING (bundle_id, term)
