-- uses: quality_gates
WITH described AS (
    SELECT q.*, chunk_days || '/' || overlap_days AS own_design,
        CASE WHEN coalesce(d.geo, '') = '' THEN 'worldwide' ELSE coalesce(parent_geo, g.geo, 'unknown') END
            AS own_country
    FROM quality_gates q JOIN datasets d USING (dataset_id) LEFT JOIN geos g ON g.geo = d.geo
)
SELECT coalesce(own_design, 'ALL') AS design, coalesce(own_country, 'ALL') AS country, count(*) AS n_series,
    count(DISTINCT dataset_id) AS n_datasets, count(*) FILTER (ratio_grade = 'noisy') AS n_noisy,
    count(*) FILTER (daily_grade = 'suspect') AS n_suspect, median(std_ratio) AS median_std_ratio
FROM described
GROUP BY CUBE (own_design, own_country)
HAVING n_series > 0
