-- uses: stitch_chunks
WITH spikes AS (
    SELECT dataset_id, term, obs_date, index_value, median(index_value) OVER around AS baseline,
        round(index_value / baseline, 9) AS spike_ratio
    FROM stitch_chunks
    WHERE index_value IS NOT NULL
    WINDOW around AS (
        PARTITION BY dataset_id, term ORDER BY obs_date
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 14 DAYS FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY count(index_value) OVER around >= 14 AND baseline > 0 AND spike_ratio >= 2
), causes AS (
    SELECT dataset_id, term, obs_date, min(period_id) AS period_id
    FROM spikes
    LEFT JOIN datasets d USING (dataset_id)
    LEFT JOIN geos g ON g.geo = d.geo
    JOIN volatile_periods p ON obs_date BETWEEN first_date AND last_date
    WHERE p.geo IS NULL OR p.geo = d.geo OR p.geo = parent_geo
    GROUP BY ALL
)
SELECT * FROM spikes LEFT JOIN causes USING (dataset_id, term, obs_date)
