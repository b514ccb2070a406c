-- uses: merge_datasets_by_anchor
SELECT geo, month_start,
    CAST(row_number() OVER (
        PARTITION BY geo, month_start ORDER BY CAST(printf('%.8e', mean_value) AS DOUBLE) DESC, term
    ) AS INTEGER) AS term_rank,
    term, n_days, mean_value
FROM (
    SELECT geo, term, CAST(date_trunc('month', obs_date) AS DATE) AS month_start, count(*) AS n_days,
        avg(index_value) AS mean_value
    FROM merge_datasets_by_anchor GROUP BY ALL
)
QUALIFY term_rank <= 10
