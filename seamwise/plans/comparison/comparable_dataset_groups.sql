WITH RECURSIVE uses AS (
    SELECT dataset_id, coalesce(geo, '') AS place, unnest(terms) AS term, start_date, end_date FROM datasets
), links AS (
    SELECT DISTINCT a.dataset_id, b.dataset_id AS linked_id
    FROM uses a JOIN uses b USING (place, term)
    WHERE greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
), reached AS (
    SELECT dataset_id, dataset_id AS origin
    FROM datasets ANTI JOIN (SELECT dataset_id FROM links WHERE linked_id < dataset_id) USING (dataset_id)
    UNION
    SELECT linked_id, origin FROM reached JOIN links USING (dataset_id) WHERE linked_id > origin
)
SELECT dataset_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY dataset_id
