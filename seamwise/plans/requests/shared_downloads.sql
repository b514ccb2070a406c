-- uses: plan_download_worklist
SELECT coalesce(r.geo, '') AS geo,
    array_to_string(list_sort(list_distinct(string_split(terms, ','))), ',') AS term_set,
    w.start_date, w.end_date, count(DISTINCT request_id) AS n_requests,
    first(request_id ORDER BY submitted_at, request_id) AS first_request_id
FROM plan_download_worklist w JOIN accepted_requests r USING (request_id)
GROUP BY 1, 2, 3, 4
HAVING n_requests > 1
