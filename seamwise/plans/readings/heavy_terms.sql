SELECT term, count(*) AS approx_rows
FROM chunk_readings
GROUP BY term
HAVING 200 * count(*) >= (SELECT count(*) FROM chunk_readings)
