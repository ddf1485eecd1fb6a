SELECT city_name, observation_time, string_agg(DISTINCT country, ',' ORDER BY country) AS countries,
       count(*) - count(poll_id) AS stored_rows, count(poll_id) AS polls
FROM (FROM current_weather UNION ALL BY NAME FROM ${flatten_documents})
WHERE city_name IS NOT NULL AND country IS NOT NULL AND observation_time IS NOT NULL
GROUP BY city_name, observation_time
HAVING count(DISTINCT country) > 1
