SELECT CASE grouping(country, month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' WHEN 2 THEN 'month' ELSE 'total' END AS level,
       country, month, count(*) AS observation_count, count(DISTINCT city_id) AS cities,
       avg(temperature) AS avg_temperature, min(temp_min) AS min_temperature, max(temp_max) AS max_temperature
FROM (
    SELECT *, date_trunc('month', observation_time)::DATE AS month
    FROM fact_weather_observation LEFT JOIN dim_city USING (city_id)
    WHERE observation_time IS NOT NULL
)
GROUP BY CUBE (country, month)
HAVING count(*) > 0
