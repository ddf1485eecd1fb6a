SELECT city_id, date_trunc('month', observation_time)::DATE AS month, avg(temperature) AS avg_temperature,
       count(*) AS observation_count, count(DISTINCT observation_time::DATE) AS days_observed
FROM fact_weather_observation
WHERE observation_time IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL
