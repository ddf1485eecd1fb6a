SELECT city_id, observation_time::DATE AS date, avg(temperature) AS avg_temperature
FROM fact_weather_observation
WHERE observation_time IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL
