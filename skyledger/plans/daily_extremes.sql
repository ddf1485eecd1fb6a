SELECT city_id, observation_time::DATE AS date, max(temp_max) AS high, min(temp_min) AS low
FROM fact_weather_observation
WHERE observation_time IS NOT NULL
GROUP BY ALL
