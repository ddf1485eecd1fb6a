SELECT *, false AS is_new FROM bridge_observation_weather
UNION ALL
SELECT f.observation_id, s.weather_id, true
FROM ${staged_day} s
JOIN dim_city c ON c.city_name = s.city_name AND c.country = s.country
JOIN fact_weather_observation f ON f.city_id = c.city_id AND f.observation_time = s.observation_time
