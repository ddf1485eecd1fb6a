SELECT observation_id, weather_id, count(*) AS copies, count(*) OVER (PARTITION BY observation_id) AS conditions
FROM bridge_observation_weather
GROUP BY observation_id, weather_id
