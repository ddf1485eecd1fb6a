SELECT observation_id, city_id, observation_time,
       min(observation_id) OVER (PARTITION BY city_id, observation_time) AS kept_observation_id,
       (SELECT count(*) FROM bridge_observation_weather b WHERE b.observation_id = f.observation_id) AS bridge_rows_moved
FROM fact_weather_observation f
WHERE observation_time IS NOT NULL
QUALIFY observation_id <> kept_observation_id
