WITH folded AS ${staging_first_load}
SELECT * FROM current_weather ANTI JOIN folded USING (city_name, observation_time)
UNION ALL
SELECT * FROM folded ANTI JOIN current_weather USING (city_name, observation_time)
UNION ALL
SELECT f.* REPLACE (s.country AS country, s.latitude AS latitude, s.longitude AS longitude)
FROM folded f JOIN current_weather s ON f.city_name = s.city_name AND f.observation_time = s.observation_time
