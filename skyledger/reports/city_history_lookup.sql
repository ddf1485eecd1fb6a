SELECT observation_id, city_id, country, observation_time, temperature, humidity, pressure, wind_speed,
       (SELECT string_agg(weather_id::VARCHAR, ',' ORDER BY weather_id)
        FROM (SELECT DISTINCT * FROM bridge_observation_weather) b
        WHERE b.observation_id = f.observation_id) AS weather_ids
FROM fact_weather_observation f JOIN dim_city USING (city_id)
WHERE city_name = 'Quorvenhithe' AND observation_time >= '2024-11-15 00:00:00+00' AND observation_time < '2025-03-10 00:00:00+00'
