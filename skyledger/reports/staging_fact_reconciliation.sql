WITH loaded AS (FROM fact_weather_observation JOIN dim_city USING (city_id))
SELECT city_name, country, observation_time, ingestion_timestamp, temperature,
       CASE
           WHEN city_name IS NULL OR country IS NULL OR observation_time IS NULL THEN 'null_key'
           WHEN NOT EXISTS (FROM dim_city c WHERE c.city_name = s.city_name AND c.country = s.country) THEN 'unknown_city'
           WHEN NOT EXISTS (
               FROM loaded f WHERE f.city_name = s.city_name AND f.country = s.country AND f.observation_time = s.observation_time
           ) THEN 'missing'
           WHEN NOT EXISTS (
               FROM loaded f WHERE f.city_name = s.city_name AND f.country = s.country AND f.observation_time = s.observation_time
               AND [f.temperature, f.feels_like, f.temp_min, f.temp_max, f.pressure, f.sea_level, f.grnd_level, f.humidity,
                    f.wind_speed, f.wind_degree, f.visibility, f.cloud_percentage]
                   IS NOT DISTINCT FROM
                   [s.temperature, s.feels_like, s.temp_min, s.temp_max, s.pressure, s.sea_level, s.grnd_level, s.humidity,
                    s.wind_speed, s.wind_degree, s.visibility, s.cloud_percentage]
           ) THEN 'differs'
       END AS problem
FROM current_weather s
WHERE problem IS NOT NULL
