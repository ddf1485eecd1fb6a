-- The rows that the run date adds to the fact, given a relation "cities".
SELECT c.city_id, s.observation_time, temperature, feels_like, temp_min, temp_max, pressure, sea_level, grnd_level,
       humidity, wind_speed, wind_degree, visibility, cloud_percentage
FROM ${staged_day} s JOIN cities c ON c.city_name = s.city_name AND c.country = s.country
WHERE NOT EXISTS (
    SELECT 1 FROM fact_weather_observation f WHERE f.city_id = c.city_id AND f.observation_time = s.observation_time
)
