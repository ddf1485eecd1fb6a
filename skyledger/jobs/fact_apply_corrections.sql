WITH candidates AS (
    SELECT f.observation_id, f.city_id, f.observation_time, f.temperature AS old_temperature,
           s.temperature, s.feels_like, s.temp_min, s.temp_max, s.pressure, s.sea_level, s.grnd_level, s.humidity,
           s.wind_speed, s.wind_degree, s.visibility, s.cloud_percentage
    FROM fact_weather_observation f
    JOIN dim_city c ON c.city_id = f.city_id
    JOIN current_weather s ON s.city_name = c.city_name AND s.country = c.country AND s.observation_time = f.observation_time
    QUALIFY row_number() OVER (
        PARTITION BY f.observation_id
        ORDER BY s.ingestion_timestamp DESC, s.temperature DESC NULLS LAST, s.feels_like DESC NULLS LAST,
                 s.temp_min DESC NULLS LAST, s.temp_max DESC NULLS LAST, s.pressure DESC, s.sea_level DESC,
                 s.grnd_level DESC, s.humidity DESC, s.wind_speed DESC NULLS LAST, s.wind_degree DESC,
                 s.visibility DESC, s.cloud_percentage DESC
    ) = 1
)
SELECT * FROM candidates
EXCEPT
SELECT observation_id, city_id, observation_time, temperature, * EXCLUDE (observation_id, city_id, observation_time)
FROM fact_weather_observation
