SELECT city_name, country, observation_time, ingestion_timestamp, temperature, humidity, wind_speed, weather_id,
       weather_main, (max(epoch_us(observation_time)) OVER () - epoch_us(observation_time)) // 1000000 AS age_seconds
FROM current_weather
WHERE city_name IS NOT NULL AND country IS NOT NULL AND observation_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_name, country
    ORDER BY observation_time DESC, ingestion_timestamp DESC, temperature DESC NULLS LAST, humidity DESC,
             wind_speed DESC NULLS LAST, weather_id DESC, weather_main DESC NULLS LAST
) = 1
