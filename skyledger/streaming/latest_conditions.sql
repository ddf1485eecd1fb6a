SELECT city_name, country, poll_id, observation_time, fetched_at, temperature, humidity, wind_speed, weather_id, weather_main
FROM ${checked_polls}
WHERE reason IS NULL AND city_name IS NOT NULL AND country IS NOT NULL AND observation_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name, country ORDER BY observation_time DESC, fetched_at DESC, poll_id DESC) = 1
