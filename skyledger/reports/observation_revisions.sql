SELECT city_name, country, observation_time,
       count(DISTINCT (temperature, feels_like, temp_min, temp_max, pressure, sea_level, grnd_level, humidity,
                       wind_speed, wind_degree, visibility, cloud_percentage)) AS versions,
       min(fetched_at) AS first_fetched_at, max(first_seen) AS last_revised_at,
       first(temperature ORDER BY fetched_at, poll_id) AS first_temperature,
       last(temperature ORDER BY fetched_at, poll_id) AS last_temperature
FROM (
    SELECT *, min(fetched_at) OVER (
               PARTITION BY city_name, country, observation_time, temperature, feels_like, temp_min, temp_max, pressure,
                            sea_level, grnd_level, humidity, wind_speed, wind_degree, visibility, cloud_percentage
           ) AS first_seen
    FROM ${checked_polls}
    WHERE reason IS NULL AND city_name IS NOT NULL AND country IS NOT NULL AND observation_time IS NOT NULL
)
GROUP BY city_name, country, observation_time
HAVING versions > 1
