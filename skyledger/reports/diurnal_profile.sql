SELECT *, avg_temperature - avg(avg_temperature) OVER (PARTITION BY city_id) AS temperature_offset
FROM (
    SELECT city_id, hour(local_time)::INT AS local_hour, count(*) AS observation_count, avg(temperature) AS avg_temperature,
           avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed
    FROM ${local_facts}
    GROUP BY ALL
)
