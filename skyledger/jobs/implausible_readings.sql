SELECT observation_id, rule, city_id, observation_time, reading
FROM fact_weather_observation, LATERAL (
    VALUES ('temperature_range', temperature, temperature < -90 OR temperature > 60),
           ('min_above_max', temp_min, temp_min > temp_max),
           ('pressure_range', pressure, pressure < 850 OR pressure > 1100),
           ('humidity_range', humidity, humidity < 0 OR humidity > 100),
           ('cloud_range', cloud_percentage, cloud_percentage < 0 OR cloud_percentage > 100),
           ('wind_range', wind_speed, wind_speed < 0 OR wind_speed > 120)
) AS rules(rule, reading, broken)
WHERE broken
