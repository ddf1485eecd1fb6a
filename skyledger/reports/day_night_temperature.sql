SELECT city_name, country, observation_time::DATE AS date, avg((epoch_us(sunset) - epoch_us(sunrise)) / 3.6e9) AS daylight_hours,
       count(*) FILTER (daytime) AS day_rows, count(*) FILTER (NOT daytime) AS night_rows,
       avg(temperature) FILTER (daytime) AS day_temperature, avg(temperature) FILTER (NOT daytime) AS night_temperature
FROM (SELECT *, observation_time >= sunrise AND observation_time < sunset AS daytime FROM current_weather)
WHERE city_name IS NOT NULL AND country IS NOT NULL AND observation_time IS NOT NULL AND sunrise < sunset
GROUP BY ALL
