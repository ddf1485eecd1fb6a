SELECT city_id, sector, count(*) AS observations, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share,
       avg(wind_speed) AS avg_wind_speed, max(wind_speed) AS max_wind_speed
FROM (
    SELECT *, CASE WHEN wind_speed <= 0 THEN -1 ELSE ((wind_degree % 360 + 360) % 360 * 4 + 45) // 90 % 16 END::INT AS sector
    FROM fact_weather_observation
    WHERE wind_speed IS NOT NULL
)
GROUP BY city_id, sector
