-- The columns of all three marts, for a relation "facts".
WITH daily AS (
    SELECT city_id, observation_time::DATE AS date,
           avg(temperature) AS avg_temperature, min(temp_min) AS min_temperature, max(temp_max) AS max_temperature,
           avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed,
           avg(cloud_percentage) AS avg_cloud_percentage, avg(visibility) AS avg_visibility,
           count(*) AS observation_count
    FROM facts
    GROUP BY ALL
),
windowed AS (
    SELECT *,
           avg(avg_temperature) OVER seven_rows AS rolling_avg_7day_temperature,
           avg(avg_humidity) OVER seven_rows AS rolling_avg_7day_humidity,
           avg(avg_pressure) OVER seven_rows AS rolling_avg_7day_pressure,
           lag(avg_temperature) OVER (PARTITION BY city_id ORDER BY date NULLS FIRST) AS previous_day_temperature
    FROM daily
    WINDOW seven_rows AS (PARTITION BY city_id ORDER BY date NULLS FIRST ROWS 6 PRECEDING)
)
SELECT *,
       CASE WHEN avg_temperature - previous_day_temperature > 1e-9 THEN 'INCREASING'
            WHEN previous_day_temperature - avg_temperature > 1e-9 THEN 'DECREASING'
            WHEN previous_day_temperature IS NOT NULL THEN 'STABLE' END AS temperature_trend
FROM windowed
