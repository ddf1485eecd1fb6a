WITH facts AS (FROM fact_weather_observation)
SELECT city_id, date, avg_temperature, rolling_avg_7day_temperature, rolling_avg_7day_humidity,
       rolling_avg_7day_pressure, previous_day_temperature, temperature_trend
FROM ${all_marts}
