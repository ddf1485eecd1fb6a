WITH facts AS (FROM fact_weather_observation)
SELECT city_id, date, rolling_avg_7day_temperature, rolling_avg_7day_humidity, rolling_avg_7day_pressure
FROM ${all_marts}
