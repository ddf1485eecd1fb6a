WITH facts AS (FROM fact_weather_observation)
SELECT city_id, date, avg_temperature, previous_day_temperature, avg_temperature AS average_temp,
       previous_day_temperature AS temperature_change, temperature_trend
FROM ${all_marts}
