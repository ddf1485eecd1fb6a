WITH facts AS (FROM fact_weather_observation)
SELECT city_id, date, avg_temperature, min_temperature, max_temperature, avg_pressure, avg_humidity, avg_wind_speed,
       avg_cloud_percentage, avg_visibility, observation_count
FROM ${all_marts}
