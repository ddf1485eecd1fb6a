SELECT f.*, observation_time::TIMESTAMP + to_seconds(timezone) AS local_time
FROM fact_weather_observation f JOIN dim_city USING (city_id)
WHERE observation_time IS NOT NULL AND timezone BETWEEN -64800 AND 64800
