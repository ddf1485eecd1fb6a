SELECT *, false AS is_new FROM dim_weather_condition
UNION ALL
SELECT DISTINCT weather_id, weather_main, weather_description, weather_icon, true
FROM current_weather
WHERE weather_id NOT IN (SELECT weather_id FROM dim_weather_condition)
