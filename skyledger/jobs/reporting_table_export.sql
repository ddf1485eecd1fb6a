WITH weather AS (
    SELECT observation_id, count(DISTINCT weather_id) AS conditions,
           string_agg(DISTINCT main, '|' ORDER BY main) AS weather_groups,
           string_agg(DISTINCT description, '|' ORDER BY description) AS weather_descriptions
    FROM bridge_observation_weather LEFT JOIN dim_weather_condition USING (weather_id)
    GROUP BY observation_id
)
SELECT observation_id, city_id, city_name, country, latitude, longitude, timezone,
       observation_time, observation_time::DATE AS date, f.* EXCLUDE (observation_id, city_id, observation_time),
       coalesce(conditions, 0) AS conditions, weather_groups, weather_descriptions
FROM fact_weather_observation f LEFT JOIN dim_city USING (city_id) LEFT JOIN weather USING (observation_id)
