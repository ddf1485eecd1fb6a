WITH fact AS (FROM fact_weather_observation), bridge AS (FROM bridge_observation_weather)
SELECT 'fact_without_city' AS check_name,
       count(*) FILTER (city_id NOT IN (SELECT city_id FROM dim_city)) AS violations, count(*) AS rows_checked FROM fact
UNION ALL SELECT 'fact_without_bridge',
       count(*) FILTER (observation_id NOT IN (SELECT observation_id FROM bridge)), count(*) FROM fact
UNION ALL SELECT 'fact_null_time', count(*) - count(observation_time), count(*) FROM fact
UNION ALL SELECT 'fact_repeated_key',
       count(observation_time) - count(DISTINCT (city_id, observation_time)) FILTER (observation_time IS NOT NULL), count(*) FROM fact
UNION ALL SELECT 'bridge_without_fact',
       count(*) FILTER (observation_id NOT IN (SELECT observation_id FROM fact)), count(*) FROM bridge
UNION ALL SELECT 'bridge_without_condition',
       count(*) FILTER (weather_id NOT IN (SELECT weather_id FROM dim_weather_condition)), count(*) FROM bridge
UNION ALL SELECT 'bridge_repeated_pair', count(*) - count(DISTINCT (observation_id, weather_id)), count(*) FROM bridge
UNION ALL SELECT 'city_without_fact', count(*) FILTER (city_id NOT IN (SELECT city_id FROM fact)), count(*) FROM dim_city
UNION ALL SELECT 'city_null_country', count(*) - count(country), count(*) FROM dim_city
UNION ALL SELECT 'city_repeated_key',
       count(country) - count(DISTINCT (city_name, country)) FILTER (country IS NOT NULL), count(*) FROM dim_city
UNION ALL SELECT 'condition_repeated_id', count(*) - count(DISTINCT weather_id), count(*) FROM dim_weather_condition
