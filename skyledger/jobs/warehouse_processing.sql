WITH unknown AS (
    SELECT DISTINCT city_name, country, latitude, longitude, timezone
    FROM ${staged_day} ANTI JOIN dim_city USING (city_name, country)
    WHERE city_name IS NOT NULL
),
cities AS MATERIALIZED (
    SELECT city_id::HUGEINT AS city_id, city_name, country, false AS inserted FROM dim_city
    UNION ALL
    SELECT 9223372036854775807::HUGEINT + row_number() OVER (), city_name, country, true FROM unknown
),
facts AS (FROM fact_weather_observation UNION ALL BY NAME FROM ${new_facts})
SELECT CASE WHEN inserted IS NOT true THEN m.city_id END::BIGINT AS stored_city_id, city_name, country,
       m.* EXCLUDE (city_id)
FROM ${all_marts} m LEFT JOIN cities c ON c.city_id = m.city_id
