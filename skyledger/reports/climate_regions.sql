WITH RECURSIVE cities AS (
    SELECT city_id, avg(temperature) AS avg_temperature
    FROM fact_weather_observation JOIN dim_city USING (city_id)
    WHERE year(observation_time) = 2024 AND temperature BETWEEN -90 AND 60 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY city_id
),
links AS (
    SELECT n.* FROM ${nearby_cities} n JOIN cities a ON a.city_id = n.city_id JOIN cities b ON b.city_id = n.other_id
    WHERE abs(a.avg_temperature - b.avg_temperature) <= 3 + 1e-9
),
reached(city_id, other_id) AS (
    SELECT city_id, city_id FROM cities
    UNION
    SELECT r.city_id, l.other_id FROM reached r JOIN links l ON l.city_id = r.other_id
)
SELECT city_id, avg_temperature, min(other_id) AS region_id, count(*) AS region_size
FROM cities JOIN reached USING (city_id)
GROUP BY ALL
