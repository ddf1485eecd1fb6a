WITH RECURSIVE cities AS (
    SELECT *, translate(trim(city_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM dim_city
),
links AS (
    SELECT a.city_id, b.city_id AS other_id
    FROM cities a JOIN cities b ON a.country IS NOT DISTINCT FROM b.country
    WHERE a.spelling = b.spelling OR a.latitude = b.latitude AND a.longitude = b.longitude
),
reached(city_id, other_id) AS (
    SELECT city_id, city_id FROM cities
    UNION
    SELECT r.city_id, l.other_id FROM reached r JOIN links l ON l.city_id = r.other_id
)
SELECT city_id, min(other_id) AS canonical_city_id, count(*) AS group_size FROM reached GROUP BY city_id
