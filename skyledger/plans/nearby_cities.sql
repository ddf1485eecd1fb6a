-- Ordered pairs of different cities at most 50 km apart, by the haversine formula.
WITH placed AS (
    SELECT city_id, radians(latitude) AS phi, radians(longitude) AS lam
    FROM dim_city
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.city_id, b.city_id AS other_id
FROM placed a JOIN placed b ON a.city_id <> b.city_id
WHERE 2 * 6371 * asin(least(1, sqrt(
    pow(sin((a.phi - b.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)
))) <= 50
