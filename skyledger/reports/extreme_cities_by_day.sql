WITH days AS ${daily_extremes},
ranked AS (
    SELECT date, 'hottest' AS kind, row_number() OVER (PARTITION BY date ORDER BY high DESC, city_id) AS place, city_id, high AS temperature
    FROM days WHERE high IS NOT NULL
    UNION ALL
    SELECT date, 'coldest', row_number() OVER (PARTITION BY date ORDER BY low, city_id), city_id, low
    FROM days WHERE low IS NOT NULL
)
SELECT date, kind, place::INT AS place, city_id, city_name, country, temperature
FROM ranked LEFT JOIN dim_city USING (city_id)
WHERE place <= 10
