SELECT *, CASE WHEN stored_rows > 0 THEN 'refused' ELSE 'duplicated' END AS effect
FROM (
    SELECT ingestion_timestamp::DATE AS run_date, city_name, country,
           count(DISTINCT [latitude, longitude, timezone]) AS variants, count(*) AS staging_rows,
           (SELECT count(*) FROM dim_city c WHERE c.city_name = s.city_name AND c.country = s.country) AS stored_rows
    FROM current_weather s
    WHERE city_name IS NOT NULL AND country IS NOT NULL
    GROUP BY run_date, city_name, country
)
WHERE variants > 1
