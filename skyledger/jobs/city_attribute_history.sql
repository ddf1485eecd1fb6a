WITH reports AS (
    SELECT city_name, country, ingestion_timestamp, latitude, longitude, timezone
    FROM current_weather
    WHERE city_name IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_name, country, ingestion_timestamp
        ORDER BY latitude DESC NULLS LAST, longitude DESC NULLS LAST, timezone DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM reports
    WINDOW city AS (PARTITION BY city_name, country ORDER BY ingestion_timestamp)
    QUALIFY row_number() OVER city = 1
         OR latitude IS DISTINCT FROM lag(latitude) OVER city
         OR longitude IS DISTINCT FROM lag(longitude) OVER city
         OR timezone IS DISTINCT FROM lag(timezone) OVER city
)
SELECT city_name, country, (row_number() OVER city)::INT AS version, latitude, longitude, timezone,
       ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER city AS valid_to
FROM changes
WINDOW city AS (PARTITION BY city_name, country ORDER BY ingestion_timestamp)
