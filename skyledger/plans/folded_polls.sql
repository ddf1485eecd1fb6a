-- The rows of a relation "flat" of flattened polls, merged into an empty staging table.
SELECT * EXCLUDE (poll_id) REPLACE (
           first_value(country) OVER same_key AS country,
           first_value(latitude) OVER same_key AS latitude,
           first_value(longitude) OVER same_key AS longitude
       )
FROM flat
WINDOW same_key AS (
    PARTITION BY city_name, observation_time, CASE WHEN city_name IS NULL OR observation_time IS NULL THEN poll_id END
    ORDER BY ingestion_timestamp, poll_id
)
QUALIFY lead(poll_id) OVER same_key IS NULL
