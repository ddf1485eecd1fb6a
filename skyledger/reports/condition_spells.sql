WITH kept AS (
    SELECT city_name, country, observation_time, weather_main
    FROM current_weather
    WHERE city_name IS NOT NULL AND country IS NOT NULL AND observation_time IS NOT NULL AND weather_main IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_name, country, observation_time ORDER BY ingestion_timestamp DESC, weather_main DESC
    ) = 1
),
marked AS (
    SELECT *,
           (lag(weather_main) OVER city = weather_main
            AND lag(observation_time) OVER city >= observation_time - INTERVAL 3 HOURS) IS NOT true AS opens
    FROM kept
    WINDOW city AS (PARTITION BY city_name, country ORDER BY observation_time)
),
spells AS (
    SELECT city_name, country, min(observation_time) AS start_time, max(observation_time) AS end_time, weather_main,
           count(*) AS observations
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY city_name, country ORDER BY observation_time) AS spell FROM marked)
    GROUP BY city_name, country, spell, weather_main
)
SELECT *, CASE WHEN lead(start_time) OVER city <= end_time + INTERVAL 3 HOURS THEN lead(weather_main) OVER city END AS next_main
FROM spells
WINDOW city AS (PARTITION BY city_name, country ORDER BY start_time)
