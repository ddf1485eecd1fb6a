WITH hours AS (
    SELECT city_name, country, observation_time,
           CASE WHEN json_type(document, '$.rain.1h') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(document, '$.rain.1h') ELSE '0' END::DOUBLE AS rain
    FROM ${checked_polls}
    WHERE reason IS NULL AND city_name IS NOT NULL AND country IS NOT NULL AND observation_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_name, country, date_trunc('hour', observation_time)
        ORDER BY observation_time DESC, fetched_at DESC, poll_id DESC
    ) = 1
)
SELECT city_name, country, observation_time::DATE AS date, count(*) AS hours_observed,
       count(*) FILTER (rain > 0) AS wet_hours, sum(rain) AS rain_mm, max(rain) AS max_hourly_mm
FROM hours
GROUP BY ALL
