WITH hours AS (
    SELECT city_id, date_trunc('hour', observation_time) AS hour_start, avg(temperature) AS temperature, count(*) AS observation_count
    FROM fact_weather_observation
    WHERE observation_time IS NOT NULL AND temperature IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER city) AS span, lead(temperature) OVER city AS next_temperature
    FROM hours
    WINDOW city AS (PARTITION BY city_id ORDER BY hour_start)
)
SELECT * FROM hours
UNION ALL
SELECT city_id, hour_start + to_hours(step), (temperature * (span - step) + next_temperature * step) / span, 0
FROM gaps, range(1, 7) AS steps(step)
WHERE span <= 7 AND step < span
