WITH readings AS (
    SELECT city_id, observation_time::DATE AS day, temperature
    FROM fact_weather_observation
    WHERE observation_time IS NOT NULL AND temperature IS NOT NULL
),
calendar AS (
    SELECT city_id, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS date FROM readings GROUP BY city_id
)
SELECT c.city_id, date, avg(temperature) FILTER (day = date) AS avg_temperature,
       count(temperature) AS window_observations, count(DISTINCT day) AS window_days, avg(temperature) AS window_temperature,
       avg(temperature) FILTER (day = date) - avg(temperature) FILTER (day = date - 1) AS change_from_yesterday
FROM calendar c LEFT JOIN readings r ON r.city_id = c.city_id AND day BETWEEN date - 6 AND date
GROUP BY c.city_id, date
