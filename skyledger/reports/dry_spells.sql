WITH days AS (
    SELECT city_id, observation_time::DATE AS date,
           bool_or(coalesce(main IN ('Rain', 'Drizzle', 'Thunderstorm'), false)) AS wet
    FROM fact_weather_observation
    JOIN bridge_observation_weather USING (observation_id)
    LEFT JOIN dim_weather_condition USING (weather_id)
    WHERE observation_time IS NOT NULL
    GROUP BY ALL
),
spells AS (
    SELECT city_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days
    FROM (SELECT *, date - (row_number() OVER (PARTITION BY city_id ORDER BY date))::INT AS spell FROM days WHERE NOT wet)
    GROUP BY city_id, spell
)
SELECT s.*, d.date IS NOT NULL AS ended_by_rain
FROM spells s LEFT JOIN days d ON d.city_id = s.city_id AND d.date = s.end_date + 1
WHERE s.days >= 3
