WITH cities AS (FROM dim_city),
loaded AS ${new_facts},
facts AS (FROM fact_weather_observation UNION ALL BY NAME FROM loaded),
counted AS (
    SELECT city_id, date,
           (SELECT count(*) FROM loaded l
            WHERE l.city_id = m.city_id AND l.observation_time::DATE IS NOT DISTINCT FROM m.date) AS new_observations,
           * EXCLUDE (city_id, date)
    FROM ${all_marts} m
)
SELECT * FROM counted
QUALIFY sum(new_observations) OVER (PARTITION BY city_id ORDER BY date NULLS FIRST ROWS 6 PRECEDING) > 0
