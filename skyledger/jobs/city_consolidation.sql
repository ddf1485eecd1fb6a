WITH renamed AS (
    SELECT f.* REPLACE (coalesce(canonical_city_id, f.city_id) AS city_id), f.city_id AS old_city_id
    FROM fact_weather_observation f LEFT JOIN ${city_identity_groups} g USING (city_id)
),
judged AS (
    SELECT *, observation_time IS NULL
              OR observation_id = min(observation_id) OVER (PARTITION BY city_id, observation_time) AS survives
    FROM renamed
),
facts AS (FROM judged WHERE survives),
effects AS (
    SELECT city_id, observation_time::DATE AS date,
           count(*) FILTER (survives AND city_id <> old_city_id) AS moved_observations,
           count(*) FILTER (NOT survives) AS removed_observations,
           coalesce(sum(links), 0)::BIGINT AS bridge_rows
    FROM judged
    LEFT JOIN (SELECT observation_id, count(*) AS links FROM bridge_observation_weather GROUP BY 1) USING (observation_id)
    GROUP BY ALL
)
SELECT m.city_id, m.date, observation_count, moved_observations, removed_observations, bridge_rows,
       avg_temperature, rolling_avg_7day_temperature, temperature_trend
FROM ${all_marts} m JOIN effects e ON e.city_id = m.city_id AND e.date IS NOT DISTINCT FROM m.date
