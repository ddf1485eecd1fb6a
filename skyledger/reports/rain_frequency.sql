WITH labelled AS (
    SELECT *, observation_id IN (
               SELECT observation_id FROM bridge_observation_weather JOIN dim_weather_condition USING (weather_id)
               WHERE main IN ('Rain', 'Drizzle', 'Thunderstorm')
           ) AS rainy
    FROM fact_weather_observation SEMI JOIN bridge_observation_weather USING (observation_id)
    WHERE observation_time IS NOT NULL
)
SELECT city_id, date_trunc('month', observation_time)::DATE AS month, count(*) AS observations,
       count(*) FILTER (rainy) AS rainy_observations, avg(rainy::INT) AS rain_share,
       count(DISTINCT observation_time::DATE) FILTER (rainy) AS rainy_days
FROM labelled
GROUP BY ALL
