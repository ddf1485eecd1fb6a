SELECT month, measure, count(*) AS row_count, count(*) - count(value) AS null_count, count(*) FILTER (value = 0) AS zero_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       avg(value) FILTER (value <> 0) AS mean_without_zeros
FROM (
    SELECT date_trunc('month', observation_time)::DATE AS month,
           COLUMNS(* EXCLUDE (observation_id, city_id, observation_time))::DOUBLE
    FROM fact_weather_observation
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (month))))
GROUP BY month, measure
