WITH facts AS (FROM fact_weather_observation WHERE observation_time IS NOT NULL),
cards AS (
    SELECT city_id, min(date) OVER city AS first_date, date AS last_date, count(*) OVER city AS days_observed,
           avg_temperature, rolling_avg_7day_temperature, temperature_trend,
           min(min_temperature) OVER city AS record_low, max(max_temperature) OVER city AS record_high
    FROM ${all_marts}
    WINDOW city AS (PARTITION BY city_id)
    QUALIFY date = max(date) OVER city
)
SELECT c.city_id, city_name, country, cards.* EXCLUDE (city_id) REPLACE (coalesce(days_observed, 0) AS days_observed)
FROM dim_city c LEFT JOIN cards ON cards.city_id = c.city_id
